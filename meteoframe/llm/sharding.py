"""A uniform shuffle of a table into shards of exact size.

How many rows of each partition go to each shard follows a multivariate
hypergeometric distribution: that is how a random order of all rows would deal
them out. These counts are drawn first. Each partition then deals out its rows in
a random order of its own, and each shard puts what it received in a random order.

The counts are drawn down a binary tree over the partitions. A node splits what
each shard takes from its partitions between its two halves, from random numbers
that belong to the node, so every task finds its own partition's counts alone and
the whole matrix is never held anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.tables import kept_table

ROW_BITS = 33
"""Low bits of a row number that count rows inside a partition."""
ROUNDS = 6
"""Rounds of the keyed permutation."""


def random_numbers(*seed: int) -> np.random.Generator:
    """Numbers that depend on ``seed`` alone: after the caller's number, the range of
    partitions of a node, or one too small for a node and what it is for."""
    return np.random.Generator(np.random.PCG64(seed))


def sampled(draw: np.random.Generator, wanted: int, size: int, others: int) -> int:
    """How many of ``size`` items are among the ``wanted`` first of these and
    ``others`` in a random order (hypergeometric, at any size).

    Each item has a random time. The share of time that the wanted ones should take
    is tried: if too many items come in it, the sample lies among them, else they
    all belong to it and the rest is sought among the later ones."""
    found = 0
    while wanted:
        share = wanted / (size + others)
        early, early_others = int(draw.binomial(size, share)), int(draw.binomial(others, share))
        if early + early_others > wanted:
            size, others = early, early_others
        else:
            found += early
            wanted -= early + early_others
            size, others = size - early, others - early_others
    return found


def split(draw: np.random.Generator, quotas: list[int], wanted: int) -> list[int]:
    """How many of the ``wanted`` first rows belong to each shard, if the shards take
    ``quotas`` of all rows in a random order."""
    others, parts = sum(quotas), []
    for quota in quotas:
        others -= quota
        parts.append(sampled(draw, wanted, quota, others))
        wanted -= parts[-1]
    return parts


def dealt(starts: np.ndarray, quotas: list[int], partition: int, seed: int) -> tuple[list[int], list[int]]:
    """What each shard takes from one partition, and from all partitions before it.
    ``starts`` has the number of rows before each partition, and last of all rows."""
    low, high, before = 0, len(starts) - 1, [0] * len(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        left = split(random_numbers(seed, low, high), quotas, int(starts[middle] - starts[low]))
        if partition < middle:
            high, quotas = middle, left
        else:
            low, quotas = middle, [quota - part for quota, part in zip(quotas, left)]
            before = [earlier + part for earlier, part in zip(before, left)]
    return quotas, before


def permuted(places: np.ndarray, size: int, *seed: int) -> np.ndarray:
    """A random order of the places below ``size``, computed for each place alone.

    Places are split in two halves of bits that are mixed into each other in turn,
    which permutes the numbers of that many bits. A number beyond ``size`` is permuted
    again until it falls below."""
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    keys = random_numbers(*seed).integers(0, 1 << 64, ROUNDS, np.uint64)
    low_bits, width = np.uint64((1 << half) - 1), np.uint64(half)
    found = places.astype(np.uint64)
    outside = np.arange(len(found))
    while len(outside):
        high, low = found[outside] >> width, found[outside] & low_bits
        for key in keys:
            mixed = (low + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            high, low = low, high ^ mixed >> np.uint64(64 - half)
        found[outside] = high << width | low
        outside = outside[found[outside] >= size]
    return found.astype(np.int64)


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``docs`` with the ``shard`` (from 0) and the ``slot`` in it (from 0, without gaps)
    that a random order of all rows gives each row, sorted by both.

    Shards differ by at most one row. Columns of these names are replaced. What the
    rows hold plays no part, so nulls and repeated rows are rows like any other, and
    the order depends only on ``seed`` and on how ``docs`` is partitioned. With fewer
    rows than shards, the last shards are empty.

    The rows are written down once with their numbers, which fixes them for all that
    follows; then they move once, to their places. Workers share nothing but the
    number of rows of each partition."""
    others = [F.col(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = kept_table(docs.select(F.struct(*others).alias("row"), F.monotonically_increasing_id().alias("number")), "numbered_rows")
    partition = F.shiftright("number", ROW_BITS)
    sizes = rows.groupBy(partition.alias("partition")).count().orderBy("partition").toArrow()
    partitions = sizes["partition"].to_numpy()
    starts = np.concatenate([[0], np.cumsum(sizes["count"].to_numpy())]).astype(np.int64)
    quotas = [int(starts[-1]) // shards + (shard < int(starts[-1]) % shards) for shard in range(shards)]
    shared = docs.sparkSession.sparkContext.broadcast((partitions, starts))

    @F.arrow_udf("struct<shard: int, slot: bigint>")
    def place(numbers: pa.Array) -> pa.Array:
        partitions, starts = shared.value
        numbers = numbers.to_numpy()
        owners = np.searchsorted(partitions, numbers >> ROW_BITS)
        shard, slot = np.empty(len(numbers), np.int32), np.empty(len(numbers), np.int64)
        for owner in np.unique(owners):
            own = np.flatnonzero(owners == owner)
            taken, before = dealt(starts, quotas, int(owner), seed)
            order = permuted(numbers[own] & (1 << ROW_BITS) - 1, int(starts[owner + 1] - starts[owner]), seed, 0, 1, int(owner))
            ends = np.cumsum(taken)
            shard[own] = np.searchsorted(ends, order, "right")
            slot[own] = order + (np.asarray(before) + taken - ends)[shard[own]]
        for number in np.unique(shard):
            own = np.flatnonzero(shard == number)
            slot[own] = permuted(slot[own], quotas[number], seed, 1, 1, int(number))
        return pa.StructArray.from_arrays([pa.array(shard), pa.array(slot)], names=["shard", "slot"])

    placed = rows.withColumn("place", place("number")).select("row.*", "place.shard", "place.slot")
    return placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
