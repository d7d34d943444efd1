"""Shards hold every row once, in exact sizes and in a uniformly random order."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoframe.llm import sharding


def unlikely(observed, expected):
    """Whether counts differ from their expectation by more than chance explains."""
    distance = sum((o - e) ** 2 / e for o, e in zip(observed, expected))
    return distance > len(expected) + 5 * (2 * len(expected)) ** 0.5


def test_samples_are_hypergeometric():
    draw = np.random.default_rng(3)
    own = Counter(sharding.sampled(draw, 7, 9, 12) for _ in range(20_000))
    numpy = Counter(draw.hypergeometric(9, 12, 7, 2_000_000).tolist())
    assert not unlikely([own[k] for k in range(1, 7)], [numpy[k] / 100 for k in range(1, 7)])
    huge = [sharding.sampled(draw, 10 ** 12, 10 ** 13, 3 * 10 ** 13) for _ in range(500)]
    spread = (10 ** 12 * 0.25 * 0.75 * 39 / 40) ** 0.5
    assert abs(np.mean(huge) - 2.5 * 10 ** 11) < 5 * spread / 500 ** 0.5 and 0.8 < np.std(huge) / spread < 1.2


def test_counts_add_up_to_partitions_and_shards():
    starts = np.array([0, 5, 5, 90, 91, 250, 251, 1000])
    quotas = [334, 333, 333]
    taken, before = zip(*(sharding.dealt(starts, quotas, p, 9) for p in range(7)))
    assert [sum(t) for t in taken] == np.diff(starts).tolist()
    assert np.sum(taken, axis=0).tolist() == quotas
    assert np.array_equal(before, np.cumsum([[0, 0, 0], *taken[:-1]], axis=0))


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permuted_places_are_a_permutation(size):
    assert sorted(sharding.permuted(np.arange(size), size, 5)) == list(range(size))


def test_every_place_is_equally_likely():
    """Where the first row of the second of three partitions goes, over many seeds."""
    starts, found = np.array([0, 3, 7, 12]), Counter()
    for seed in range(4800):
        taken, before = sharding.dealt(starts, [4, 4, 4], 1, seed)
        order = int(sharding.permuted(np.array([0]), 4, seed, 0, 1, 1)[0])
        shard = int(np.searchsorted(np.cumsum(taken), order, "right"))
        slot = before[shard] + order - sum(taken[:shard])
        found[shard, int(sharding.permuted(np.array([slot]), 4, seed, 1, 1, shard)[0])] += 1
    assert not unlikely([found[s, n] for s in range(3) for n in range(4)], [400] * 12)


@pytest.mark.parametrize("rows,shards", [(0, 4), (3, 5), (1000, 7)])
def test_shuffled_shards(spark, rows, shards):
    """Nulls, repeated rows and a column named like a result, made up for the test."""
    docs = spark.range(rows).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("Slot"),
                                    F.when(F.col("id") % 2 == 0, "same").alias("row"))
    found = sharding.shuffled_shards(docs.repartition(5), shards)
    assert found.columns == ["doc_id", "row", "shard", "slot"]
    found = found.collect()
    assert Counter((r.doc_id, r.row) for r in found) == Counter((r.doc_id, r.row) for r in docs.collect())
    slots = {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
    sizes = [rows // shards + (n < rows % shards) for n in range(shards)]
    assert {n: sorted(s) for n, s in slots.items()} == {n: list(range(size)) for n, size in enumerate(sizes) if size}
