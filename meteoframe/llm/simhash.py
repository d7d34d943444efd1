"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Distinct fingerprints are partitioned by their Hamming distance to vantage
points. A fingerprint is kept in the one shard it belongs to, and is looked up
in every shard that the triangle inequality leaves possible.

On all 64 bits, most distances lie so close to the middle that three differing
bits reach across almost every boundary. There is therefore one tree for each
half of the bits: of two fingerprints with at most three differing bits, at
least one half differs in at most one bit, so that half's tree is searched with
radius one. The full distance of what a shard holds is then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meteoframe.llm.components import connected
from meteoframe.llm.mixing import uniform
from meteoframe.llm.tables import kept_table

SHINGLE = 3
DISTANCE = 3
SEED = 42
PIECE = 1 << 16
"""Shingles hashed at once, which bounds the memory of a very long text."""
SAMPLE = 100_000
"""About how many fingerprints the vantage points are chosen from."""
SHARD = 2048
"""Fingerprints that a shard is meant to hold, and that a task compares with."""

BYTE_PLACES = 256 * np.arange(8)
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000))


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set if it is set in
    more than half of their hashes. Words lie between ASCII white space and A-Z
    count as a-z. A text shorter than a shingle is one shingle; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    hashed = partial(xxh64_intdigest, seed=SEED)
    seen = np.zeros((8, 256), np.int64)
    for start in range(0, total, PIECE):
        part = words[start:start + PIECE + size - 1]
        shingles = map(b" ".join, zip(*[part[i:] for i in range(size)]))
        hashes = np.fromiter(map(hashed, shingles), "<u8")
        seen += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_PLACES).ravel(), minlength=2048).reshape(8, 256)
    set_in = (seen @ BITS_OF_BYTE).ravel()
    return int(np.packbits(set_in * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint of the whole text as a signed number."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.asarray(found, np.uint64).view(np.int64))],
                                             names=["doc_id", "code"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(codes, "doc_id bigint, code bigint")


@dataclass
class Shard:
    """A leaf: a part of the fingerprints that is searched as a whole."""
    number: int


@dataclass
class Fork:
    """Fingerprints up to ``radius`` from ``vantage`` lie ``near``, others ``far``."""
    vantage: np.uint64
    radius: int
    near: Fork | Shard
    far: Fork | Shard


def vantage_tree(sample: np.ndarray, mask: np.uint64, reach: int, share: float, seed: int = 0) -> Fork | Shard:
    """A tree that splits ``sample`` until a shard has at most ``share`` of it. Of
    several vantage points and radii near the median distance, each fork takes
    those with the fewest fingerprints within ``reach`` of the boundary."""
    choice = np.random.default_rng(seed)
    shards = 0

    def grow(part: np.ndarray) -> Fork | Shard:
        nonlocal shards
        best = None
        if len(part) > max(8, share * len(sample)):
            for vantage in choice.choice(part, 8):
                spread = np.bincount(np.bitwise_count((part ^ vantage) & mask), minlength=65)
                within = np.cumsum(spread)
                for radius in np.flatnonzero((within >= 0.3 * len(part)) & (within <= 0.7 * len(part))):
                    crossing = within[min(64, radius + reach)] - (within[radius - reach] if radius >= reach else 0)
                    if best is None or crossing < best[0]:
                        best = crossing, vantage, int(radius)
        if best is None:
            shards += 1
            return Shard(shards - 1)
        _, vantage, radius = best
        near = np.bitwise_count((part ^ vantage) & mask) <= radius
        return Fork(vantage, radius, grow(part[near]), grow(part[~near]))

    return grow(sample)


def places(tree: Fork | Shard, codes: np.ndarray, mask: np.uint64, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard: its number, the positions of the codes that can have a
    neighbour there, and whether they belong there themselves."""
    def go(node: Fork | Shard, at: np.ndarray, home: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if not len(at):
            return
        if isinstance(node, Shard):
            yield node.number, at, home
            return
        distance = np.bitwise_count((codes[at] ^ node.vantage) & mask).astype(np.int64)
        near, far = distance - reach <= node.radius, distance + reach > node.radius
        yield from go(node.near, at[near], home[near] & (distance[near] <= node.radius))
        yield from go(node.far, at[far], home[far] & (distance[far] > node.radius))

    return go(tree, np.arange(len(codes)), np.ones(len(codes), bool))


def spanning_links(members: np.ndarray, others: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever ``others`` within ``distance`` of ``members``
    connect: at most one for each fingerprint, however many pairs there are."""
    nodes, where = np.unique(np.concatenate([members, others]), return_inverse=True)
    member_at, other_at = where[:len(members)], where[len(members):]
    parent, itself = np.arange(len(nodes)), np.isin(others, members)

    def roots(at: np.ndarray) -> np.ndarray:
        while (parent[at] != at).any():
            parent[at] = parent[parent[at]]
            at = parent[at]
        return at

    for start in range(0, len(others), 512):
        close = np.bitwise_count(others[start:start + 512, None] ^ members) <= distance
        for row in np.flatnonzero(close.sum(axis=1) > itself[start:start + 512]):
            joined = np.unique(roots(np.append(member_at[close[row]], other_at[start + row])))
            parent[joined] = joined[0]
    top = roots(np.arange(len(nodes)))
    linked = np.flatnonzero(top != np.arange(len(nodes)))
    return nodes[linked], nodes[top[linked]]


def close_links(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``code`` values whose connected parts are
    those of all pairs with at most ``distance`` differing bits."""
    count = codes.count()
    chosen = codes.where(uniform(F.lit("vantage"), "code") < SAMPLE / max(1, count)).collect()
    sample = np.sort(np.asarray([row.code for row in chosen], np.int64)).view(np.uint64)
    reach = distance // 2
    trees = [vantage_tree(sample, mask, reach, SHARD / max(1, count)) for mask in HALVES]

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for half, (tree, mask) in enumerate(zip(trees, HALVES)):
                for shard, at, home in places(tree, own.view(np.uint64), mask, reach):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), 2 * shard + half)), pa.array(own[at]), pa.array(home)],
                        names=["shard", "code", "home"])

    def compared(table: pa.Table) -> pa.Table:
        code, home = table["code"].to_numpy().view(np.uint64), table["home"].to_numpy()
        a, b = spanning_links(code[home], code[~home], distance) if home.any() else (code[:0], code[:0])
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    visits = kept_table(codes.select("code").mapInArrow(dealt, "shard bigint, code bigint, home boolean"), "shard_visits")
    sizes = visits.where("home").groupBy("shard").count().select("shard", F.ceil(F.col("count") / SHARD).alias("parts"))
    members = visits.where("home").join(sizes, "shard").withColumn("part", F.pmod(F.xxhash64("code"), "parts"))
    lookups = visits.join(sizes, "shard").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    sides = (members.select("shard", "part", "code", "home")
                    .unionByName(lookups.select("shard", "part", "code", F.lit(False).alias("home"))))
    return sides.groupBy("shard", "part").applyInArrow(compared, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that a chain of fingerprints with at most
    ``distance`` differing bits leads to.

    Null and empty texts have fingerprint 0, which links like any other. Rows
    that repeat an id are documents of their own with the same id. Equal
    fingerprints meet as one; links and components never pass the driver."""
    prints = kept_table(fingerprints(docs, id_col, text_col, shingle), "simhash_codes")
    codes = kept_table(prints.groupBy("code").agg(F.min("doc_id").alias("first_id")), "distinct_codes")
    roots = connected(kept_table(close_links(codes, distance), "simhash_links"))
    rooted = codes.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = kept_table(rooted.join(smallest, "root").select("code", "component_id"), "simhash_groups")
    return prints.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id."""
    dropped = near_duplicates(docs, id_col, text_col, shingle, distance).where("doc_id != component_id")
    return docs.join(dropped.select(F.col("doc_id").alias(id_col)), id_col, "left_anti").select(*docs.columns)
