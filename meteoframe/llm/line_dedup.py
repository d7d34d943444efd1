"""Removing lines that a document shares with an earlier one.

A block of neighbouring lines is deleted if any earlier document has it too. It
is found through its shortest runs of lines with enough words: every line of the
block is in one of them, and whoever has the block has them all. A run is
compared with the first document that has it and not with every other one, so a
run in a million documents makes a million comparisons, and it does not matter
whether the runs of a block first stood in different documents or in another order.

Each document is then aligned with each of those earlier ones by patience diff: the
runs that both have are the anchors, the longest series of them that stands in the
same order in both is what they have in common, and other anchors were moved. Anchors
that continue each other in both documents make a passage, and passages are deleted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh3_128_intdigest

from meteoframe.llm.tables import kept_table

LEAST_WORDS = 5
"""Words in the shortest block that is deleted."""
PASSAGES = "array<struct<doc_id: bigint, line: bigint, lines: array<bigint>, moved: boolean>>"


def shortest_ends(words: list[int], least_words: int) -> set[tuple[int, int]]:
    """For each line the shortest run (start, stop) that ends with it and has ``least_words``."""
    runs: set[tuple[int, int]] = set()
    start = total = 0
    for end, count in enumerate(words):
        total += count
        while total - words[start] >= least_words:
            total -= words[start]
            start += 1
        if total >= least_words:
            runs.add((start, end + 1))
    return runs


def shortest_runs(words: list[int], least_words: int) -> list[tuple[int, int]]:
    """The shortest runs with ``least_words`` that end or begin with each line, in
    order; together they cover every longer run. ``words`` are the lines' words."""
    size = len(words)
    begins = {(size - stop, size - start) for start, stop in shortest_ends(words[::-1], least_words)}
    return sorted(shortest_ends(words, least_words) | begins)


def run_table(rows: DataFrame, least_words: int) -> DataFrame:
    """One row per shortest run of lines with words: ``doc_id``, the ``lines``' places
    in the text, ``place`` (the first one's among lines with words), and 128 bits ``high`` and ``low`` of their hash. A run's second
    occurrence in a text is hashed as another run than the first. A text with fewer
    words is one run, which equals only whole texts."""
    def signed(bits: int) -> int:
        return bits - (1 << 64) if bits >> 63 else bits

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, lines, places, high, low = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                found = [(number, len(line.split()), xxh3_128_digest(line.strip()))
                         for number, line in enumerate((text.as_py() or b"").split(b"\n")) if line.strip()]
                numbers, words, hashes = zip(*found) if found else ((), (), ())
                whole = b"whole" if sum(words) < least_words else b""
                seen: Counter[bytes] = Counter()
                for start, stop in [(0, len(words))] if whole and found else shortest_runs(list(words), least_words):
                    content = whole + b"".join(hashes[start:stop])
                    bits = xxh3_128_intdigest(content, seen[content])
                    seen[content] += 1
                    owners.append(row)
                    lines.append(numbers[start:stop])
                    places.append(start)
                    high.append(signed(bits >> 64))
                    low.append(signed(bits & 0xFFFFFFFFFFFFFFFF))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(lines, pa.list_(pa.int64())),
                 pa.array(places, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64())],
                names=["doc_id", "lines", "place", "high", "low"])

    return kept_table(rows.mapInArrow(runs, "doc_id bigint, lines array<bigint>, place bigint, high bigint, low bigint"), "line_runs")


def longest_rise(values: list) -> list[int]:
    """Positions of a longest strictly rising part of ``values``, by patience sorting."""
    tops: list = []
    piles: list[int] = []
    before: list[int] = []
    for at, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [value], [at]
    rise: list[int] = []
    at = piles[-1] if piles else -1
    while at >= 0:
        rise.append(at)
        at = before[at]
    return rise[::-1]


def aligned_passages(anchors: list[tuple[int, int, int, list[int]]]) -> list[tuple[int, list[int], bool]]:
    """The passages that a document has in common with an earlier one: the place of
    the first line in the earlier text, the lines in this one, and whether the passage was moved.

    Anchors are runs that both have: ``place`` here and there among the lines with
    words, the first line there, and the lines here."""
    anchors = sorted(anchors, key=lambda anchor: (anchor[0], len(anchor[3])))
    kept = set(longest_rise([(there, len(lines)) for _, there, _, lines in anchors]))
    passages: list[tuple[int, list[int], bool]] = []
    for moved in (False, True):
        shift, end = None, -1
        for at, (here, there, line, lines) in enumerate(anchors):
            if (at in kept) == moved:
                continue
            if there - here == shift and here <= end:
                passages[-1][1].extend(lines[end - here:])
                end = max(end, here + len(lines))
            else:
                passages.append((line, list(lines), moved))
                shift, end = there - here, here + len(lines)
    return passages


def without_lines(text: Column, deleted: Column) -> Column:
    """The text without the lines at the places in ``deleted``."""
    def rest(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), deleted)
        return F.array_join(F.transform(places, lambda place: lines[place.cast("int")]), "\n")

    return F.transform(F.array(F.split(text, "\n")), rest)[0]


def shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """For each document that repeats lines of earlier ones (with smaller ids):
    ``doc_id``, the ``deleted`` places of lines, ``repeats``, the earlier ids, and the
    aligned ``passages``: the earlier ``doc_id``, the first ``line`` there, the ``lines``
    here, and whether the passage was ``moved`` against others of that document."""
    runs = run_table(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
                         .where("doc_id is not null and text is not null"), max(1, least_words))
    firsts = (runs.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                              F.min_by("place", "doc_id").alias("there"), F.min_by(F.col("lines")[0], "doc_id").alias("line"))
                  .where("first < last").drop("last"))
    common = runs.join(kept_table(firsts, "shared_runs"), ["high", "low"]).where("doc_id > first")
    gathered = common.groupBy("doc_id").agg(*[F.collect_list(name).alias(name) for name in ("first", "place", "there", "line", "lines")])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deleted, repeats, passages = [], [], []
            for firsts, *anchors in zip(*[column.to_pylist() for column in batch.columns[1:]]):
                by_document: dict[int, list] = {}
                for first, *anchor in zip(firsts, *anchors):
                    by_document.setdefault(first, []).append(anchor)
                found = [(first, *passage) for first in sorted(by_document) for passage in aligned_passages(by_document[first])]
                deleted.append(sorted({line for _, _, lines, _ in found for line in lines}))
                repeats.append(sorted(by_document))
                passages.append([dict(zip(("doc_id", "line", "lines", "moved"), passage)) for passage in found])
            lists = pa.list_(pa.int64())
            passage = pa.struct([("doc_id", pa.int64()), ("line", pa.int64()), ("lines", lists), ("moved", pa.bool_())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deleted, lists), pa.array(repeats, lists), pa.array(passages, pa.list_(passage))],
                                             names=["doc_id", "deleted", "repeats", "passages"])

    return gathered.mapInArrow(aligned, f"doc_id bigint, deleted array<bigint>, repeats array<bigint>, passages {PASSAGES}")


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` without the blocks of lines that
    any earlier document has too, the ``deleted`` places of lines (from 0),
    ``repeats``, the first documents that have them, and the ``passages`` that
    :func:`shared_lines` aligned with each of those.

    Lines are equal if they are the same but for white space at their ends. A
    block of fewer than ``least_words`` words stays, unless it is the whole text of
    both. An exact copy is left without words; a null text stays null. Rows that repeat an id are not compared with
    each other, and rows without an id are left as they are."""
    found = shared_lines(docs, id_col, text_col, least_words).withColumnRenamed("doc_id", "repeating")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    joined = texts.join(found, F.col("doc_id") == F.col("repeating"), "left")
    none = F.array().cast("array<bigint>")
    return joined.select("doc_id", F.when(F.col("deleted").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("deleted"))).alias("text"),
                         F.coalesce("deleted", none).alias("deleted"), F.coalesce("repeats", none).alias("repeats"),
                         F.coalesce("passages", F.array().cast(PASSAGES)).alias("passages"))
