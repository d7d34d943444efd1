"""Packing documents into training sequences along a space-filling curve.

Each document's hashed token counts are projected to a few dimensions. The
Hilbert curve through that space passes near points close together, so
documents laid end to end in the order of the curve share their sequences with
similar ones. The row of ids is then cut every ``length`` ids, which leaves
padding in the last sequence alone.

Copies of a document have the same place on the curve. If they are to be spread,
the curve is passed through several times, with one copy of a document in each pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.order import running_total
from meteoframe.llm.tables import kept_table
from meteoframe.llm.tokens import encoded, read_tokenizer

DIMENSIONS = 4
BITS = 8
"""Each coordinate is one of 2 ** BITS steps."""
BUCKETS = 4096
"""Length of the hashed document vectors."""


def directions(seed: int = 0) -> np.ndarray:
    """The random directions that hashed document vectors are projected to."""
    return np.random.default_rng(seed).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)


def coordinates(ids: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """The cell of one document: its vector of damped bucket counts, scaled to
    length one and projected. Steps are even on the scale of a logistic curve,
    which spreads the projections over all of them."""
    vector = np.log1p(np.bincount(ids * np.uint32(2654435761) >> np.uint32(20), minlength=BUCKETS))
    spread = 1 / (1 + np.exp(-1.7 * (vector @ onto) / max(float(np.linalg.norm(vector)), 1e-9)))
    return np.minimum(spread * (1 << BITS), (1 << BITS) - 1).astype(np.int64)


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places of cells (one row each) along the Hilbert curve.

    From the highest bit down, each bit of a coordinate says which half of the
    current cube the cell is in and how the curve is turned in that half; the
    turned bits, as a Gray code, are the place's digits (Skilling, 2004)."""
    x = cells.T.copy()
    dimensions = len(x)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(dimensions):
            upper = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swapped)
            x[axis] ^= swapped
    for axis in range(1, dimensions):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(dimensions):
            keys = keys << 1 | (x[axis] >> bit & 1)
    return keys


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Per document its ids, with ``end_id``, and its place along the curve."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        onto = directions()
        for batch in batches:
            ids = list(encoded((text.as_py() for text in batch.column(1)), tokenizer.value, end_id))
            cells = [coordinates(np.frombuffer(x, "<u4"), onto) for x in ids]
            keys = hilbert_keys(np.asarray(cells, np.int64).reshape(-1, DIMENSIONS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys), pa.array(ids, pa.binary())],
                                             names=["doc_id", "place", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    found = rows.mapInArrow(tokens, "doc_id bigint, place bigint, ids binary")
    return kept_table(found.withColumn("row", F.monotonically_increasing_id()), "packing_tokens")


def with_passes(sizes: DataFrame) -> DataFrame:
    """``sizes`` with the ``pass`` that each row is packed in. There are as many passes
    as the most frequent id has rows. Rows are dealt to them in turn, in the order of
    their ids, so that no two with one id meet and all passes are equally long."""
    passes = sizes.groupBy("doc_id").count().agg(F.coalesce(F.max("count"), F.lit(1))).first()[0]
    numbered = running_total(sizes.withColumn("one", F.lit(1)), "one", "doc_id", "row")
    return numbered.withColumn("pass", F.col("before") % passes).drop("one", "before")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", spread_copies: bool = False) -> DataFrame:
    """The pieces that documents are cut into: ``doc_id``, ``start`` (the
    document's ids before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in that sequence, ``ids`` (little-endian unsigned 32-bit integers) and ``pass``.

    Every text is encoded whole and followed by ``end_id``; a null text is
    empty. Each id lies in exactly one piece, and all sequences but the last are
    full. Rows that share an id or a text are packed one by one; no rows give no
    pieces. With ``spread_copies``, rows that share an id are packed in different
    passes along the curve, and ``pass`` tells them apart; otherwise it is 0. Only ids, places and lengths are sorted; the token ids themselves
    move once, to meet their documents' positions.
    """
    tokens = tokenised(docs, tokenizer_path, end_id, id_col, text_col)
    sizes = tokens.select("row", "place", "doc_id", (F.length("ids") / 4).cast("long").alias("doc_tokens"))
    sizes = with_passes(sizes) if spread_copies else sizes.withColumn("pass", F.lit(0).cast("long"))
    positions = running_total(sizes, "doc_tokens", "pass", "place", "doc_id", "row").drop("doc_id", "place")
    first = F.floor(F.col("before") / length)
    last = F.floor((F.col("before") + F.col("doc_tokens") - 1) / length)
    pieces = (tokens.select("row", "doc_id", "ids").join(positions, "row")
                    .select("doc_id", "ids", "before", "doc_tokens", "pass", F.explode(F.sequence(first, last)).alias("sequence_id")))
    opens = F.col("sequence_id") * length
    start = F.greatest(opens - F.col("before"), F.lit(0))
    end = F.least(opens + length - F.col("before"), F.col("doc_tokens"))
    return pieces.select(
        "doc_id", start.alias("start"), (end - start).alias("length"), "doc_tokens", "sequence_id",
        (F.col("before") + start - opens).alias("offset"),
        F.substring("ids", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"), "pass")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``doc_ids`` and ``ids``, each piece
    in its place. A sequence holds at most as many pieces as ids."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (pieces.groupBy("sequence_id").agg(ordered.alias("pieces"))
                  .select("sequence_id", F.col("pieces.doc_id").alias("doc_ids"),
                          F.aggregate("pieces.ids", F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids)).alias("ids")))
