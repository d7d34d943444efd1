"""Token files: a corpus as coded token ids, in ascending order of document id.

The files are Parquet, so that Spark's writers and readers reach any store and
only whole files appear. A row is one frame of :mod:`~meteoframe.llm.id_coder`:

==========  ======================================================
part        number of the file's range of document ids, ascending
frame       number of the frame in its part
doc_ids     the frame's documents, ascending
lengths     number of ids of each of them
ids         the coded ids of all of them
==========  ======================================================
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.id_coder import decode_frame, encode_frame
from meteoframe.llm.order import running_total
from meteoframe.llm.tokens import encoded, read_tokenizer

FRAME_IDS = 1 << 22
"""A frame ends with the document that brings it to this many ids."""
FRAMES = "part int, frame int, doc_ids array<bigint>, lengths array<bigint>, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to ``path``.

    A null text is empty and gives ``end_id`` alone. Rows that share an id stand
    next to each other, in the order of their texts; rows without an id come
    first. No rows give files without frames."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        held = 0

        def frame() -> pa.RecordBatch:
            joined = np.frombuffer(b"".join(ids), "<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64())),
                 pa.array([encode_frame(joined)], pa.binary())],
                names=["part", "frame", "doc_ids", "lengths", "ids"])

        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, coded in zip(batch.column(0).to_pylist(), encoded(texts, tokenizer.value, end_id)):
                doc_ids.append(doc_id)
                ids.append(coded)
                held += len(coded) // 4
                if held >= FRAME_IDS:
                    yield frame()
                    doc_ids, ids, held, number = [], [], 0, number + 1
        if ids:
            yield frame()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(frames, FRAMES).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in token files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    Every block is held against its checksum; a damaged one fails the read."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, frame, doc_ids, lengths, coded = (column[row] for column in batch.columns)
                ids = decode_frame(coded.as_py()).tobytes()
                lengths = np.asarray(lengths.values, np.int64)
                ends = np.cumsum(lengths)
                count = len(lengths)
                for i in range(0, count, 1000):
                    of = slice(i, i + 1000)
                    n = len(lengths[of])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, part.as_py(), np.int32)), pa.array(np.full(n, frame.as_py(), np.int32)),
                         doc_ids.values[of], pa.array(ends[of] - lengths[of]), pa.array(lengths[of]),
                         pa.array([ids[4 * (end - length):4 * end] for end, length in zip(ends[of], lengths[of])],
                                  pa.binary())],
                        names=["part", "frame", "doc_id", "inside", "n_tokens", "ids"])

    frames = spark.read.schema(FRAMES).parquet(path)
    sizes = frames.select("part", "frame", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    starts = running_total(sizes, "size", "part", "frame").select("part", "frame", "before")
    found = frames.mapInArrow(documents, "part int, frame int, doc_id bigint, inside bigint, n_tokens bigint, ids binary")
    return found.join(starts, ["part", "frame"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids")
