"""Structured Streaming over arriving landing files.

The stream source is a folder of delivered files, one row per file
``(file_id, path, arrived_at, lines)`` so that a file is always processed
whole within one micro-batch (``readStream.text(dir, wholetext=True)`` gives
the same shape from raw CSV files).

Every sink is a ``foreachBatch`` that writes its micro-batch under
``batch_id=<n>`` with overwrite: a batch replayed after a failure rewrites
the same folder, and the checkpoint's offset log makes the whole pipeline
exactly-once across stops and restarts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteoframe.functions.calendar import utc_midnight
from meteoframe.schema import OBSERVATION_COLUMNS
from meteoframe.sources import landing
from meteoframe.sources.store import ObservationStore

FILE_ROW_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
    T.StructField("lines", T.ArrayType(T.StringType()), False),
])
# Days after an observation day during which its rows are still accepted.
LATE_CUTOFF_DAYS = 31


def file_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Delivered files as a stream with a fixed schema, oldest first."""
    return (spark.readStream.schema(FILE_ROW_SCHEMA)
                 .option("maxFilesPerTrigger", files_per_trigger)
                 .parquet(folder))


def over_cores(files: DataFrame) -> DataFrame:
    """Delivered files dealt out over all cores, some tasks for each. Parsing takes far
    longer than reading, but a task for every few lines would take longer still."""
    return files.repartition(3 * files.sparkSession.sparkContext.defaultParallelism, "file_id")


def run_batches(df: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    """Hand all pending micro-batches of ``df`` to ``handler``, going on where the
    ``checkpoint`` says that the last call ended."""
    query = (df.writeStream
               .option("checkpointLocation", checkpoint)
               .foreachBatch(handler)
               .trigger(availableNow=True)
               .start())
    query.awaitTermination()
    return query


def _batch_path(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch_id={batch_id}")


def ingest(files: DataFrame, store: ObservationStore, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Append each micro-batch's good rows to the stored table and its
    unloadable lines to the quarantine table, until no file is pending."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        pinned = over_cores(batch).persist()
        landing.malformed_file_rows(pinned).write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
        rows = landing.parse_file_rows(pinned).select(*OBSERVATION_COLUMNS)
        store.append_batch(rows, pinned.select("file_id"), f"stream-{batch_id}")
        pinned.unpersist()
    return run_batches(files, handle, checkpoint)


def parsed_rows(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return landing.parse_file_rows(files, keep)


def daily_rainfall(files: DataFrame, out: str, late: str, checkpoint: str) -> StreamingQuery:
    """Daily rainfall per location, accepting rows whose file arrived before
    midnight UTC of day ``date + 31``; later rows go to ``late``.

    The test looks at each row alone, and each micro-batch writes its own sums,
    which :func:`daily_totals` adds up. No state is kept and no watermark needed,
    so a row with a wrong, far date cannot make others late."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = parsed_rows(over_cores(batch), ("arrived_at",)).where(F.col("location").isNotNull() & F.col("date").isNotNull()).persist()
        on_time = F.col("arrived_at") < utc_midnight(F.date_add(F.col("date"), LATE_CUTOFF_DAYS))
        rows.where(~on_time).write.mode("overwrite").parquet(_batch_path(late, batch_id))
        sums = rows.where(on_time).groupBy("location", "date").agg(
            F.sum("rainfall").alias("total_rainfall"), F.count(F.lit(1)).alias("n_rows"))
        sums.write.mode("overwrite").parquet(_batch_path(out, batch_id))
        rows.unpersist()

    return run_batches(files, handle, checkpoint)


def daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals so far of :func:`daily_rainfall`."""
    sums = spark.read.schema("location string, date date, total_rainfall double, n_rows bigint").parquet(out)
    return sums.groupBy("location", "date").agg(F.sum("total_rainfall").alias("total_rainfall"), F.sum("n_rows").alias("n_rows"))
