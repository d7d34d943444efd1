"""Raw CSV files on a (shared) file system, read with each file's own header.

Each file is read whole (``wholetext``), so a file is one row: its path,
modification time and lines. The rows then go through the same JVM parser as
the landing table, so quoting, null tokens, header matching and typing are
identical. Delivered files are bounded in size, so one file per row is safe;
the file count, not the file size, grows with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.sources import landing


def read_file_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``(file_id, path, arrived_at, lines)``.

    ``file_id`` is a 64-bit hash of the path; ``arrived_at`` the file's
    modification time. A final line break does not add an empty line."""
    raw = spark.read.text(path, wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"))
    text = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    return raw.select(F.xxhash64("path").alias("file_id"), "path", "arrived_at",
                      F.split(text, r"\r?\n").alias("lines"))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed, conformed observation rows of every CSV file under ``path``."""
    return landing.parse_file_rows(read_file_rows(spark, path))


def read_csv_report(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The loaded rows and the quarantined lines (with reasons) of the files."""
    files = read_file_rows(spark, path)
    return landing.parse_file_rows(files), landing.malformed_file_rows(files)
