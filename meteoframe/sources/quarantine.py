"""Rows that a job has rejected, kept for inspection.

Each job has a table of its own in the shared folder, and each run of the job a
partition of it."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.session import shared_dir


def quarantine_path(spark: SparkSession, job: str) -> str:
    return os.path.join(shared_dir(spark), "meteoframe", "quarantine", job)


def set_aside(rows: DataFrame, job: str) -> str:
    """Write a run's rejected ``rows`` and return the run's name. A run without any
    leaves an empty table."""
    run = uuid.uuid4().hex
    rows.write.parquet(os.path.join(quarantine_path(rows.sparkSession, job), f"run={run}"))
    return run


def rejected(spark: SparkSession, job: str) -> DataFrame:
    """All rows that ``job`` has set aside, with their ``run`` and the time ``set_aside_at``."""
    return spark.read.parquet(quarantine_path(spark, job)).withColumn("set_aside_at", F.col("_metadata.file_modification_time"))
