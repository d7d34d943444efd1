"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``, or what
    ``SparkContext.setCheckpointDir`` was given).

    Jobs that write tables, checkpoints or models put them under it, since every
    executor can reach it and it outlives a lost executor."""
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share: this job writes tables there")
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point reliable RDD checkpoints at the shared folder if nothing else has."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised by a reliable checkpoint in the shared folder,
    which cuts its lineage and survives the loss of the executors that made it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt_out(df: DataFrame, rows: int, *keys: str, per_task: int = 250_000) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``keys`` over as many tasks as
    they need. So a task that sorts or groups its rows needs no more memory on a larger table."""
    return df.repartition(max(1, -(-rows // per_task)), *keys)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return os.path.join(shared_dir(spark), "meteoframe", f"{name}-{uuid.uuid4().hex[:12]}")


def builder_defaults(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Settings every job expects: UTC dates, adaptive execution and skew handling."""
    return (builder.config("spark.sql.session.timeZone", "UTC")
                   .config("spark.sql.adaptive.enabled", "true")
                   .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
                   .config("spark.sql.adaptive.skewJoin.enabled", "true")
                   .config("spark.ui.enabled", "false"))
