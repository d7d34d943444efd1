"""Readers for the stored tables (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "observations")


def landing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landing_lines")


def slice_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "slice_requests")


def cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cities")
