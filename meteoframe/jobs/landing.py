"""Inspection jobs over the landing zone's raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoframe.sources import landing
from meteoframe.sources.tables import landing_lines


def landing_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Typed, conformed rows of every good landing data line."""
    return landing.parse_landing(landing_lines(spark, tables))


def landing_schema_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing file: missing, extra and colliding header names."""
    return landing.schema_report(landing_lines(spark, tables))


def landing_file_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing file: data rows and header columns before conformance."""
    return landing.file_shape(landing_lines(spark, tables))


def landing_preview(spark: SparkSession, tables: str) -> DataFrame:
    """The first two parsed rows of every landing file."""
    return landing.preview(landing_lines(spark, tables))


def landing_malformed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Landing lines that cannot be loaded, with the reason."""
    return landing.malformed_lines(landing_lines(spark, tables))


def landing_date_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Loaded landing rows whose date text is present but invalid."""
    return landing.date_failures(landing_lines(spark, tables))


def landing_redelivered_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landing files whose whole content repeats an earlier file."""
    return landing.redelivered_files(landing_lines(spark, tables))


def landing_load_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The loader's per-file report of loaded and set-aside lines."""
    return landing.load_summary(landing_lines(spark, tables))
