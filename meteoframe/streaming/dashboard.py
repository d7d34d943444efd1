"""A dashboard that stays current while landing files arrive.

Each arriving file adds partial figures: sums per location and year, and a histogram
of humidity. All charts follow from the sums of these, so no row is read twice. After
every file the charts are published as a new version. A version is one small
file, which is there whole or not at all: readers always see four tables that
belong together.

Partial figures are kept in epochs. Each epoch begins with the sums of all earlier
ones, so a file never costs more than the partial figures of a few others. Folders
are named by batch: a batch that is run again after a failure writes the same
folders again, and no file counts twice.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoframe.operators import metrics
from meteoframe.operators.binning import rain_probability_from_histogram
from meteoframe.sources import landing
from meteoframe.sources.store import path_exists
from meteoframe.streaming.landing import over_cores, run_batches

EPOCH = 16
"""Batches whose partial figures are kept apart before they are summed."""
FIGURES_SCHEMA = ("kind int, location string, year int, humidity3pm double, s_temp double, c_temp bigint, s_hum double, c_hum bigint, "
                  "s_rain double, c_rain bigint, n_yes_today bigint, n_rows bigint, n_yes_tomorrow bigint")
SUMS = ["s_temp", "c_temp", "s_hum", "c_hum", "s_rain", "c_rain", "n_yes_today", "n_rows", "n_yes_tomorrow"]
KEYS = ["kind", "location", "year", "humidity3pm"]
BY_LOCATION, BY_HUMIDITY = 1, 6
"""Kinds of partial figures, by which of the last three keys they leave out."""


def partial_figures(rows: DataFrame) -> DataFrame:
    """Mergeable sums of dated ``rows``, per location and year and per humidity."""
    dated = rows.where(F.col("date").isNotNull()).withColumn("year", F.year("date"))
    sums = [*metrics.kpi_partials(), F.count_if(F.col("raintomorrow") == "Yes").alias("n_yes_tomorrow")]
    return dated.groupingSets([["location", "year"], ["humidity3pm"]], "location", "year", "humidity3pm").agg(
        F.grouping_id().cast("int").alias("kind"), *sums).select(*KEYS, *SUMS)


def merged(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in SUMS])


def chart(rows: DataFrame, name: str, position: Column, label: Column, value: str) -> DataFrame:
    return rows.select(F.lit(name).alias("chart"), position.cast("int").alias("position"), label.cast("string").alias("label"),
                       F.col(value).cast("double").alias("value"))


def kpis(figures: DataFrame) -> DataFrame:
    """The headline figures and ``n_rows`` from partial figures."""
    rows = figures.where(F.col("kind") == BY_LOCATION)
    return rows.agg(*metrics.merge_partials()).select(*metrics.kpis_from_partials())


def mean_rainfall(figures: DataFrame, key: str) -> DataFrame:
    """``avg_rainfall`` and ``n_rows`` per ``location`` or ``year`` from partial figures."""
    rows = figures.where((F.col("kind") == BY_LOCATION) & F.col(key).isNotNull())
    return rows.groupBy(key).agg(*metrics.merge_partials()).select(key, metrics.mean_of("s_rain", "c_rain").alias("avg_rainfall"), "n_rows")


def charts(figures: DataFrame) -> DataFrame:
    """The dashboard's charts (``chart``, ``position``, ``label``, ``value``) from partial figures."""
    names = ["avg_temp", "avg_humidity", "total_rainfall", "rainy_days"]
    entries = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(name).alias("name"), F.col(name).cast("double").alias("figure"))
                        for n, name in enumerate(names, 1)])

    humidity = figures.where((F.col("kind") == BY_HUMIDITY) & F.col("humidity3pm").isNotNull()).select(
        F.lit("all").alias("slice"), "humidity3pm", F.col("n_rows").alias("_n"), F.col("n_yes_tomorrow").alias("_yes"))
    probability = rain_probability_from_histogram(humidity, "humidity3pm", ["slice"])
    return reduce(DataFrame.unionByName, [
        chart(kpis(figures).select(F.inline(entries)), "slice_kpis", F.col("n"), F.col("name"), "figure"),
        chart(metrics.top_locations(mean_rainfall(figures, "location")), "rainiest_locations", F.col("rank"), F.col("location"), "avg_rainfall"),
        chart(mean_rainfall(figures, "year"), "annual_rainfall", F.col("year"), F.col("year"), "avg_rainfall"),
        chart(probability, "rain_probability", F.col("bin"), F.col("humidity_level"), "rain_probability_pct")])


class LiveDashboard:
    """The dashboard kept in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _folder(self, *parts: str) -> str:
        return os.path.join(self.path, *parts)

    def _epoch(self, number: int) -> str:
        return self._folder("figures", f"epoch={number}")

    def _write(self, figures: DataFrame, epoch: int, batch: str) -> None:
        figures.coalesce(1).write.mode("overwrite").parquet(os.path.join(self._epoch(epoch), f"batch={batch}"))

    def _figures(self, epoch: int) -> DataFrame:
        return merged(self.spark.read.schema(FIGURES_SCHEMA).parquet(self._epoch(epoch)))

    def _publish(self, epoch: int, version: int) -> None:
        charts(self._figures(epoch)).coalesce(1).write.mode("overwrite").parquet(self._folder("charts", f"version={version}"))

    def figures(self) -> DataFrame:
        """The partial figures of all rows so far."""
        batches = self.spark.read.parquet(self._folder("charts")).agg(F.max("version")).first()[0]
        return self._figures(max(batches - 1, 0) // EPOCH)

    def start(self, observations: DataFrame) -> "LiveDashboard":
        """Begin with the stored ``observations``, unless the dashboard exists."""
        if not path_exists(self.spark, self._folder("charts", "version=0", "_SUCCESS")):
            self._write(partial_figures(observations), 0, "start")
            self._publish(0, 0)
        return self

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add one batch of observations and publish the charts with them."""
        epoch, place = divmod(batch_id, EPOCH)
        if epoch and not place:
            self._write(self._figures(epoch - 1), epoch, "start")
        self._write(partial_figures(rows), epoch, str(batch_id))
        self._publish(epoch, batch_id + 1)

    def follow(self, files: DataFrame) -> StreamingQuery:
        """Add a stream of delivered files until none is pending. A later call
        goes on where this one ended."""
        return run_batches(landing.parse_file_rows(over_cores(files)), self.add, self._folder("checkpoint"))

    def current(self) -> DataFrame:
        """All charts of the latest version."""
        published = self.spark.read.parquet(self._folder("charts"))
        latest = published.agg(F.max("version")).first()[0]
        return published.where(F.col("version") == latest).drop("version")
