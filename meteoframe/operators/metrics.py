"""Headline figures, grouped means, trend series and top-k rankings.

All aggregates are declarative ``agg`` calls, so Spark runs a partial
(map-side) aggregate before the shuffle. That matters for skew: a reporting
area holding a large share of rows is reduced inside each task before any
exchange, so no single task receives its raw rows."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.calendar import season_of

KPI_COLUMNS = ["avg_temp", "avg_humidity", "total_rainfall", "rainy_days", "n_rows"]


def is_yes(col: str) -> Column:
    return F.col(col) == F.lit("Yes")


def percent_equal(col: str, value: str) -> Column:
    """Aggregate: share of a group's rows whose ``col`` equals ``value``, times
    100. A null compares as not equal, so it stays in the denominator."""
    return (F.count_if(F.col(col) == F.lit(value)) / F.count(F.lit(1))) * F.lit(100.0)


def kpi_aggs() -> list[Column]:
    """The four headline figures plus the row count, as one aggregate list."""
    return [
        F.avg("maxtemp").alias("avg_temp"),
        F.avg("humidity3pm").alias("avg_humidity"),
        F.coalesce(F.sum("rainfall"), F.lit(0.0)).alias("total_rainfall"),
        F.count_if(is_yes("raintoday")).cast("bigint").alias("rainy_days"),
        F.count(F.lit(1)).alias("n_rows"),
    ]


def kpi_partials() -> list[Column]:
    """Mergeable sums and counts behind the headline figures, for rollups."""
    return [
        F.sum("maxtemp").alias("s_temp"),
        F.count("maxtemp").alias("c_temp"),
        F.sum("humidity3pm").alias("s_hum"),
        F.count("humidity3pm").alias("c_hum"),
        F.sum("rainfall").alias("s_rain"),
        F.count("rainfall").alias("c_rain"),
        F.count_if(is_yes("raintoday")).cast("bigint").alias("n_yes_today"),
        F.count(F.lit(1)).alias("n_rows"),
    ]


def merge_partials() -> list[Column]:
    return [
        F.sum("s_temp").alias("s_temp"),
        F.sum("c_temp").alias("c_temp"),
        F.sum("s_hum").alias("s_hum"),
        F.sum("c_hum").alias("c_hum"),
        F.sum("s_rain").alias("s_rain"),
        F.sum("c_rain").alias("c_rain"),
        F.sum("n_yes_today").alias("n_yes_today"),
        F.sum("n_rows").alias("n_rows"),
    ]


def mean_of(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def kpis_from_partials() -> list[Column]:
    return [
        mean_of("s_temp", "c_temp").alias("avg_temp"),
        mean_of("s_hum", "c_hum").alias("avg_humidity"),
        F.coalesce(F.col("s_rain"), F.lit(0.0)).alias("total_rainfall"),
        F.coalesce(F.col("n_yes_today"), F.lit(0)).cast("bigint").alias("rainy_days"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    ]


def kpis(df: DataFrame) -> DataFrame:
    """One row of headline figures over a slice, in a single scan. An empty
    slice gives null means, 0.0, 0, 0 and ``has_rows`` false."""
    return df.agg(*kpi_aggs()).withColumn("has_rows", F.col("n_rows") > 0)


def kpis_by(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Headline figures per group."""
    return df.groupBy(*keys).agg(*kpi_aggs())


def series(df: DataFrame, value: str) -> DataFrame:
    """Raw (location, date, value) chart points, one per slice row."""
    return df.select("location", "date", value)


def rainfall_by_location(df: DataFrame) -> DataFrame:
    """Mean rainfall per non-null location; all-null groups keep a null mean."""
    return (df.where(F.col("location").isNotNull())
              .groupBy("location")
              .agg(F.avg("rainfall").alias("avg_rainfall")))


def annual_rainfall(df: DataFrame) -> DataFrame:
    """Mean rainfall per row for each calendar year, all locations pooled."""
    return (df.where(F.col("date").isNotNull())
              .groupBy(F.year("date").alias("year"))
              .agg(F.avg("rainfall").alias("avg_rainfall")))


def rank_order(value: str = "avg_rainfall", key: str = "location") -> list[Column]:
    return [F.desc_nulls_last(value), F.asc(key)]


def rainiest_locations(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` locations with the highest mean rainfall, ties by name."""
    return top_locations(rainfall_by_location(df), k)


def top_locations(means: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rainiest of a table of locations and their ``avg_rainfall``.

    Plans as ``TakeOrderedAndProject``; only ``k`` rows ever reach the ranking window."""
    top = means.orderBy(*rank_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*rank_order())).cast("int").alias("rank"),
        "location", "avg_rainfall",
    )


def top_k_per_group(ranked: DataFrame, group: Sequence[str], k: int = 5,
                    value: str = "avg_rainfall", key: str = "location") -> DataFrame:
    """Keep the first ``k`` rows of each group by value (desc, nulls last), then key.

    ``ranked`` is already aggregated to one row per (group, key), so each window
    partition holds at most the number of distinct keys of a group."""
    w = Window.partitionBy(*group).orderBy(*rank_order(value, key))
    return (ranked.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k))


def rainiest_locations_by(df: DataFrame, group: Sequence[str | Column], k: int = 5) -> DataFrame:
    """Top-k rainiest locations within each group."""
    agg = (df.where(F.col("location").isNotNull())
             .groupBy(*group, "location")
             .agg(F.avg("rainfall").alias("avg_rainfall")))
    names = [g if isinstance(g, str) else agg.columns[i] for i, g in enumerate(group)]
    out = top_k_per_group(agg, names, k)
    return out.select(*names, "rank", "location", "avg_rainfall")


def rainiest_locations_by_season(df: DataFrame, k: int = 5) -> DataFrame:
    return rainiest_locations_by(df.where(F.col("date").isNotNull()),
                                 [season_of(F.col("date")).alias("season")], k)


def kpi_cube(df: DataFrame) -> DataFrame:
    """Headline figures for every (location, season, rain-today) choice,
    each dimension also taking ``All``.

    Rows are first reduced to one partial row per (location, season, flag);
    the eight-way cube expansion then runs over those partials, not the raw
    rows. Rows with a null location or an off-case flag count only under the
    ``All`` of that dimension."""
    base = (df.where(F.col("date").isNotNull())
              .select(
                  "location",
                  season_of(F.col("date")).alias("season"),
                  F.when(F.col("raintoday").isin("Yes", "No"), F.col("raintoday")).alias("rain_today"),
                  "maxtemp", "humidity3pm", "rainfall", "raintoday"))
    cells = base.groupBy("location", "season", "rain_today").agg(*kpi_partials())
    cube = (cells.cube("location", "season", "rain_today")
                 .agg(*merge_partials(),
                      F.grouping("location").alias("g_loc"),
                      F.grouping("season").alias("g_season"),
                      F.grouping("rain_today").alias("g_rt")))
    kept = cube.where(
        ((F.col("g_loc") == 1) | F.col("location").isNotNull())
        & ((F.col("g_season") == 1) | F.col("season").isNotNull())
        & ((F.col("g_rt") == 1) | F.col("rain_today").isNotNull())
    )
    return kept.select(
        F.when(F.col("g_loc") == 1, F.lit("All")).otherwise(F.col("location")).alias("location"),
        F.when(F.col("g_season") == 1, F.lit("All")).otherwise(F.col("season")).alias("season"),
        F.when(F.col("g_rt") == 1, F.lit("All")).otherwise(F.col("rain_today")).alias("rain_today"),
        *kpis_from_partials(),
    )


def daily_location_means(df: DataFrame) -> DataFrame:
    """One point per (location, day), averaging repeated reports."""
    return (df.where(F.col("location").isNotNull() & F.col("date").isNotNull())
              .groupBy("location", "date")
              .agg(F.avg("maxtemp").alias("maxtemp"),
                   F.avg("rainfall").alias("rainfall"),
                   F.avg("humidity3pm").alias("humidity3pm"),
                   F.count(F.lit(1)).alias("n_reports")))


def monthly_means_by_location(df: DataFrame) -> DataFrame:
    """Per location and calendar month (across years) means of the three charted measures."""
    return (df.where(F.col("location").isNotNull() & F.col("date").isNotNull())
              .groupBy("location", F.month("date").alias("month"))
              .agg(F.avg("maxtemp").alias("avg_maxtemp"),
                   F.avg("rainfall").alias("avg_rainfall"),
                   F.avg("humidity3pm").alias("avg_humidity"),
                   F.count(F.lit(1)).alias("n_rows")))


def annual_rainfall_by_location(df: DataFrame) -> DataFrame:
    return (df.where(F.col("location").isNotNull() & F.col("date").isNotNull())
              .groupBy("location", F.year("date").alias("year"))
              .agg(F.avg("rainfall").alias("avg_rainfall"),
                   F.count(F.lit(1)).alias("n_rows")))


def monthly_rainfall_anomaly(observations: DataFrame) -> DataFrame:
    """Per location, year and month: mean rainfall, that calendar month's mean over
    all years, and the difference. The rows are summed once per month; the normal
    comes from those sums, of which a calendar month has one per year."""
    months = (observations.where(F.col("location").isNotNull() & F.col("date").isNotNull())
              .groupBy("location", F.year("date").alias("year"), F.month("date").alias("month"))
              .agg(F.sum("rainfall").alias("total"), F.count("rainfall").alias("rows")))
    years = Window.partitionBy("location", "month")
    normal = F.sum("total").over(years) / F.nullif(F.sum("rows").over(years), F.lit(0))
    found = months.select("location", "year", "month", (F.col("total") / F.nullif("rows", F.lit(0))).alias("avg_rainfall"),
                          normal.alias("normal_rainfall"))
    difference = F.col("avg_rainfall") - F.col("normal_rainfall")
    return found.withColumn("anomaly", F.when(F.abs(difference) < 1e-9, 0.0).otherwise(difference))
