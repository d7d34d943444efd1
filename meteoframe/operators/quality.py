"""Data-quality views over the observation table: filter option lists,
duplicate and conflict detection, null and value profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.text import normal_form
from meteoframe.schema import CATEGORICAL_COLUMNS, OBSERVATION_COLUMNS
from meteoframe.session import dealt_out


def distinct_locations(df: DataFrame) -> DataFrame:
    """Option list of the location filter, null kept as one value."""
    return df.select("location").distinct()


def date_bounds(df: DataFrame) -> DataFrame:
    """Earliest and latest non-null date: the default of the date filter."""
    return df.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def date_bounds_by_location(df: DataFrame) -> DataFrame:
    """Per location: first and last day, distinct dated days, and all rows.

    The distinct-day count is two-level (distinct (location, date) first, then
    count), so it partially aggregates instead of collecting a per-location set."""
    located = df.where(F.col("location").isNotNull())
    per_day = (located.groupBy("location", "date")
                      .agg(F.count(F.lit(1)).alias("_n")))
    return (per_day.groupBy("location")
                   .agg(F.min("date").alias("min_date"),
                        F.max("date").alias("max_date"),
                        F.count("date").alias("n_days"),
                        F.sum("_n").cast("bigint").alias("n_rows")))


def _equal_together(df: DataFrame) -> DataFrame:
    """The observation columns, with equal rows in one task. Few rows are equal, so
    grouping them before they are dealt out would fill memory and save nothing."""
    return dealt_out(df.select(*OBSERVATION_COLUMNS), df.count(), *OBSERVATION_COLUMNS)


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Groups of rows equal in all 23 columns (null equals null) with two or more members."""
    return (_equal_together(df).groupBy(*OBSERVATION_COLUMNS)
              .agg(F.count(F.lit(1)).alias("n_copies"))
              .where(F.col("n_copies") >= 2))


def dedup(df: DataFrame) -> DataFrame:
    """One row per distinct 23-column combination."""
    return _equal_together(df).distinct()


def conflicting_reports(df: DataFrame) -> DataFrame:
    """Station days reported more than once with differing rows.

    Rows are collapsed to distinct full rows first, so a day's many sensor
    reports are never gathered into one list."""
    keyed = df.where(F.col("location").isNotNull() & F.col("date").isNotNull())
    distinct_rows = (_equal_together(keyed).groupBy(*OBSERVATION_COLUMNS)
                          .agg(F.count(F.lit(1)).alias("_n")))
    return (distinct_rows.groupBy("location", "date")
                         .agg(F.sum("_n").cast("bigint").alias("n_rows"),
                              F.count(F.lit(1)).alias("n_distinct"),
                              F.min("rainfall").alias("min_rainfall"),
                              F.max("rainfall").alias("max_rainfall"))
                         .where(F.col("n_distinct") > 1))


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every stored column, computed in one scan and unpivoted."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in OBSERVATION_COLUMNS],
    )
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(c).cast("bigint").alias("n_nulls"))
        for i, c in enumerate(OBSERVATION_COLUMNS)
    ])
    return (counts.select(F.col("_rows").alias("n_rows"), F.explode(pairs).alias("p"))
                  .select("p.column_name", F.col("p.position").cast("int").alias("position"),
                          "n_rows", "p.n_nulls"))


def text_value_profile(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Count of each exact value (null included) of the categorical text columns.

    One pass: each row is unpivoted into (column, value) pairs that are
    partially aggregated before the shuffle."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in columns])
    return (df.select(F.explode(pairs).alias("p"))
              .groupBy("p.column_name", "p.value")
              .agg(F.count(F.lit(1)).alias("n_rows")))


def location_name_variants(df: DataFrame) -> DataFrame:
    """Spellings of a location that differ only by case or surrounding white space."""
    per_text = (df.where(F.col("location").isNotNull())
                  .groupBy("location").agg(F.count(F.lit(1)).alias("n_rows"))
                  .withColumn("normal_form", normal_form(F.col("location"))))
    shared = (per_text.groupBy("normal_form").agg(F.count(F.lit(1)).alias("_k"))
                      .where(F.col("_k") > 1).select("normal_form"))
    return per_text.join(shared, "normal_form").select("normal_form", "location", "n_rows")


def station_coverage(df: DataFrame) -> DataFrame:
    """Per location and calendar year: distinct days reported, the days of
    that year, their ratio, and all rows. Distinct days are counted from
    (location, day) groups, a partial aggregate, never a per-station set."""
    per_day = (df.where(F.col("location").isNotNull() & F.col("date").isNotNull())
                 .groupBy("location", "date").agg(F.count(F.lit(1)).alias("_n")))
    year = F.year("date")
    per_year = (per_day.groupBy("location", year.alias("year"))
                       .agg(F.count(F.lit(1)).alias("n_days"), F.sum("_n").cast("bigint").alias("n_rows")))
    days = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    return per_year.select("location", F.col("year").cast("int").alias("year"), "n_days",
                           days.cast("int").alias("days_in_year"),
                           (F.col("n_days") / days).alias("coverage"), "n_rows")
