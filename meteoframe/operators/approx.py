"""Approximate summaries backed by mergeable sketches, so each task builds a
small sketch and only sketches cross the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank-error knob for percentile_approx: relative error is 1 / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01


def humidity_quantiles(df: DataFrame, value: str = "humidity3pm") -> DataFrame:
    """Approximate 10th, 50th and 90th percentile per location of the dated rows."""
    q = F.percentile_approx(F.col(value), [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (df.where(F.col("date").isNotNull() & F.col("location").isNotNull()
                     & F.col(value).isNotNull())
              .groupBy("location").agg(q.alias("q"))
              .select("location", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90")))


def distinct_locations_by_year(df: DataFrame) -> DataFrame:
    """Approximate number of reporting locations per calendar year."""
    return (df.where(F.col("date").isNotNull())
              .groupBy(F.year("date").alias("year"))
              .agg(F.approx_count_distinct("location", DISTINCT_RSD).cast("bigint").alias("n_locations")))


def heavy_locations(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Locations (null included) holding at least ``share`` of all rows.

    Counts are exact per-location partial aggregates; the threshold comes
    from the table's row count, fetched as one scalar."""
    total = df.count()
    per_loc = df.groupBy("location").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_loc.where(F.col("n_rows") >= F.lit(total * share))
