"""Label consistency: does a row's rain-tomorrow flag agree with the same
station's rain-today flag on the next calendar day?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def raintomorrow_consistency(df: DataFrame) -> DataFrame:
    """Per location with at least one (day d, day d+1) row pair: the pairs
    whose two flags are both exactly ``Yes``/``No``, and how many agree.

    Pairs are counted, never built: each side is reduced to per-(location, day)
    flag counts first, and the counts are multiplied after an equi-join on
    (location, day). A station with many reports per day therefore costs one
    row per day, not the square of its reports."""
    keyed = df.where(F.col("location").isNotNull() & F.col("date").isNotNull())
    today = (keyed.groupBy("location", "date")
                  .agg(F.count_if(F.col("raintomorrow") == "Yes").alias("t_yes"),
                       F.count_if(F.col("raintomorrow") == "No").alias("t_no")))
    nextday = (keyed.groupBy("location", F.date_sub("date", 1).alias("date"))
                    .agg(F.count_if(F.col("raintoday") == "Yes").alias("n_yes"),
                         F.count_if(F.col("raintoday") == "No").alias("n_no")))
    paired = today.join(nextday, ["location", "date"])
    return (paired.groupBy("location")
                  .agg(F.sum((F.col("t_yes") + F.col("t_no")) * (F.col("n_yes") + F.col("n_no")))
                        .cast("bigint").alias("n_pairs"),
                       F.sum(F.col("t_yes") * F.col("n_yes") + F.col("t_no") * F.col("n_no"))
                        .cast("bigint").alias("n_agree")))
