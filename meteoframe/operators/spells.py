"""Runs of consecutive days with the same weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dry_spells(observations: DataFrame) -> DataFrame:
    """Per location every longest run of dry days: ``start_date``, ``end_date``, ``n_days``.

    A day is dry if a report says that it didn't rain (``No``) and none that it did
    (``Yes``). Any other day ends a run, as does one without a report.

    Reports are first reduced to one row per station and day, so the window that
    numbers a station's dry days holds at most one row for each day of the calendar.
    Within a run, a day and its number grow together: their difference names the run."""
    def reported(flag: str):
        return F.count_if(F.col("raintoday") == flag)

    days = (observations.where(F.col("location").isNotNull() & F.col("date").isNotNull())
            .groupBy("location", "date").agg(reported("No").alias("dry"), reported("Yes").alias("wet"))
            .where("dry > 0 and wet = 0"))
    number = F.row_number().over(Window.partitionBy("location").orderBy("date"))
    return (days.withColumn("run", F.date_sub("date", number)).groupBy("location", "run")
                .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("n_days"))
                .drop("run"))
