"""Cleaned observations: one spelling per station, uniform rain flags, no repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.schema import OBSERVATION_COLUMNS, RAIN_FLAGS


def is_complete() -> Column:
    """Whether a row has a date and a location that is more than spaces."""
    return F.col("date").isNotNull() & F.coalesce(F.trim("location") != "", F.lit(False))


def common_spellings(observations: DataFrame) -> DataFrame:
    """``location`` and its station's ``common`` spelling, for each location spelled
    otherwise. Spellings of one station differ by case and outer spaces alone; the
    most frequent is the common one, the first of equally frequent ones."""
    seen = observations.where(F.trim("location") != "").groupBy("location").count()
    texts = seen.groupBy(F.trim("location").alias("text")).agg(F.sum("count").alias("count"))
    common = texts.groupBy(F.lower("text").alias("station")).agg(F.min_by("text", F.struct(-F.col("count"), "text")).alias("common"))
    return (seen.join(common, F.lower(F.trim("location")) == F.col("station"))
                .where("location != common").select("location", "common"))


def uniform_flag(name: str) -> Column:
    """``Yes`` or ``No`` however it is spelled; anything else as it is."""
    plain = F.lower(F.trim(name))
    flag = F.col(name)
    for value in RAIN_FLAGS:
        flag = F.when(plain == value.lower(), F.lit(value)).otherwise(flag)
    return flag


def clean(observations: DataFrame) -> DataFrame:
    """The complete rows with common spellings and uniform flags, each distinct row once.

    Differing reports of one day all stay. Only the few locations that are spelled
    otherwise meet the spelling table with a match, and repeated rows are merged inside
    each task first, so a station with very many rows is no burden. Cleaning twice
    changes nothing."""
    spelled = observations.where(is_complete()).join(common_spellings(observations), "location", "left")
    changed = {"location": F.coalesce("common", "location"), "raintoday": uniform_flag("raintoday"),
               "raintomorrow": uniform_flag("raintomorrow")}
    return spelled.withColumns(changed).select(*OBSERVATION_COLUMNS).distinct()
