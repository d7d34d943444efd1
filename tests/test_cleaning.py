"""Cleaned observations, dry spells, one large CSV file and the quarantine tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from meteoframe.jobs import quality
from meteoframe.operators import cleaning, spells
from meteoframe.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from meteoframe.sources.quarantine import rejected
from meteoframe.sources.tables import observations

DAY = dt.date(2015, 12, 25)


def rows(spark, cells):
    """Observations with the given columns; the others are null."""
    filled = [tuple(cell.get(name) for name in OBSERVATION_COLUMNS) for cell in cells]
    return spark.createDataFrame(filled, OBSERVATION_SCHEMA)


def last_run(spark, job):
    found = rejected(spark, job)
    run = found.agg(F.max_by("run", "set_aside_at")).first()[0]
    return found.where(F.col("run") == run).drop("run", "set_aside_at")


def test_common_spelling_and_flags(spark):
    places = [" aB", "Ab", "Ab ", "aB", None, "  ", "C"]
    found = cleaning.clean(rows(spark, [{"date": DAY, "location": place, "raintoday": flag, "rainfall": 1.5}
                                        for place in places for flag in (" yes", "YES", "maybe ", None)]))
    assert sorted((r.location, r.raintoday or "") for r in found.collect()) == [
        (place, flag) for place in ("Ab", "C") for flag in ("", "Yes", "maybe ")]


def test_cleaning_twice_changes_nothing(spark, tables):
    once = cleaning.clean(observations(spark, tables)).persist()
    twice = cleaning.clean(once)
    assert once.exceptAll(twice).isEmpty() and twice.count() == once.count()
    once.unpersist()


def test_dry_spells_against_a_walk_over_all_days(spark):
    """Month and year ends, leap days, gaps and conflicting reports."""
    draw = random.Random(4)
    reports = [(place, DAY + dt.timedelta(draw.randrange(90)), draw.choice(["No"] * 9 + ["Yes", "no", None]))
               for place in ("A", "B", "a ") for _ in range(150)]
    flags = {}
    for place, day, flag in reports:
        flags.setdefault((place, day), set()).add(flag)
    expected = []
    for place in ("A", "B", "a "):
        start = None
        for n in range(92):
            day = DAY + dt.timedelta(n)
            dry = "No" in flags.get((place, day), ()) and "Yes" not in flags[place, day]
            if dry and start is None:
                start = day
            elif not dry and start is not None:
                expected.append((place, start, day - dt.timedelta(1), (day - start).days))
                start = None
    frame = rows(spark, [{"location": p, "date": d, "raintoday": f} for p, d, f in reports + [(None, DAY, "No"), ("A", None, "No")]])
    assert sorted(tuple(row) for row in spells.dry_spells(frame).collect()) == sorted(expected)
