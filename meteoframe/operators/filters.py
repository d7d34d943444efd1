"""Dashboard filters: location, date range, southern season and rain-today flag.

Every filter compiles to one Spark predicate, so the slice stays a single lazy
``Filter`` that Catalyst pushes into the Parquet scan where it can (date and
flag comparisons become ``PushedFilters``)."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.calendar import SEASON_MONTHS
from meteoframe.schema import ALL


def in_locations(names: Sequence[str] | None) -> Column | None:
    """Exact membership; ``None`` or a list holding ``All`` adds no predicate,
    an empty list selects nothing, repeated names count once."""
    if names is None or ALL in names:
        return None
    distinct = sorted(set(names))
    if not distinct:
        return F.lit(False)
    return F.col("location").isin(distinct)


def in_date_range(date_range: Sequence[dt.date | None] | None) -> Column | None:
    """Both ends inclusive. ``None`` means the default range, i.e. a dated row;
    fewer than two dates mean no date predicate at all."""
    if date_range is None:
        return F.col("date").isNotNull()
    bounds = [d for d in date_range if d is not None]
    if len(bounds) != 2:
        return None
    start, end = bounds
    return F.col("date").between(F.lit(start), F.lit(end))


def in_season(name: str) -> Column | None:
    """Months of one southern season in any year; ``All`` adds no predicate."""
    if name == ALL:
        return None
    if name not in SEASON_MONTHS:
        raise ValueError(f"unknown season {name!r}; expected All or one of {list(SEASON_MONTHS)}")
    return F.month("date").isin(SEASON_MONTHS[name])


def rain_today_is(flag: str) -> Column | None:
    """Case-sensitive flag equality; nulls never match; ``All`` adds no predicate."""
    if flag == ALL:
        return None
    if flag not in ("Yes", "No"):
        raise ValueError(f"unknown rain_today {flag!r}; expected All, Yes or No")
    return F.col("raintoday") == F.lit(flag)


@dataclass(frozen=True)
class SliceSpec:
    """One dashboard filter state. The defaults give the default slice:
    every location, every dated row, all seasons, either flag."""

    locations: tuple[str, ...] | None = None
    date_range: tuple[dt.date | None, ...] | None = None
    season: str = ALL
    rain_today: str = ALL

    def predicate(self) -> Column | None:
        parts = [
            in_locations(self.locations),
            in_date_range(self.date_range),
            in_season(self.season),
            rain_today_is(self.rain_today),
        ]
        parts = [p for p in parts if p is not None]
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out


def year_bounds(date_range: Sequence[dt.date | None] | None) -> Column | None:
    """``year`` limits implied by a two-date range, for tables partitioned by
    year: a predicate on ``date`` alone cannot prune those partitions."""
    bounds = [d for d in (date_range or ()) if d is not None]
    if len(bounds) != 2:
        return None
    return F.col("year").between(bounds[0].year, bounds[1].year)


def apply_filters(df: DataFrame, spec: SliceSpec) -> DataFrame:
    """The slice: ``df`` narrowed by one combined predicate (plus year
    bounds when ``df`` carries a ``year`` column, so its partitions prune)."""
    pred = spec.predicate()
    years = year_bounds(spec.date_range) if "year" in df.columns else None
    if years is not None:
        pred = years if pred is None else pred & years
    return df if pred is None else df.where(pred)


def default_slice(df: DataFrame) -> DataFrame:
    """Rows with a date: what the dashboard shows before any choice is made."""
    return apply_filters(df, SliceSpec())


def has_rows(df: DataFrame) -> bool:
    """Empty-slice guard for callers that render charts."""
    return not df.isEmpty()
