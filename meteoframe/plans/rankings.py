"""Ranking plans built from the filter and metric operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meteoframe.operators import metrics
from meteoframe.operators.filters import SliceSpec, apply_filters


def rainiest_in_season(observations: DataFrame, season: str = "Summer", k: int = 5) -> DataFrame:
    """The ``k`` locations with the highest mean rainfall within one southern
    season of any year (undated rows never match a season)."""
    return metrics.rainiest_locations(apply_filters(observations, SliceSpec(date_range=(), season=season)), k)
