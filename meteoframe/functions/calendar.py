"""Calendar columns derived from the observation date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Southern-hemisphere seasons by calendar month.
SEASON_MONTHS = {
    "Summer": [12, 1, 2],
    "Autumn": [3, 4, 5],
    "Winter": [6, 7, 8],
    "Spring": [9, 10, 11],
}


def parse_date(text: Column, fmt: str = "yyyy-M-d") -> Column:
    """Text as a date in ``fmt``; text that does not fit, or names no real
    day, becomes null and the row stays."""
    return F.try_to_date(text, fmt)


def parse_timestamp(text: Column, fmt: str = "yyyy-M-d H:m:s") -> Column:
    """Text as a timestamp (session time zone, UTC by default); bad text is null."""
    return F.try_to_timestamp(text, F.lit(fmt))


def utc_midnight(date: Column) -> Column:
    """Midnight UTC starting ``date``, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * F.lit(86400))


def season_of_month(month: Column) -> Column:
    """Season name for a month number; null for a null month."""
    expr = None
    for name, months in SEASON_MONTHS.items():
        cond = month.isin(months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def season_of(date: Column) -> Column:
    return season_of_month(F.month(date))


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Append year, month and southern season; all null when the date is."""
    d = F.col(date_col)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "season": season_of(d),
    })
