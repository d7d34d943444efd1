"""Profiling, duplicate and approximate-summary jobs over the stored observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoframe.operators import approx, cleaning, consistency, quality, spells
from meteoframe.schema import OBSERVATION_COLUMNS
from meteoframe.sources.quarantine import set_aside
from meteoframe.sources.tables import observations

_COLS = ", ".join(OBSERVATION_COLUMNS)


def distinct_locations(spark: SparkSession, tables: str) -> DataFrame:
    """The location filter's option list (null included once)."""
    return quality.distinct_locations(observations(spark, tables))


DISTINCT_LOCATIONS_SQL = "SELECT DISTINCT location FROM observations"


def date_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Earliest and latest observation date, the date filter's default."""
    return quality.date_bounds(observations(spark, tables))


DATE_BOUNDS_SQL = "SELECT min(date) AS min_date, max(date) AS max_date FROM observations"


def date_bounds_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Per location: first and last day, distinct days and rows."""
    return quality.date_bounds_by_location(observations(spark, tables))


DATE_BOUNDS_BY_LOCATION_SQL = (
    "SELECT location, min(date) AS min_date, max(date) AS max_date, CAST(count(DISTINCT date) AS BIGINT) AS n_days, "
    "CAST(count(*) AS BIGINT) AS n_rows FROM observations WHERE location IS NOT NULL GROUP BY location")


def observations_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Rows stored more than once with identical values, with their copy count."""
    return quality.exact_duplicates(observations(spark, tables))


OBSERVATIONS_EXACT_DUPLICATES_SQL = (f"SELECT {_COLS}, CAST(count(*) AS BIGINT) AS n_copies FROM observations "
                                     f"GROUP BY ALL HAVING count(*) >= 2")


def observations_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Observations with exact repeats removed."""
    return quality.dedup(observations(spark, tables))


OBSERVATIONS_DEDUP_SQL = f"SELECT DISTINCT {_COLS} FROM observations"


def conflicting_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Station days reported more than once with differing values."""
    return quality.conflicting_reports(observations(spark, tables))


CONFLICTING_REPORTS_SQL = (
    f"SELECT location, date, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct, "
    f"min(rainfall) AS min_rainfall, max(rainfall) AS max_rainfall FROM ("
    f" SELECT {_COLS}, count(*) AS n FROM observations WHERE location IS NOT NULL AND date IS NOT NULL "
    f" GROUP BY ALL) d GROUP BY location, date HAVING count(*) > 1")


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Null count of every stored column."""
    return quality.null_profile(observations(spark, tables))


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS n_nulls FROM observations"
    for i, c in enumerate(OBSERVATION_COLUMNS))


def text_value_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Row count of each exact value of the categorical text columns."""
    return quality.text_value_profile(observations(spark, tables))


TEXT_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS n_rows FROM observations GROUP BY {c}"
    for c in ["windgustdir", "winddir9am", "winddir3pm", "raintoday", "raintomorrow"])


def location_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Location spellings that differ only by case or surrounding white space."""
    return quality.location_name_variants(observations(spark, tables))


LOCATION_NAME_VARIANTS_SQL = (
    "WITH t AS (SELECT location, lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) AS normal_form, "
    " CAST(count(*) AS BIGINT) AS n_rows FROM observations WHERE location IS NOT NULL GROUP BY location) "
    "SELECT normal_form, location, n_rows FROM t WHERE normal_form IN "
    "(SELECT normal_form FROM t GROUP BY normal_form HAVING count(*) > 1)")


def raintomorrow_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Per location, next-day pairs whose rain flags agree."""
    return consistency.raintomorrow_consistency(observations(spark, tables))


RAINTOMORROW_CONSISTENCY_SQL = (
    "SELECT a.location, CAST(count(CASE WHEN a.raintomorrow IN ('Yes', 'No') AND b.raintoday IN ('Yes', 'No') "
    "THEN 1 END) AS BIGINT) AS n_pairs, "
    "CAST(count(CASE WHEN a.raintomorrow IN ('Yes', 'No') AND a.raintomorrow = b.raintoday THEN 1 END) AS BIGINT) "
    "AS n_agree FROM observations a JOIN observations b ON a.location = b.location AND b.date = a.date + 1 "
    "GROUP BY a.location")


def approx_humidity_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of 3 pm humidity per location."""
    return approx.humidity_quantiles(observations(spark, tables))


def approx_distinct_locations_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate number of reporting locations per year."""
    return approx.distinct_locations_by_year(observations(spark, tables))


def approx_heavy_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Locations holding at least one percent of all rows."""
    return approx.heavy_locations(observations(spark, tables))


def station_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per location and year, the share of calendar days with a report."""
    return quality.station_coverage(observations(spark, tables))


STATION_COVERAGE_SQL = (
    "SELECT location, CAST(year(date) AS INT) AS year, CAST(count(DISTINCT date) AS BIGINT) AS n_days, "
    "CAST(dayofyear(make_date(year(date), 12, 31)) AS INT) AS days_in_year, "
    "count(DISTINCT date) / dayofyear(make_date(year(date), 12, 31)) AS coverage, "
    "CAST(count(*) AS BIGINT) AS n_rows FROM observations "
    "WHERE location IS NOT NULL AND date IS NOT NULL GROUP BY location, year(date)")


def clean_observations(spark: SparkSession, tables: str) -> DataFrame:
    """The observations cleaned for the dashboard. Rows without a date or location
    go to the quarantine table ``clean_observations``."""
    rows = observations(spark, tables)
    set_aside(rows.where(~cleaning.is_complete()), "clean_observations")
    return cleaning.clean(rows)


def _flag_sql(name: str) -> str:
    return f"CASE lower(trim({name}, ' ')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' ELSE {name} END AS {name}"


CLEAN_OBSERVATIONS_SQL = (
    "WITH texts AS (SELECT trim(location, ' ') AS text, count(*) AS n FROM observations WHERE trim(location, ' ') <> '' GROUP BY 1), "
    "common AS (SELECT lower(text) AS station, first(text ORDER BY n DESC, text) AS spelling FROM texts GROUP BY 1) "
    "SELECT DISTINCT date, spelling AS location, "
    + ", ".join(_flag_sql(c) if c.startswith("rainto") else c for c in OBSERVATION_COLUMNS[2:])
    + " FROM observations JOIN common ON lower(trim(location, ' ')) = station WHERE date IS NOT NULL")


def dry_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Every unbroken run of days without rain at each location."""
    return spells.dry_spells(observations(spark, tables))


DRY_SPELLS_SQL = (
    "WITH days AS (SELECT location, date FROM observations WHERE location IS NOT NULL AND date IS NOT NULL GROUP BY ALL "
    "HAVING bool_or(coalesce(raintoday = 'No', false)) AND NOT bool_or(coalesce(raintoday = 'Yes', false))), "
    "starts AS (SELECT location, date FROM days d WHERE NOT EXISTS "
    " (SELECT 1 FROM days p WHERE p.location = d.location AND p.date = d.date - 1)), "
    "ends AS (SELECT location, date FROM days d WHERE NOT EXISTS "
    " (SELECT 1 FROM days n WHERE n.location = d.location AND n.date = d.date + 1)) "
    "SELECT s.location, s.date AS start_date, min(e.date) AS end_date, CAST(min(e.date) - s.date + 1 AS BIGINT) AS n_days "
    "FROM starts s JOIN ends e ON e.location = s.location AND e.date >= s.date GROUP BY s.location, s.date")
