"""Dashboard jobs over the stored observations: each takes a session and the
folder holding the tables, and returns the result as a lazy DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their own names; the test suite checks the jobs against them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.calendar import with_calendar
from meteoframe.operators import binning, metrics
from meteoframe.operators.filters import SliceSpec, apply_filters, default_slice
from meteoframe.schema import OBSERVATION_COLUMNS
from meteoframe.sources.tables import observations

CHOSEN_LOCATIONS = ("Wirrandel Point", "Yeduro Creek", "Nowhere Flats")
CHOSEN_DATES = (dt.date(2012, 3, 1), dt.date(2014, 2, 28))
COMBINED = SliceSpec(locations=CHOSEN_LOCATIONS, date_range=(dt.date(2008, 6, 1), dt.date(2016, 5, 31)),
                     season="Winter", rain_today="Yes")

_COLS = ", ".join(OBSERVATION_COLUMNS)
_SEASON_SQL = ("CASE WHEN month(date) IN (12, 1, 2) THEN 'Summer' WHEN month(date) IN (3, 4, 5) THEN 'Autumn' "
               "WHEN month(date) IN (6, 7, 8) THEN 'Winter' WHEN month(date) IN (9, 10, 11) THEN 'Spring' END")


def filter_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Observations of three chosen locations (exact names; one matches none)."""
    return apply_filters(observations(spark, tables), SliceSpec(locations=CHOSEN_LOCATIONS, date_range=()))


FILTER_LOCATIONS_SQL = (f"SELECT {_COLS} FROM observations "
                        "WHERE location IN ('Wirrandel Point', 'Yeduro Creek', 'Nowhere Flats')")


def filter_date_range(spark: SparkSession, tables: str) -> DataFrame:
    """Observations dated 2012-03-01 to 2014-02-28, both inclusive."""
    return apply_filters(observations(spark, tables), SliceSpec(date_range=CHOSEN_DATES))


FILTER_DATE_RANGE_SQL = (f"SELECT {_COLS} FROM observations "
                         "WHERE date BETWEEN DATE '2012-03-01' AND DATE '2014-02-28'")


def filter_rain_today(spark: SparkSession, tables: str) -> DataFrame:
    """Observations whose rain-today flag is exactly No."""
    return apply_filters(observations(spark, tables), SliceSpec(date_range=(), rain_today="No"))


FILTER_RAIN_TODAY_SQL = f"SELECT {_COLS} FROM observations WHERE raintoday = 'No'"


def filter_season(spark: SparkSession, tables: str) -> DataFrame:
    """Observations of southern summer (December to February) in any year."""
    return apply_filters(observations(spark, tables), SliceSpec(date_range=(), season="Summer"))


FILTER_SEASON_SQL = f"SELECT {_COLS} FROM observations WHERE month(date) IN (12, 1, 2)"


def filter_combined(spark: SparkSession, tables: str) -> DataFrame:
    """Observations meeting a location, date-range, winter and rain-today choice together."""
    return apply_filters(observations(spark, tables), COMBINED)


FILTER_COMBINED_SQL = (f"SELECT {_COLS} FROM observations "
                       "WHERE location IN ('Wirrandel Point', 'Yeduro Creek', 'Nowhere Flats') "
                       "AND date BETWEEN DATE '2008-06-01' AND DATE '2016-05-31' "
                       "AND month(date) IN (6, 7, 8) AND raintoday = 'Yes'")


def slice_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """The four headline figures, row count and has_rows over the default slice."""
    return metrics.kpis(default_slice(observations(spark, tables)))


_KPI_SQL = ("avg(maxtemp) AS avg_temp, avg(humidity3pm) AS avg_humidity, "
            "coalesce(sum(rainfall), 0.0) AS total_rainfall, "
            "CAST(count(CASE WHEN raintoday = 'Yes' THEN 1 END) AS BIGINT) AS rainy_days, "
            "CAST(count(*) AS BIGINT) AS n_rows")
SLICE_KPIS_SQL = f"SELECT {_KPI_SQL}, count(*) > 0 AS has_rows FROM observations WHERE date IS NOT NULL"


def temperature_series(spark: SparkSession, tables: str) -> DataFrame:
    """Chart points (location, date, maxtemp), one per dated row."""
    return metrics.series(default_slice(observations(spark, tables)), "maxtemp")


def rainfall_series(spark: SparkSession, tables: str) -> DataFrame:
    """Chart points (location, date, rainfall), one per dated row."""
    return metrics.series(default_slice(observations(spark, tables)), "rainfall")


def humidity_series(spark: SparkSession, tables: str) -> DataFrame:
    """Chart points (location, date, humidity3pm), one per dated row."""
    return metrics.series(default_slice(observations(spark, tables)), "humidity3pm")


TEMPERATURE_SERIES_SQL = "SELECT location, date, maxtemp FROM observations WHERE date IS NOT NULL"
RAINFALL_SERIES_SQL = "SELECT location, date, rainfall FROM observations WHERE date IS NOT NULL"
HUMIDITY_SERIES_SQL = "SELECT location, date, humidity3pm FROM observations WHERE date IS NOT NULL"


def rainfall_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Mean rainfall per location over the default slice."""
    return metrics.rainfall_by_location(default_slice(observations(spark, tables)))


RAINFALL_BY_LOCATION_SQL = ("SELECT location, avg(rainfall) AS avg_rainfall FROM observations "
                            "WHERE date IS NOT NULL AND location IS NOT NULL GROUP BY location")


def rainiest_locations(spark: SparkSession, tables: str) -> DataFrame:
    """The five locations with the highest mean rainfall."""
    return metrics.rainiest_locations(default_slice(observations(spark, tables)))


RAINIEST_LOCATIONS_SQL = ("SELECT CAST(row_number() OVER (ORDER BY avg_rainfall DESC NULLS LAST, location) AS INT) "
                          "AS rank, location, avg_rainfall FROM (" + RAINFALL_BY_LOCATION_SQL + ") t "
                          "ORDER BY avg_rainfall DESC NULLS LAST, location LIMIT 5")


def annual_rainfall(spark: SparkSession, tables: str) -> DataFrame:
    """Mean rainfall per calendar year, all locations pooled."""
    return metrics.annual_rainfall(default_slice(observations(spark, tables)))


ANNUAL_RAINFALL_SQL = ("SELECT CAST(year(date) AS INT) AS year, avg(rainfall) AS avg_rainfall "
                       "FROM observations WHERE date IS NOT NULL GROUP BY 1")


def humidity_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Every dated row with its equal-width 3 pm humidity bin and label."""
    rows = default_slice(observations(spark, tables)).select("location", "date", "humidity3pm")
    return binning.humidity_bins(rows)


def rain_probability(spark: SparkSession, tables: str) -> DataFrame:
    """Share of rows followed by rain per humidity bin of the default slice."""
    return binning.rain_probability(default_slice(observations(spark, tables)))


def rainiest_locations_by_season(spark: SparkSession, tables: str) -> DataFrame:
    """The five rainiest locations within each southern season."""
    return metrics.rainiest_locations_by_season(observations(spark, tables))


RAINIEST_LOCATIONS_BY_SEASON_SQL = (
    "SELECT season, CAST(rank AS INT) AS rank, location, avg_rainfall FROM ("
    " SELECT season, location, avg_rainfall, row_number() OVER (PARTITION BY season "
    "   ORDER BY avg_rainfall DESC NULLS LAST, location) AS rank FROM ("
    f"  SELECT {_SEASON_SQL} AS season, location, avg(rainfall) AS avg_rainfall FROM observations"
    "   WHERE date IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2) a) b WHERE rank <= 5")


def kpis_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Headline figures per location, as if each were chosen alone."""
    obs = default_slice(observations(spark, tables)).where(F.col("location").isNotNull())
    return metrics.kpis_by(obs, ["location"])


KPIS_BY_LOCATION_SQL = (f"SELECT location, {_KPI_SQL} FROM observations "
                        "WHERE date IS NOT NULL AND location IS NOT NULL GROUP BY location")


def kpis_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Headline figures per calendar year."""
    return metrics.kpis_by(default_slice(observations(spark, tables)), [F.year("date").alias("year")])


KPIS_BY_YEAR_SQL = (f"SELECT CAST(year(date) AS INT) AS year, {_KPI_SQL} FROM observations "
                    "WHERE date IS NOT NULL GROUP BY 1")


def kpi_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Headline figures for every location x season x rain-today choice, All included."""
    return metrics.kpi_cube(observations(spark, tables))


KPI_CUBE_SQL = (
    "WITH b AS (SELECT location AS loc, " + _SEASON_SQL + " AS season, "
    " CASE WHEN raintoday IN ('Yes', 'No') THEN raintoday END AS rt, maxtemp, humidity3pm, rainfall, raintoday"
    " FROM observations WHERE date IS NOT NULL), "
    "l AS (SELECT loc AS lv, loc FROM b WHERE loc IS NOT NULL GROUP BY loc UNION ALL SELECT 'All', NULL), "
    "x AS (SELECT * FROM b, (SELECT 0 AS al UNION ALL SELECT 1) a1, (SELECT 0 AS asn UNION ALL SELECT 1) a2, "
    " (SELECT 0 AS art UNION ALL SELECT 1) a3 "
    " WHERE (al = 1 OR loc IS NOT NULL) AND (art = 1 OR rt IS NOT NULL)) "
    f"SELECT CASE WHEN al = 1 THEN 'All' ELSE loc END AS location, "
    " CASE WHEN asn = 1 THEN 'All' ELSE season END AS season, "
    f" CASE WHEN art = 1 THEN 'All' ELSE rt END AS rain_today, {_KPI_SQL} "
    "FROM x GROUP BY 1, 2, 3")


def annual_rainfall_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Mean rainfall and rows per location and calendar year."""
    return metrics.annual_rainfall_by_location(observations(spark, tables))


ANNUAL_RAINFALL_BY_LOCATION_SQL = (
    "SELECT location, CAST(year(date) AS INT) AS year, avg(rainfall) AS avg_rainfall, "
    "CAST(count(*) AS BIGINT) AS n_rows FROM observations "
    "WHERE date IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2")


def rain_probability_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Rain probability by humidity bin, bins spanning each location's own slice."""
    obs = default_slice(observations(spark, tables)).where(F.col("location").isNotNull())
    return binning.rain_probability(obs, group=["location"])


def rain_probability_by_season(spark: SparkSession, tables: str) -> DataFrame:
    """Rain probability by humidity bin, bins spanning each season's own slice."""
    obs = with_calendar(default_slice(observations(spark, tables)))
    return binning.rain_probability(obs, group=["season"])


def daily_location_means(spark: SparkSession, tables: str) -> DataFrame:
    """One chart point per location and day, averaging repeated reports."""
    return metrics.daily_location_means(observations(spark, tables))


DAILY_LOCATION_MEANS_SQL = (
    "SELECT location, date, avg(maxtemp) AS maxtemp, avg(rainfall) AS rainfall, avg(humidity3pm) AS humidity3pm, "
    "CAST(count(*) AS BIGINT) AS n_reports FROM observations "
    "WHERE location IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2")


def monthly_means_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Per location and calendar month, means of the three charted measures."""
    return metrics.monthly_means_by_location(observations(spark, tables))


MONTHLY_MEANS_BY_LOCATION_SQL = (
    "SELECT location, CAST(month(date) AS INT) AS month, avg(maxtemp) AS avg_maxtemp, "
    "avg(rainfall) AS avg_rainfall, avg(humidity3pm) AS avg_humidity, CAST(count(*) AS BIGINT) AS n_rows "
    "FROM observations WHERE location IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2")


def monthly_rainfall_anomaly(spark: SparkSession, tables: str) -> DataFrame:
    """How far each month's mean rainfall lies above or below that calendar month's mean over all years."""
    return metrics.monthly_rainfall_anomaly(observations(spark, tables))


MONTHLY_RAINFALL_ANOMALY_SQL = """
WITH dated AS (SELECT location, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, rainfall
               FROM observations WHERE location IS NOT NULL AND date IS NOT NULL),
     normals AS (SELECT location, month, avg(rainfall) AS normal_rainfall FROM dated GROUP BY ALL),
     months AS (SELECT location, year, month, avg(rainfall) AS avg_rainfall FROM dated GROUP BY ALL)
SELECT location, year, month, avg_rainfall, normal_rainfall,
       CASE WHEN abs(avg_rainfall - normal_rainfall) < 1e-9 THEN 0 ELSE avg_rainfall - normal_rainfall END AS anomaly
FROM months JOIN normals USING (location, month)"""


def calendar_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Observations with year, month and southern season added."""
    return with_calendar(observations(spark, tables))


CALENDAR_COLUMNS_SQL = (f"SELECT {_COLS}, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, "
                        f"{_SEASON_SQL} AS season FROM observations")
