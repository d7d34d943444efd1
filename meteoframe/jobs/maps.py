"""Map page jobs over the city table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.operators import cities as city_ops
from meteoframe.sources.quarantine import set_aside
from meteoframe.sources.tables import cities, observations


def city_table_check(spark: SparkSession, tables: str) -> DataFrame:
    """The city table with a flag for rows that can be placed on the map. The others
    also go to the quarantine table ``city_table_check``."""
    checked = city_ops.city_table_check(cities(spark, tables))
    set_aside(checked.where(~F.col("placeable")), "city_table_check")
    return checked


CITY_TABLE_CHECK_SQL = ("SELECT city, lat, lon, temp, humidity, coalesce(lat IS NOT NULL AND lon IS NOT NULL "
                        "AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS placeable FROM cities")


def map_centre(spark: SparkSession, tables: str) -> DataFrame:
    """Plain mean of the city coordinates."""
    return city_ops.map_centre(cities(spark, tables))


MAP_CENTRE_SQL = "SELECT avg(lat) AS lat, avg(lon) AS lon FROM cities"


def city_markers(spark: SparkSession, tables: str) -> DataFrame:
    """One marker per placeable city with its HTML popup."""
    return city_ops.city_markers(cities(spark, tables))


_POPUP_SQL = ("'<b>' || replace(replace(replace(replace(replace(city, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
              "'\"', '&quot;'), '''', '&#x27;') || '</b><br>Temp: ' || coalesce(CAST(temp AS VARCHAR), 'n/a') "
              "|| ' °C<br>Humidity: ' || coalesce(CAST(humidity AS VARCHAR), 'n/a') || '%'")
CITY_MARKERS_SQL = (f"SELECT city, lat, lon, {_POPUP_SQL} AS popup FROM cities "
                    "WHERE lat IS NOT NULL AND lon IS NOT NULL")


def city_map_layer(spark: SparkSession, tables: str) -> DataFrame:
    """Markers together with the map centre on every row."""
    return city_ops.city_map_layer(cities(spark, tables))


CITY_MAP_LAYER_SQL = (f"SELECT city, lat, lon, {_POPUP_SQL} AS popup, "
                      "(SELECT avg(lat) FROM cities) AS centre_lat, (SELECT avg(lon) FROM cities) AS centre_lon "
                      "FROM cities WHERE lat IS NOT NULL AND lon IS NOT NULL")


def city_markers_observed(spark: SparkSession, tables: str) -> DataFrame:
    """Markers carrying observed means instead of the fixed readings."""
    return city_ops.city_markers_observed(cities(spark, tables), observations(spark, tables))


CITY_MARKERS_OBSERVED_SQL = (
    "SELECT c.city, c.lat, c.lon, o.t AS obs_avg_temp, o.h AS obs_avg_humidity, "
    "CAST(coalesce(o.n, 0) AS BIGINT) AS n_rows FROM cities c LEFT JOIN ("
    " SELECT location, avg(maxtemp) AS t, avg(humidity3pm) AS h, count(*) AS n FROM observations "
    " WHERE date IS NOT NULL GROUP BY location) o ON o.location = c.city "
    "WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL")
