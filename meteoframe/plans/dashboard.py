"""The dashboard job for one filter state: headline figures plus every chart
table, all from a single computation of the slice."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from meteoframe.operators import binning, metrics
from meteoframe.operators.cities import city_markers
from meteoframe.operators.filters import SliceSpec, apply_filters

SLICE_COLUMNS = ["location", "date", "maxtemp", "rainfall", "humidity3pm", "raintoday", "raintomorrow"]


def dashboard_snapshot(observations: DataFrame, cities: DataFrame, spec: SliceSpec, out_dir: str) -> DataFrame:
    """Write the chart tables of one slice under ``out_dir`` and return the
    headline row (read back from its written table).

    The slice is persisted (memory, spilling to disk) so the seven outputs
    share one scan; a lost executor's blocks are recomputed from the scan.
    An empty slice writes empty chart tables."""
    rows = apply_filters(observations, spec).select(*SLICE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = {
            "kpis": metrics.kpis(rows),
            "temperature_series": metrics.series(rows, "maxtemp"),
            "rainfall_series": metrics.series(rows, "rainfall"),
            "humidity_series": metrics.series(rows, "humidity3pm"),
            "rainiest_locations": metrics.rainiest_locations(rows),
            "annual_rainfall": metrics.annual_rainfall(rows),
            "rain_probability": binning.rain_probability(rows),
            "city_markers": city_markers(cities),
        }
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    finally:
        rows.unpersist()
    return observations.sparkSession.read.parquet(os.path.join(out_dir, "kpis"))
