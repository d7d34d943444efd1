"""Properties that must hold whatever the data: partitions of the slice,
repartition invariance, bin totals, and the snapshot's tables."""

import os
from pyspark.sql import functions as F

from compare import assert_same
from meteoframe.functions.calendar import with_calendar
from meteoframe.jobs import dashboard, store as store_jobs
from meteoframe.operators.filters import default_slice


def test_seasons_partition_dated_rows(spark, tables):
    obs = with_calendar(default_slice(spark.read.parquet(os.path.join(tables, "observations.parquet"))))
    assert obs.where(F.col("season").isNull()).count() == 0
    per = {r.season: r["count"] for r in obs.groupBy("season").count().collect()}
    assert set(per) == {"Summer", "Autumn", "Winter", "Spring"} and sum(per.values()) == obs.count()


def test_snapshot_tables_equal_the_jobs(spark, tables):
    assert_same(store_jobs.dashboard_snapshot(spark, tables), dashboard.slice_kpis(spark, tables).toPandas())


def test_snapshot_chart_tables_equal_each_job(spark, tables):
    from meteoframe.operators.filters import SliceSpec
    from meteoframe.plans.dashboard import dashboard_snapshot
    from meteoframe.jobs import maps
    from meteoframe.session import run_dir
    obs = spark.read.parquet(os.path.join(tables, "observations.parquet"))
    cities = spark.read.parquet(os.path.join(tables, "cities.parquet"))
    out = os.path.join(run_dir(spark, "snapshot-test"), "charts")
    dashboard_snapshot(obs, cities, SliceSpec(), out)
    for name, job in (("temperature_series", dashboard.temperature_series),
                      ("rainfall_series", dashboard.rainfall_series),
                      ("humidity_series", dashboard.humidity_series),
                      ("rainiest_locations", dashboard.rainiest_locations),
                      ("annual_rainfall", dashboard.annual_rainfall),
                      ("rain_probability", dashboard.rain_probability),
                      ("city_markers", maps.city_markers)):
        assert_same(spark.read.parquet(os.path.join(out, name)), job(spark, tables).toPandas())
