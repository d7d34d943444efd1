"""Tasks get a fixed number of rows, so more rows make more tasks and not larger ones."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from meteoframe.operators import quality
from meteoframe.schema import OBSERVATION_SCHEMA
from meteoframe.session import dealt_out
from meteoframe.streaming.landing import over_cores


def reports(spark, n):
    """``n`` different rows, each of them twice."""
    made = {"date": F.date_add(F.lit("2010-01-01").cast("date"), (F.col("id") % 3000).cast("int")),
            "location": F.concat(F.lit("Station "), F.col("id") % 40), "rainfall": F.col("id").cast("double"), "humidity3pm": F.col("id") % 50}
    rows = spark.range(n).union(spark.range(n))
    return rows.select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields])


@pytest.mark.parametrize("find, found", [(quality.dedup, 600), (quality.exact_duplicates, 600)])
def test_equal_rows_are_found_in_small_tasks(spark, monkeypatch, find, found):
    monkeypatch.setattr(quality, "dealt_out", partial(dealt_out, per_task=50))
    result = find(reports(spark, 600))
    assert result.rdd.getNumPartitions() == 24 and result.count() == found


def test_conflicting_reports_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "dealt_out", partial(dealt_out, per_task=50))
    rows = reports(spark, 3001).where("location = 'Station 0'")
    found = quality.conflicting_reports(rows).collect()
    assert [(r.n_rows, r.n_distinct, r.min_rainfall, r.max_rainfall) for r in found] == [(4, 2, 0.0, 3000.0)]


def test_a_streams_files_are_dealt_over_the_cores(spark):
    files = over_cores(spark.range(10).withColumnRenamed("id", "file_id"))
    assert files.rdd.getNumPartitions() == 3 * spark.sparkContext.defaultParallelism and files.count() == 10
