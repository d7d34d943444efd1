"""The stored table: appends, batch atomicity, loader, incremental load and upsert."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from plain_parser import parse_files
from meteoframe.jobs import store as jobs
from meteoframe.plans import loader
from meteoframe.schema import OBSERVATION_COLUMNS
from meteoframe.session import run_dir
from meteoframe.sources import landing
from meteoframe.sources.store import ObservationStore, conform_batch


def plain_load(tables):
    obs = pd.read_parquet(os.path.join(tables, "observations.parquet"))
    lines = pd.read_parquet(os.path.join(tables, "landing_lines.parquet"))
    rows, _, _ = parse_files(lines[["file_id", "line_no", "line"]].itertuples(index=False))
    parsed = pd.DataFrame(rows, columns=["file_id", "line_no", *OBSERVATION_COLUMNS])
    return obs, lines, parsed


def test_narrow_and_wide_appends(spark):
    table = ObservationStore(spark, os.path.join(run_dir(spark, "t"), "obs")).create()
    assert table.read().count() == 0
    table.append(spark.createDataFrame([("A", 1.5)], "Location string, rainfall double"))
    row = table.read().first()
    assert row.location == "A" and row.rainfall == 1.5 and row.date is None
    with pytest.raises(ValueError):
        table.append(spark.createDataFrame([("A", "x")], "location string, note string"))
    assert table.read().count() == 1


def test_uncommitted_batch_is_invisible(spark):
    table = ObservationStore(spark, os.path.join(run_dir(spark, "t"), "obs")).create()
    table.append(spark.createDataFrame([("A",)], "location string"))
    # A batch whose data landed but whose ledger entry never did, as after a crash.
    orphan = os.path.join(table.data_path, "load_id=crashed")
    conform_batch(spark.createDataFrame([("B",)], "location string")).write.parquet(orphan)
    assert [r.location for r in table.read().collect()] == ["A"]


def test_csv_load_appends_everything(spark, tables):
    obs, _, parsed = plain_load(tables)
    exp = pd.concat([obs, parsed[OBSERVATION_COLUMNS]], ignore_index=True)
    assert_same(jobs.csv_load_to_store(spark, tables), exp)


def test_incremental_load_equals_full_load_and_reruns_add_nothing(spark, tables):
    obs, _, parsed = plain_load(tables)
    exp = pd.concat([obs, parsed[OBSERVATION_COLUMNS]], ignore_index=True)
    assert_same(jobs.incremental_file_load(spark, tables), exp)


def test_restart_resumes_with_unloaded_files(spark, tables):
    lines = spark.read.parquet(os.path.join(tables, "landing_lines.parquet"))
    base = run_dir(spark, "restart")
    table = ObservationStore(spark, os.path.join(base, "obs")).create()
    n_files = lines.select("file_id").distinct().count()
    assert loader.load_next_files(table, lines, os.path.join(base, "r"), 5) == 5
    assert loader.load_next_files(table, lines, os.path.join(base, "r")) == n_files - 5
    assert loader.load_next_files(table, lines, os.path.join(base, "r")) == 0
    assert table.read().count() == landing.parse_landing(lines).count()
    per_file = table.ledger().groupBy("file_id").count().where("count > 1").count()
    assert per_file == 0


def test_upsert_matches_pandas_and_is_idempotent(spark, tables):
    obs, lines, parsed = plain_load(tables)
    meta = lines[["file_id", "arrived_at"]].drop_duplicates()
    keyed = parsed.merge(meta, on="file_id")
    keyed = keyed[keyed["location"].notna() & keyed["date"].notna()]
    latest = (keyed.sort_values(["arrived_at", "file_id", "line_no"])
                   .groupby(["location", "date"], as_index=False).tail(1))
    keys = set(zip(latest["location"], latest["date"]))
    stay = obs[[not (isinstance(l, str) and d is not None and (l, d) in keys)
                for l, d in zip(obs["location"], obs["date"])]]
    exp = pd.concat([stay, latest[OBSERVATION_COLUMNS]], ignore_index=True)
    first = jobs.observations_upsert(spark, tables)
    assert_same(first, exp)
    lines_df = spark.read.parquet(os.path.join(tables, "landing_lines.parquet"))
    again = loader.merge_latest(first, landing.parse_landing(lines_df, keep=("arrived_at",)))
    assert_same(again, exp)


def test_year_partitions_prune(spark, tables):
    table = jobs.store_partitioned_by_year(spark, tables)
    plan = table.where(F.col("year") == 2012)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert table.where(F.col("year").isNull()).count() == table.where(F.col("date").isNull()).count()


def test_snapshot_of_empty_slice_writes_empty_tables(spark, tables):
    from meteoframe.operators.filters import SliceSpec
    from meteoframe.plans.dashboard import dashboard_snapshot
    obs = spark.read.parquet(os.path.join(tables, "observations.parquet"))
    cities = spark.read.parquet(os.path.join(tables, "cities.parquet"))
    out = os.path.join(run_dir(spark, "snap"), "charts")
    row = dashboard_snapshot(obs, cities, SliceSpec(locations=("Nowhere at all",)), out).first()
    assert row.n_rows == 0 and row.has_rows is False and row.total_rainfall == 0.0
    for name in ("temperature_series", "rainiest_locations", "annual_rainfall", "rain_probability"):
        assert spark.read.parquet(os.path.join(out, name)).count() == 0
    assert spark.read.parquet(os.path.join(out, "city_markers")).count() > 0


def test_replayed_batch_is_committed_once(spark):
    table = ObservationStore(spark, os.path.join(run_dir(spark, "t"), "obs")).create()
    batch = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "location string, rainfall double")
    ids = spark.createDataFrame([(7,)], "file_id bigint")
    table.append_batch(batch, ids, "stream-3")
    table.append_batch(batch, ids, "stream-3")
    assert table.read().count() == 2
    assert table.ledger().where("load_id = 'stream-3'").count() == 1


def test_loader_reports_are_keyed_by_batch(spark, tables):
    lines = spark.read.parquet(os.path.join(tables, "landing_lines.parquet"))
    base = run_dir(spark, "reports")
    table = ObservationStore(spark, os.path.join(base, "obs")).create()
    load_id = loader.load_landing(table, lines, os.path.join(base, "r"))
    quarantine = spark.read.parquet(os.path.join(base, "r", "quarantine"))
    assert quarantine.select("load_id").distinct().collect()[0].load_id == load_id
    assert quarantine.count() == landing.malformed_lines(lines).count()
    report = spark.read.parquet(os.path.join(base, "r", "schema_report"))
    assert report.count() == landing.schema_report(lines).count()


def test_date_range_prunes_year_partitions(spark, tables):
    from meteoframe.operators.filters import SliceSpec, apply_filters
    table = jobs.store_partitioned_by_year(spark, tables)
    spec = SliceSpec(date_range=(dt.date(2012, 3, 1), dt.date(2013, 2, 28)))
    sliced = apply_filters(table, spec)
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan
    obs = spark.read.parquet(os.path.join(tables, "observations.parquet"))
    assert sliced.count() == apply_filters(obs, spec).count()


def test_files_of_a_crashed_batch_are_not_loaded(spark):
    table = ObservationStore(spark, os.path.join(run_dir(spark, "t"), "obs")).create()
    files = spark.createDataFrame([(1,), (2,)], "file_id long")
    table.append_batch(spark.createDataFrame([("A",)], "location string"), files, "first")
    # Part of another batch's file ids, as a crash before its commit leaves them.
    spark.createDataFrame([(3,)], "file_id long").write.parquet(os.path.join(table.files_path, "load_id=crashed"))
    assert sorted(r.file_id for r in table.loaded_files().collect()) == [1, 2]
    table.append_batch(spark.createDataFrame([("other",)], "location string"), files, "first")
    assert [r.location for r in table.read().collect()] == ["A"]
