"""Jobs that write the stored observation table; each run writes under a
fresh folder of the shared checkpoint location and returns the table read back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meteoframe.operators.filters import SliceSpec
from meteoframe.plans import loader
from meteoframe.plans.dashboard import dashboard_snapshot as snapshot
from meteoframe.session import run_dir
from meteoframe.sources import landing, store
from meteoframe.sources.tables import cities, landing_lines, observations

# Files per batch of the incremental load: small enough that a stopped run
# loses little work, large enough to keep per-batch overhead low.
INCREMENTAL_BATCHES = 3


def _seeded_store(spark: SparkSession, tables: str, name: str) -> tuple[store.ObservationStore, str]:
    base = run_dir(spark, name)
    table = store.ObservationStore(spark, os.path.join(base, "observations")).create()
    table.append(observations(spark, tables))
    return table, base


def store_double_append(spark: SparkSession, tables: str) -> DataFrame:
    """The stored table after appending the observations twice, read back."""
    table = store.ObservationStore(spark, os.path.join(run_dir(spark, "double_append"), "observations")).create()
    obs = observations(spark, tables)
    table.append(obs)
    table.append(obs)
    return table.read()


def store_partitioned_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """The observations rewritten partitioned by year, read back."""
    return store.write_partitioned_by_year(observations(spark, tables),
                                           os.path.join(run_dir(spark, "by_year"), "observations"))


def csv_load_to_store(spark: SparkSession, tables: str) -> DataFrame:
    """The stored table after the loader appended every landing file."""
    table, base = _seeded_store(spark, tables, "csv_load")
    loader.load_landing(table, landing_lines(spark, tables), os.path.join(base, "reports"))
    return table.read()


def incremental_file_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the landing files in a few batches, as a job stopped and restarted
    between batches would, then once more to show a rerun adds nothing."""
    table, base = _seeded_store(spark, tables, "incremental_load")
    lines = landing_lines(spark, tables)
    n_files = lines.select("file_id").distinct().count()
    per_batch = max(1, -(-n_files // INCREMENTAL_BATCHES))
    while loader.load_next_files(table, lines, os.path.join(base, "reports"), per_batch) > 0:
        pass
    return table.read()


def observations_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The stored table after merging landing rows by location and date."""
    rows = landing.parse_landing(landing_lines(spark, tables), keep=("arrived_at",))
    merged = loader.merge_latest(observations(spark, tables), rows)
    path = os.path.join(run_dir(spark, "upsert"), "observations")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dashboard_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Headline row of the default slice; its chart tables are written beside it."""
    return snapshot(observations(spark, tables), cities(spark, tables), SliceSpec(),
                    os.path.join(run_dir(spark, "dashboard"), "charts"))


_COLS = ", ".join(store.OBSERVATION_COLUMNS)
STORE_DOUBLE_APPEND_SQL = f"SELECT {_COLS} FROM observations UNION ALL SELECT {_COLS} FROM observations"
STORE_PARTITIONED_BY_YEAR_SQL = f"SELECT {_COLS}, CAST(year(date) AS INT) AS year FROM observations"
