"""The loader: landing CSV files into the stored observation table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.schema import OBSERVATION_COLUMNS
from meteoframe.session import checkpointed
from meteoframe.sources import landing
from meteoframe.sources.store import ObservationStore


def load_landing(store: ObservationStore, lines: DataFrame, report_dir: str) -> str:
    """Parse all landing files, write the per-file schema report and the
    quarantined lines beside the table, and append the good rows as one batch.

    Reports go under the batch's own ``load_id=<id>`` folder, written before
    the batch commits, so report rows of a load that never committed are
    told apart by the ledger, like the rows themselves."""
    load_id = uuid.uuid4().hex
    for name, report in (("schema_report", landing.schema_report(lines)),
                         ("quarantine", landing.malformed_lines(lines))):
        report.write.mode("overwrite").parquet(os.path.join(report_dir, name, f"load_id={load_id}"))
    rows = landing.parse_landing(lines).select(*OBSERVATION_COLUMNS)
    return store.append_batch(rows, lines.select("file_id").distinct(), load_id)


def pending_files(store: ObservationStore, lines: DataFrame) -> DataFrame:
    """Landing files not yet in the table, with their arrival order."""
    files = lines.groupBy("file_id").agg(F.min("arrived_at").alias("arrived_at"))
    return files.join(store.loaded_files(), "file_id", "left_anti")


def load_next_files(store: ObservationStore, lines: DataFrame, report_dir: str,
                    max_files: int | None = None) -> int:
    """Load up to ``max_files`` not-yet-loaded files, earliest arrival first,
    as one all-or-nothing batch. Returns the number of files loaded; 0 means
    the table is up to date and nothing was written."""
    pending = pending_files(store, lines)
    if max_files is not None:
        pending = pending.orderBy("arrived_at", "file_id").limit(max_files)
    # Pin the chosen files (a reliable checkpoint in the shared folder), so the
    # rows written and the ledger entries name the same files.
    chosen = checkpointed(pending.select("file_id"))
    n = chosen.count()
    if n == 0:
        return 0
    batch = lines.join(chosen, "file_id", "left_semi")
    load_landing(store, batch, report_dir)
    return n


def merge_latest(stored: DataFrame, landing_rows: DataFrame) -> DataFrame:
    """Upsert by (location, date): each key present in landing keeps exactly
    its latest delivered row (latest arrival, then file, then line); stored
    rows with those keys go; every other stored row, null keys included, stays.

    The latest row per key is a ``max_by`` aggregate, which combines partially
    before the shuffle, so a key reported many times costs no hot task."""
    keyed = landing_rows.where(F.col("location").isNotNull() & F.col("date").isNotNull())
    order = F.struct("arrived_at", "file_id", "line_no")
    latest = (keyed.groupBy("location", "date")
                   .agg(F.max_by(F.struct(*OBSERVATION_COLUMNS), order).alias("r"))
                   .select("r.*"))
    kept = stored.join(latest.select("location", "date"), ["location", "date"], "left_anti")
    return kept.select(*OBSERVATION_COLUMNS).unionByName(latest.select(*OBSERVATION_COLUMNS))
