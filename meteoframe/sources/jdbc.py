"""Append conformed observations to a relational table over JDBC.

Each Spark partition opens one connection and sends multi-row batches of
``batch_size`` rows; ``max_connections`` caps the partitions (and so the
concurrent connections) the database sees. The append is neither atomic nor
idempotent: Spark commits per partition, so a failed job can leave part of
its rows, and a rerun appends the rows again unless the table has a key.
Credentials come from the caller's ``properties``, never from this code."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meteoframe.sources.store import conform_batch

BATCH_ROWS = 10000


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = BATCH_ROWS, max_connections: int | None = None) -> None:
    """Append ``df`` (conformed to the 23 lower-case columns) to ``table``,
    creating the table if it does not exist."""
    rows = conform_batch(df)
    writer = rows.write.mode("append").option("batchsize", str(batch_size))
    if max_connections is not None:
        writer = writer.option("numPartitions", str(max_connections))
    writer.jdbc(url, table, mode="append", properties=dict(properties))
