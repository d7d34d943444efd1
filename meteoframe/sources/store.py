"""The stored observation table.

A Parquet folder on the shared file system, written in *load batches*: each
append goes to its own ``load_id=<id>`` partition, as do the landing ``file_id``s
it carried, and only then does one row in a small ledger table commit both. Readers see committed batches only, so an append is all-or-nothing
even though Spark writes one file per task: a job that dies mid-write leaves
an uncommitted partition that no reader sees, and a restart simply loads those
files again under a new batch. The ledger is also the record of which landing
files are already in the table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoframe.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA

COMMIT_SCHEMA = "load_id string, committed_at timestamp"
FILES_SCHEMA = "file_id bigint, load_id string"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def conform_batch(df: DataFrame) -> DataFrame:
    """A batch in the table's column order and types. Columns the batch lacks
    become null; a column the table lacks is an error."""
    names = {c.lower(): c for c in df.columns}
    unknown = [c for c in df.columns if c.lower() not in OBSERVATION_COLUMNS]
    if unknown:
        raise ValueError(f"columns not in the stored table: {unknown}")
    return df.select(*[
        (F.col(f"`{names[f.name]}`") if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in OBSERVATION_SCHEMA.fields
    ])


class ObservationStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.data_path = os.path.join(path, "data")
        self.ledger_path = os.path.join(path, "ledger")
        self.files_path = os.path.join(path, "files")

    def create(self) -> "ObservationStore":
        """Create the table if absent: an empty committed ledger."""
        if not path_exists(self.spark, self.ledger_path):
            self.spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").parquet(self.ledger_path)
        return self

    def commits(self) -> DataFrame:
        """One row per committed batch."""
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.ledger_path)

    def ledger(self) -> DataFrame:
        """Committed batches with the landing files that each of them carried."""
        if not path_exists(self.spark, self.files_path):
            return self.commits().select("load_id", F.lit(None).cast("bigint").alias("file_id"), "committed_at")
        files = self.spark.read.schema(FILES_SCHEMA).option("basePath", self.files_path).parquet(self.files_path)
        return self.commits().join(files, "load_id", "left").select("load_id", "file_id", "committed_at")

    def loaded_files(self) -> DataFrame:
        return self.ledger().where(F.col("file_id").isNotNull()).select("file_id").distinct()

    def append(self, batch: DataFrame, file_ids: DataFrame | None = None) -> str:
        """Append one batch; it becomes visible only once fully written.
        ``file_ids`` lists the landing files the batch carries."""
        return self.append_batch(batch, file_ids, uuid.uuid4().hex)

    def append_batch(self, batch: DataFrame, file_ids: DataFrame | None, load_id: str) -> str:
        """Append under a caller-chosen batch id. A committed id (a replayed stream
        batch) is left as it is. Rows and file ids are written first; the one row
        that commits both is a single file, so it is there or it is not."""
        if not self.commits().where(F.col("load_id") == load_id).isEmpty():
            return load_id
        part = f"load_id={load_id}"
        conform_batch(batch).write.mode("overwrite").parquet(os.path.join(self.data_path, part))
        if file_ids is not None:
            file_ids.select(F.col("file_id").cast("bigint")).write.mode("overwrite").parquet(os.path.join(self.files_path, part))
        commit = self.spark.range(1).coalesce(1).select(F.lit(load_id).alias("load_id"), F.current_timestamp().alias("committed_at"))
        commit.write.mode("append").parquet(self.ledger_path)
        return load_id

    def read(self) -> DataFrame:
        """The committed rows, in the 23 stored columns."""
        if not path_exists(self.spark, self.data_path):
            return self.spark.createDataFrame([], OBSERVATION_SCHEMA)
        schema = T.StructType([*OBSERVATION_SCHEMA.fields, T.StructField("load_id", T.StringType())])
        data = (self.spark.read.schema(schema).option("basePath", self.data_path)
                .parquet(self.data_path))
        committed = self.commits().select("load_id").distinct()
        return data.join(committed, "load_id", "left_semi").select(*OBSERVATION_COLUMNS)


def write_partitioned_by_year(observations: DataFrame, path: str) -> DataFrame:
    """Rewrite observations partitioned by calendar year (undated rows in a
    partition of their own) and read the table back; a filter on ``year``
    reads only the matching partitions. Rows are dealt out by year first, large years
    to several tasks, so that no task has to sort a whole input file by year."""
    with_year = observations.select(*OBSERVATION_COLUMNS, F.year("date").cast("int").alias("year"))
    with_year.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)
    schema = T.StructType([*OBSERVATION_SCHEMA.fields, T.StructField("year", T.IntegerType())])
    return observations.sparkSession.read.schema(schema).parquet(path)
