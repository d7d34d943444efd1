"""Reading the corpus tables and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.session import run_dir
from meteoframe.sources.tables import read_table


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents")


def labels(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "labels")


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared checkpoint folder and
    read back: later steps start from files that every executor can reach, so
    a lost executor costs no recomputation of what came before."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """A fixed, even split of documents: CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(doc_id.cast("string")) % divisor
