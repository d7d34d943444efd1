"""From raw documents to packed training sequences, stage by stage.

Each stage is ``(spark, docs, tables) -> DataFrame`` and works on what the one
before it kept; ``tables`` is the folder of the source tables. Every stage but
the last returns the columns of the documents, whatever they are. An empty table
gives empty tables, and null texts count as empty ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import exact_dedup, mixing, packing, queries, simhash
from meteoframe.llm.tables import documents, kept_table


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose quality score is high enough. Equal texts have equal scores,
    so either all copies of a text stay or none."""
    return docs.where(queries.quality_model(docs, tables).score(F.col("text")) >= queries.GOOD)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.
    Texts without words are near copies of each other."""
    return simhash.drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated so that large sources weigh less than their size. A null
    source is a source like any other. Some documents are drawn no time at all."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs, queries.SOURCE_TEMPER))


def packed_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of the documents and their places in training sequences. Copies that the
    mixture made of a document lie far apart, each in a ``pass`` of its own."""
    return packing.pack_documents(docs, queries.tokenizer_path(), spread_copies=True)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("source mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents. What a stage returns is written as Parquet
    and read again, so each begins with files that outlive executors."""
    docs = documents(spark, tables)
    for name, stage in STAGES[:-1]:
        docs = kept_table(stage(spark, docs, tables), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables)
