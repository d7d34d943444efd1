"""Each stage of the corpus pipeline on a small table with odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ODD_ROWS = 8


@pytest.fixture(scope="module")
def docs(spark, small_tables):
    """Documents with nulls, empty texts, copies and columns named as the stages name theirs."""
    found = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    first = found.orderBy("doc_id").limit(ODD_ROWS)
    number = F.col("doc_id") + 1_000_000
    odd = (first.withColumn("text", F.when(number % 4 == 0, F.lit(None)).when(number % 4 == 1, F.lit("")).otherwise(F.col("text")))
                .withColumn("source", F.lit(None).cast("string")).withColumn("doc_id", number))
    names = ["component_id", "kept", "copy", "place", "score", "pass"]
    return found.unionByName(odd).withColumns({name: F.lit("own") for name in names}).repartition(4).cache()


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_rows(spark, small_tables, docs, name, stage):
    kept = stage(spark, docs, small_tables)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    changed = kept.exceptAll(kept.intersect(docs)) if name != "source mixing" else kept.subtract(docs)
    assert kept.count() > 0 and changed.count() == 0
    assert stage(spark, docs.limit(0), small_tables).count() == 0


def test_only_one_copy_of_a_text_stays(spark, small_tables, docs):
    kept = corpus_pipeline.distinct_documents(spark, docs, small_tables)
    text = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    assert kept.count() == docs.select(text).distinct().count()


def test_mixture_is_packed_whole(spark, small_tables, docs):
    mixed = docs.union(docs.where("doc_id % 3 = 0"))
    pieces = corpus_pipeline.packed_documents(spark, mixed, small_tables)
    documents = pieces.groupBy("doc_id", "pass").agg(F.sum("length").alias("length"), F.first("doc_tokens").alias("tokens"))
    assert documents.count() == mixed.count()
    assert documents.where("length != tokens").count() == 0
    meeting = pieces.groupBy("sequence_id", "doc_id").agg(F.count_distinct("pass").alias("copies")).where("copies > 1")
    assert meeting.count() == 0
    assert corpus_pipeline.packed_documents(spark, docs.limit(0), small_tables).count() == 0
