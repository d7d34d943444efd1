"""Exact duplicates: group by a 128-bit content hash, then compare the texts
inside each group so that a hash collision never joins different documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.tables import kept_table


def single_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def content_hash(text: Column) -> Column:
    """128 bits that stand for a text while rows are grouped."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (smallest id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same bytes after :func:`single_spaced`;
    null equals the empty text. Rows that repeat an id stand or fall together.
    A row without an id is counted but never chosen over one with an id, and is
    always kept, since nothing could name it as a copy. No rows give no rows.

    Copies meet as partial aggregates, one row per task and text, so a text
    that fills a third of the table is no heavier than any other. Only hashes,
    ids and counts travel back to the documents.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), single_spaced(F.col(text_col)).alias("content"))
    texts = texts.withColumn("hash", hashed(F.col("content")))
    figures = (F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = kept_table(texts.groupBy("hash", "content").agg(*figures).drop("content"), "exact_groups")
    collided = kept_table(groups.groupBy("hash").count().where("count > 1").select("hash"), "hash_collisions")

    digests = texts.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256"))
    repeated = groups.where("group_size > 1").join(collided, "hash", "left_anti")
    matched = digests.join(repeated, "hash", "left")
    if not collided.isEmpty():
        mixed = texts.join(collided, "hash", "left_semi")
        by_text = mixed.groupBy("hash", "content").agg(*figures)
        matched = matched.join(collided, "hash", "left_anti").unionByName(
            mixed.join(by_text, ["hash", "content"])
                 .select("hash", "doc_id", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return matched.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == keep_id)).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`exact_duplicates` does not keep."""
    dropped = exact_duplicates(docs, id_col, text_col).where(~F.col("kept"))
    return docs.join(dropped.select(F.col("doc_id").alias(id_col)), id_col, "left_anti").select(*docs.columns)
