"""Corpus jobs over the ``documents`` table: ``(spark, tables) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import (exact_dedup, language_id, line_dedup, mixing, ngram_scores, packing, phrases, quality_rules,
                            sharding, simhash, token_files)
from meteoframe.llm.tables import documents, id_remainder, labels
from meteoframe.session import run_dir

SOURCE_TEMPER = 0.7
"""Exponent that flattens the sources' shares in the training mixture."""
TOKENIZER = "word_bpe_49k.json"
"""The tokenizer file, in the folder that ``TOKENIZER_DIR`` names."""
SHARDS = 40
"""Shards that the training jobs read."""
GOOD = 0.7
"""Quality score from which a document counts as good."""


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(divisor: int):
    """The documents that a model is tested on and never learns from."""
    return id_remainder(F.col("doc_id"), divisor) == 2


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's predicted language, by a model of three quarters of them."""
    docs = documents(spark, tables)
    model = language_id.fit(docs.where(~held_out(4)).select(F.col("doc_id").alias("id"), "text", "lang"))
    return language_id.identify(docs, model).select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it is in."""
    return simhash.near_duplicates(documents(spark, tables))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences of 2048 ids."""
    pieces = packing.pack_documents(documents(spark, tables), tokenizer_path(), length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The documents repeated to tempered source shares, shuffled; ``copy`` numbers a document's copies."""
    docs = documents(spark, tables)
    return mixing.mix_sources(docs, mixing.tempered_weights(docs, SOURCE_TEMPER), copy_col="copy")


def token_file_contents(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the documents' token files and lists what they hold when read back."""
    path = run_dir(spark, "token_files")
    token_files.write_token_files(documents(spark, tables), path, tokenizer_path(), end_id=2)
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's log10 probability, by a model of six sevenths of them."""
    return ngram_scores.score(documents(spark, tables), ~held_out(7)).select(
        "doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, tables))


def quality_model(docs: DataFrame, tables: str) -> quality_rules.RuleModel:
    """Rules learned from three quarters of the quality labels."""
    known = labels(docs.sparkSession, tables).where(~held_out(4))
    return quality_rules.fit(docs, known.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score, and 1 where it counts as good."""
    docs = documents(spark, tables)
    scored = docs.select("doc_id", held_out(4).alias("held_out"), quality_model(docs, tables).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that it shares with earlier ones."""
    return line_dedup.drop_shared_lines(documents(spark, tables))


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(documents(spark, tables), wanted=2000)


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Where a uniform shuffle into 40 shards puts every document. The shards'
    numbers of rows differ by at most one."""
    placed = sharding.shuffled_shards(documents(spark, tables), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
