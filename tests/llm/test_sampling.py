"""Source mixing and weighted fingerprints against the distributions they follow."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from meteoframe.llm import mixing


def test_repetitions_follow_the_poisson_distribution(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                      F.when(F.col("id") < 15_000, "big").when(F.col("id") < 19_950, None).otherwise("tiny").alias("source"))
    weights = spark.createDataFrame([("big", 3.0), (None, 1.0), ("tiny", 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, total=50_000, seed=3, copy_col="copy")
    rows = mixed.groupBy("source", "doc_id").agg(F.count("copy").alias("n"), F.max("copy").alias("last")).collect()
    assert all(r.n == r["last"] for r in rows)
    for source, size, rate in (("big", 15_000, 2.0), (None, 4_950, 10_000 / 4_950), ("tiny", 50, 200.0)):
        counts = Counter(r.n for r in rows if r.source == source)
        total = sum(n * times for n, times in counts.items())
        assert abs(total - size * rate) < 5 * math.sqrt(size * rate)
        if rate < 10:
            for k in range(1, 5):
                chance = math.exp(-rate) * rate ** k / math.factorial(k)
                assert abs(counts[k] - size * chance) < 5 * math.sqrt(size * chance)


def test_mixture_does_not_depend_on_partitions(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"), F.lit(1).alias("rate"))
    weights = mixing.tempered_weights(docs, 0.5)
    one, two = (mixing.mix_sources(docs.repartition(n), weights) for n in (1, 7))
    assert one.columns == docs.columns
    assert sorted(one.collect()) == sorted(two.collect())
    assert [r.doc_id for r in one.coalesce(1).collect()] != sorted(r.doc_id for r in one.collect())


def test_sources_without_weight_or_documents(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, source string")
    weights = spark.createDataFrame([("a", 0.0), ("b", None)], "source string, weight double")
    assert mixing.mix_sources(docs, weights).count() == 0
    assert mixing.mix_sources(docs.limit(0), mixing.tempered_weights(docs.limit(0), 0.5)).count() == 0
