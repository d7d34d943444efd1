"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.tables import kept_table


def smallest_neighbours(links: DataFrame) -> DataFrame:
    """``links`` (``a``, ``b``) with ``least``: the smallest of ``a`` and its ``b``."""
    least = links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    return links.join(least, F.col("a") == F.col("of")).withColumn("least", F.least("a", "least"))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node with a link to another: ``root`` is the
    smallest node of its component, which is left out itself.

    Alternates between linking each node's larger neighbours, then its smaller
    ones, to the smallest node next to it (Kiveris et al., 2014), until every
    component is a star. Each round is written down, so lineage stays short."""
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (smallest_neighbours(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .distinct())
        smaller = smallest_neighbours(kept_table(larger, "large_stars"))
        links = kept_table(
            smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b").distinct(),
            "small_stars")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
