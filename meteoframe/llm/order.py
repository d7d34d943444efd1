"""Positions in an order over a whole table, without one task that holds it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.llm.tables import kept_table


def in_blocks(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with a ``block`` number: blocks are ranges of the order by
    ``keys``, ascending, and about equally large."""
    return kept_table(rows.repartitionByRange(*keys).withColumn("block", F.spark_partition_id()), "ordered_blocks")


def running_total(rows: DataFrame, amount: str, *keys: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``amount`` over all rows that come
    earlier in the order by ``keys``. Rows are summed inside blocks; only the
    blocks' totals are summed in one task."""
    blocks = in_blocks(rows, *keys)
    inside = Window.partitionBy("block").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = (blocks.groupBy("block").agg(F.sum(amount).alias("total"))
                    .select("block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")))
    placed = blocks.withColumn("inside", F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(totals, "block")
    return placed.withColumn("before", F.col("inside") + F.col("base")).drop("block", "inside", "base")


def with_next(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """``rows`` with ``next_<column>``: the columns' values in the following row
    by ``key``, and for the last row those of the first."""
    blocks = in_blocks(rows, key)
    inside = Window.partitionBy("block").orderBy(key)
    opening = (blocks.withColumn("place", F.row_number().over(inside)).where("place = 1")
                     .select("block", F.struct(*columns).alias("opening")))
    after = Window.orderBy("block")
    everywhere = after.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    opening = opening.select("block", F.coalesce(F.lead("opening").over(after),
                                                 F.first("opening").over(everywhere)).alias("opening"))
    following = F.coalesce(F.lead(F.struct(*columns)).over(inside), F.col("opening"))
    joined = blocks.join(opening, "block").withColumn("following", following)
    return joined.select(*rows.columns, *[F.col("following")[c].alias(f"next_{c}") for c in columns])
