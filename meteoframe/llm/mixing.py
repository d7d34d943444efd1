"""Mixing sources to target weights by Poisson replication: every document is
repeated as often as a Poisson draw with its source's mean repetition rate
says, and the copies are shuffled over the whole corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.tables import kept_table

DRAW_MEAN = 16
"""Largest mean of one inverted draw; a higher rate is a sum of such draws."""
LARGEST_DRAW = 96
"""Counts one draw can take: with mean 16 more has a chance below 1e-40."""


def tempered_weights(docs: DataFrame, exponent: float, source_col: str = "source") -> DataFrame:
    """Target weights (``source``, ``weight``) proportional to each source's
    number of documents to the power ``exponent``: 1 keeps the shares as they
    are, 0 gives every source the same share."""
    return (docs.groupBy(F.col(source_col).alias("source")).count()
                .select("source", F.pow("count", F.lit(exponent)).alias("weight")))


def uniform(*seed: Column) -> Column:
    """A number in [0, 1) that depends on ``seed`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*seed), 11) * F.lit(2.0 ** -53)


def cumulative_poisson(mean: Column) -> Column:
    """Array of P(count <= k) for k = 0, 1, ... up to :data:`LARGEST_DRAW`."""
    first = F.exp(-mean)

    def add(state: Column, k: Column) -> Column:
        chance = state["chance"] * mean / k
        total = state["total"] + chance
        return F.struct(chance.alias("chance"), total.alias("total"),
                        F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LARGEST_DRAW)),
                       F.struct(first.alias("chance"), first.alias("total"), F.array(first).alias("steps")),
                       add, lambda state: state["steps"])


def repetition_rates(docs: DataFrame, weights: DataFrame, total: int | None, source_col: str) -> DataFrame:
    """Per source with a positive weight and documents: its mean repetition
    ``rate``, the ``draws`` it is split into and their ``steps``."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("size"))
    wanted = weights.where("weight > 0").select(F.col("source").alias("wanted"), F.col("weight").cast("double"))
    found = kept_table(sizes.join(wanted, F.col("source").eqNullSafe(F.col("wanted"))).drop("wanted"), "source_sizes")
    sums = found.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    wanted_rows = sums["size"] if total is None else total
    rate = F.col("weight") / F.lit(sums["weight"] or 1.0) * F.lit(float(wanted_rows or 0)) / F.col("size")
    rates = (found.withColumn("rate", rate)
                  .withColumn("draws", F.greatest(F.ceil(F.col("rate") / DRAW_MEAN), F.lit(1)))
                  .withColumn("steps", cumulative_poisson(F.col("rate") / F.col("draws"))))
    return kept_table(rates.select("source", "rate", "draws", "steps"), "source_rates")


def mix_sources(docs: DataFrame, weights: DataFrame, total: int | None = None, seed: int = 0,
                id_col: str = "doc_id", source_col: str = "source", copy_col: str | None = None) -> DataFrame:
    """``docs`` repeated so that the sources' shares of the rows are, on
    average, proportional to ``weights`` (``source``, ``weight``), in an order
    shuffled over all partitions.

    ``total`` is the expected number of rows, by default as many as the
    weighted sources have now. A source's documents are each repeated
    Poisson(rate) times, the rate being its target rows over its rows, by
    inverting the distribution at a number hashed from ``seed`` and the id: the
    same input gives the same mixture however it is partitioned. A source
    without a positive weight gives no rows; a null source is a source like any
    other. Rows that repeat an id are repeated equally often. ``copy_col``
    names a column for the copy's number from 1, replacing one of that name.
    """
    rates = repetition_rates(docs, weights, total, source_col)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"),
                       F.col(source_col).alias("own_source"))
    drawn = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.col("draws")), F.lit(0),
        lambda count, draw: count + F.size(F.filter(
            "steps", lambda step: step <= uniform(F.lit(seed), draw, F.col("id")))))
    copies = (rows.join(rates, F.col("own_source").eqNullSafe(F.col("source")))
                  .withColumn("repeats", drawn).where("repeats > 0")
                  .select("row", "id", F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("copy"))
                  .withColumn("place", F.xxhash64(F.lit(seed), F.lit("place"), "id", "copy"))
                  .repartition("place").sortWithinPartitions("place"))
    if copy_col is None:
        return copies.select("row.*")
    others = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != copy_col.lower()]
    return copies.select(*others, F.col("copy").alias(copy_col))
