"""Merkle manifest of a document table.

Every document becomes a leaf: a digest of its fields. The leaves of a source,
in the order of their ids, are hashed together in runs, then those digests, and
so on up to the source's subroot; the subroots are hashed together the same way
up to one root. Whoever knows the root can tell from a document and its siblings
on the way up whether the document is unchanged, without the rest of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.llm.order import in_blocks
from meteoframe.llm.tables import kept_table

RUN = 16
"""Neighbouring nodes that are hashed into one parent."""
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A field as its number of UTF-8 bytes, a colon and itself, or ``-`` if null,
    so that different rows never give the same text."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` (from 0) in their ``tree`` and the tree's number
    of ``nodes``. Rows are numbered inside blocks of the order, so that a tree with
    most of the rows is spread over many tasks."""
    blocks = in_blocks(nodes, "tree", *order)
    tree = Window.partitionBy("tree")
    sizes = blocks.groupBy("tree", "block").count().select(
        "tree", "block", F.sum("count").over(tree).alias("nodes"),
        (F.sum("count").over(tree.orderBy("block")) - F.col("count")).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("tree", "block").orderBy(*order))
    return (blocks.withColumn("inside", inside).join(sizes, ["tree", "block"])
                  .withColumn("place", F.col("earlier") + F.col("inside") - 1).drop("block", "inside", "earlier"))


def with_siblings(level: DataFrame) -> DataFrame:
    """Nodes with their ``run`` and the digests ``left`` and ``right`` of them in it.

    The digests ``n`` rows before and after are columns of their own; the slot in
    the run and the run's length say which of them belong to it."""
    level = level.withColumn("run", F.floor(F.col("place") / RUN)).withColumn("slot", F.col("place") % RUN)
    order = Window.partitionBy("tree", "run").orderBy("place")
    length = F.least(F.lit(RUN), F.col("nodes") - F.col("run") * RUN)

    def masked(inside: Column, sibling: Column) -> Column:
        return F.when(inside, sibling.over(order)).otherwise("")

    left = [masked(F.col("slot") >= n, F.lag("digest", n)) for n in range(RUN - 1, 0, -1)]
    right = [masked(F.col("slot") + n < length, F.lead("digest", n)) for n in range(1, RUN)]
    return level.withColumn("left", F.concat(*left)).withColumn("right", F.concat(*right))


def parents(level: DataFrame) -> DataFrame:
    """The next level: the first child of each run hashes it. A tree that is down to
    one node keeps that node."""
    hashed = F.when(F.col("nodes") == 1, F.col("digest")).otherwise(digest(F.col("digest"), F.col("right")))
    return with_siblings(level).where("slot = 0").select(
        "tree", F.col("run").alias("place"), F.ceil(F.col("nodes") / RUN).alias("nodes"), hashed.alias("digest"))


def levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels from the leaves up to one node for each tree. Each is written down
    and about :data:`RUN` times smaller than the one below."""
    found = [kept_table(leaves, "manifest_leaves")]
    while (found[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        found.append(kept_table(parents(found[-1]), "manifest_level"))
    return found


def with_steps(level: DataFrame, above: DataFrame) -> DataFrame:
    """``level`` with each node's way up: the siblings (``left``, ``right``) of itself
    and of the nodes above it as ``steps``, and the ``tops`` it leads to."""
    own = F.when(F.col("nodes") > 1, F.array(F.struct("left", "right"))).otherwise(F.array())
    higher = above.select("tree", F.col("place").alias("run"), F.col("steps").alias("higher"), "tops")
    return (with_siblings(level).join(higher, ["tree", "run"]).withColumn("steps", F.concat(own, "higher"))
            .drop("run", "slot", "left", "right", "higher"))


def descended(found: list[DataFrame], top: DataFrame) -> DataFrame:
    """The lowest of the ``found`` levels with its way up, given that of the ``top`` one."""
    for level in reversed(found[:-1]):
        top = with_steps(level, top)
    return top


def manifest(docs: DataFrame, received_col: str | None = None) -> DataFrame:
    """One row per document (columns :data:`FIELDS`; others are ignored): ``doc_id``,
    its ``leaf``, its source's ``subroot``, the ``root`` of the table, and as ``steps`` the
    digests to the ``left`` and ``right`` of it and of each node above it.

    ``received_col`` names a column with the texts as another copy of the table has
    them; ``received_leaf`` is the leaf of that text with the document's other fields,
    by default the leaf itself. A null source is a source of its own, before the
    others. Null ids come first in their source, and rows that repeat an id are
    ordered by their digests. No rows give no rows.
    """
    fields = [field(F.col(name)) for name in FIELDS]
    received = field(F.col(received_col)) if received_col else fields[-1]
    hashed = docs.select("doc_id", F.array(F.col("source").cast("string")).alias("tree"), digest(*fields).alias("digest"),
                         digest(*fields[:-1], received).alias("received_leaf"))
    by_source = levels(placed(kept_table(hashed, "manifest_digests"), "doc_id", "digest", "received_leaf"))
    subroots = by_source[-1].select(F.array(F.lit("")).alias("tree"), F.col("tree").alias("source"), "digest")
    over_sources = levels(placed(subroots, "source"))
    root = over_sources[-1].withColumn("steps", F.array().cast("array<struct<left:string,right:string>>"))
    sources = descended(over_sources, root.withColumn("tops", F.array("digest")))
    ways = sources.select(F.col("source").alias("tree"), "steps", F.concat(F.array("digest"), "tops").alias("tops"))
    leaves = descended(by_source, by_source[-1].join(ways, "tree"))
    return leaves.select("doc_id", F.col("digest").alias("leaf"), "received_leaf", F.col("tops")[0].alias("subroot"),
                         F.col("tops")[1].alias("root"), "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings on the way up, from left to right at each level."""
    return digest(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""))
