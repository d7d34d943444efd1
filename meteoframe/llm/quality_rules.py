"""Text quality by a sparse ensemble of rules (after Friedman and Popescu, 2008).

A random forest over simple statistics of labelled texts proposes rules: every
path from a root is a conjunction of thresholds. A logistic regression with a
lasso penalty gives most of them no weight. What remains is compiled into one
Spark column, so scoring needs no Python workers.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.mixing import uniform
from meteoframe.llm.tables import kept_table

FIT_ROWS = 20_000
"""About how many labelled texts the rules are fitted on."""
TREES = 16
DEPTH = 3
LASSO = 0.001

Rule = tuple[tuple[int, str, float], ...]
"""Conditions that all hold: number of the statistic, ``<=`` or ``>``, threshold."""


def statistics(text: Column) -> Column:
    """An array of numbers that describe a text; null is empty."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        chars, count = F.greatest(F.length(text), F.lit(1)), F.size(words)
        lines = F.split(text, "\n")
        return F.array(*[x.cast("double") for x in (
            F.length(text),
            F.length(text) / count,
            F.size(F.array_distinct(words)) / count,
            F.size(F.array_distinct(lines)) / F.size(lines),
            F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
            F.regexp_count(text, F.lit(r"\p{N}")) / chars,
            F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")) / chars,
            F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]{2,}")) / count,
            F.regexp_count(text, F.lit(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)")) / count,
            F.regexp_count(text, F.lit(r"\p{L}[.](?!\S)")) / count,
        )])

    return F.transform(F.array(F.split(text, r"\s+")), of_words)[0]


@dataclass
class RuleModel:
    """Rules with their weights, and the score's logit where none holds."""
    bias: float
    rules: list[tuple[float, Rule]]

    def score(self, text: Column) -> Column:
        """The chance of label 1. The statistics are computed once for all rules,
        wherever the optimiser moves the expression."""
        def of_statistics(values: Column) -> Column:
            logit = reduce(Column.__add__, [F.when(holds(rule, values), weight).otherwise(0.0) for weight, rule in self.rules],
                           F.lit(self.bias))
            return 1 / (1 + F.exp(-logit))

        return F.transform(F.array(statistics(text)), of_statistics)[0]


def holds(rule: Rule, values: Column) -> Column:
    """Whether all conditions of a rule are met by an array of statistics."""
    return reduce(Column.__and__, [values[i] <= at if sign == "<=" else values[i] > at for i, sign, at in rule])


def tree_rules(description: str) -> set[Rule]:
    """The path to every node but the root, from a forest's printed trees."""
    rules: set[Rule] = set()
    path: list[tuple[int, str, float]] = []
    top = 0
    for line in description.splitlines():
        if line.lstrip().startswith("Tree "):
            path, top = [], len(line) - len(line.lstrip()) + 2
        elif found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [*path[:len(found[1]) - top], (int(found[2]), found[3], float(found[4]))]
            rules.add(tuple(path))
    return rules


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, seed: int = 0) -> RuleModel:
    """A model of the ``text`` of ``docs`` and the ``label`` (0 or 1) that ``labels``
    gives their ``doc_id``, fitted on about ``fit_rows`` labels, chosen by a hash
    of the id. Other labels are left out. If only one label occurs, or none,
    there are no rules and every text gets the same score.

    The chosen labels are few by definition, so they travel to the documents."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    share = fit_rows / max(1, usable.count())
    chosen = usable.where(uniform(F.lit("fit"), "doc_id") < share).select("doc_id", F.col("label").cast("double").alias("label"))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = kept_table(labelled.select("label", statistics(F.col("text")).alias("values")), "quality_statistics").coalesce(4)
    good, rows = table.agg(F.sum("label"), F.count("label")).first()
    if not rows or good in (0, rows):
        return RuleModel(2.0 if good else 0.0, [])

    width = table.select(F.size("values")).first()[0]
    named = table.select("label", *[F.col("values")[i].alias(f"s{i}") for i in range(width)])
    vectors = VectorAssembler(inputCols=[f"s{i}" for i in range(width)], outputCol="features").transform(named)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return RuleModel(0.0, [])
    met = table.select("label", *[holds(rule, F.col("values")).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    inputs = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(met)
    weights = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60).fit(inputs)
    return RuleModel(float(weights.intercept), [(float(w), rule) for w, rule in zip(weights.coefficients, rules) if w])
