"""Quality classifier made of few readable rules over text statistics.

Shallow trees are grown on a bounded sample of labelled texts.  Each path from a root to a
node becomes a rule, a conjunction of bounds on statistics.  A logistic regression with a
lasso penalty weighs the rules and drops most.  What is left is compiled into one Spark
column, so that scoring is part of the scan and runs no user function.

NULL and empty texts are scored like any other, on statistics of zero.  Without labelled
rows every score is the neutral 0.5.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import let
from quarry.llm.labelled import fold_of, training_texts
from quarry.llm.quality_rules import text_statistics
from quarry.session import stored
from quarry.sources.tables import read_table

FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3

#: Statistics that rules may bound: a count, and what it is divided by.
RATIOS = {
    "words": ("n_words", None), "word_length": ("word_chars", "n_words"), "symbols": ("n_symbols", "n_words"),
    "stop_words": ("n_stop_words", "n_words"), "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"), "line_words": ("n_words", "n_lines"),
}


class Rule(NamedTuple):
    """Bounds (low, high] on some statistics, and the weight of meeting them all."""

    bounds: tuple[tuple[str, float, float], ...]
    weight: float = 0.0

    def column(self, statistics: Column) -> Column:
        met = F.lit(True)
        for name, low, high in self.bounds:
            if low > -math.inf:
                met = met & (statistics[name] > low)
            if high < math.inf:
                met = met & (statistics[name] <= high)
        return met


class RuleEnsemble(NamedTuple):
    intercept: float
    rules: list[Rule]

    def score(self, statistics: Column) -> Column:
        """Probability of label 1, from 0 to 1."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.column(statistics), F.lit(rule.weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def ratios_of(text: Column) -> Column:
    share = lambda s, top, bottom: s[top].cast("double") / (F.greatest(s[bottom], F.lit(1)) if bottom else F.lit(1))
    upper = F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[A-Z!]")).cast("double")
    return let(text_statistics(text), lambda s: F.struct(
        *[share(s, *r).alias(name) for name, r in RATIOS.items()],
        (upper / F.greatest(s["word_chars"], F.lit(1))).alias("capitals")))


def _paths(node, names: list[str], bounds: dict[str, tuple[float, float]]) -> list[Rule]:
    """Rules of all nodes below ``node``, given the bounds that lead to it."""
    found = [Rule(tuple((n, *b) for n, b in sorted(bounds.items())))] if bounds else []
    if node.subtreeDepth() == 0:
        return found
    split = node.split()
    name, cut = names[split.featureIndex()], split.threshold()
    low, high = bounds.get(name, (-math.inf, math.inf))
    return (found + _paths(node.leftChild(), names, bounds | {name: (low, min(high, cut))})
            + _paths(node.rightChild(), names, bounds | {name: (max(low, cut), high)}))


def fit_rules(texts: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Grow trees on (text, label) rows, turn their paths into rules and weigh them."""
    names = [*RATIOS, "capitals"]
    sample = stored(texts.select("label", ratios_of(F.col("text")).alias("s")).select("label", "s.*"), "text-ratios")
    if sample.select("label").distinct().count() < 2:
        known = sample.agg(F.avg("label")).first()[0]
        return RuleEnsemble(0.0 if known is None else 4.0 * (2 * known - 1), [])
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(vectors)
    rules = list(dict.fromkeys(
        r for tree in forest.trees for r in _paths(tree._call_java("rootNode"), names, {})))
    row = F.struct(*names)
    met = sample.select("label", *[r.column(row).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    features = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(met)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
        features.select("label", "features"))
    return RuleEnsemble(float(lasso.intercept), [
        r._replace(weight=float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w])


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by rules learned outside the held-out fold."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_rules(training_texts(documents, read_table(spark, root, "labels"), "quality", FOLDS, HELD_OUT))
    scored = documents.select("doc_id", let(ratios_of(F.col("text")), model.score).alias("score"))
    return scored.select("doc_id", (fold_of(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
