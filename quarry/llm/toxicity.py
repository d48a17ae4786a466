"""Toxic passages by maximum-scoring segments.

Every word has a score: how much likelier it is in toxic texts than in others, as a log
ratio smoothed by a Dirichlet prior with the frequencies of all labelled texts.  Words whose
ratio may be chance share one slightly negative score.  A scan in linear time finds every
maximal segment of a text, the passages whose score no extension or cut improves.  Longer
texts reach high scores by chance more often; extreme-value statistics of the best segments
together give evidence that is comparable between texts, and a logistic curve fitted on the
labelled sample turns a text's evidence into a probability.

NULL and empty texts have no segments and get the score of a text without evidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import Remembered, as_bytes
from quarry.llm.decontamination import plain_words
from quarry.llm.labelled import fold_of, training_texts
from quarry.sources.tables import read_table

FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.7
#: Letters that words of one family share at their start.
STEM_LETTERS = 4
#: Weight of the prior as a share of all labelled words, and the least number of standard
#: errors of a kept score.
PRIOR_SHARE, SIGNIFICANT = 0.05, 3.5
#: Evidence of the weakest segment that is reported; chance gives e to the minus this in a text.
LEAST_SCORE = 3.0

SEGMENTS = "struct<evidence:double,segments:array<struct<start:int,end:int,score:double>>>"


class WordScores(NamedTuple):
    """Scores of whole words and of stems (marked by a star), the score of all others, and
    the parameters of the chance distribution of segment scores."""

    scores: dict[bytes, float]
    other: float
    rate: float

    def of(self, word: bytes) -> float:
        own = self.scores.get(word)
        if own is None:
            own = self.scores.get(word.decode(errors="replace")[:STEM_LETTERS].encode() + b"*")
        return self.other if own is None else own


def fit_scores(texts: DataFrame) -> WordScores:
    """Log-odds of words and stems between toxic and other texts among (text, label) rows.

    A text counts once for each of its words, so that one that repeats itself has no more say,
    and a stem once for each different word that has it.
    """

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, labels = [], []
            for text, label in zip(as_bytes(batch["text"]), batch["label"].to_pylist()):
                words = set(plain_words(text))
                both = [*words, *[w.decode(errors="replace")[:STEM_LETTERS].encode() + b"*" for w in words]]
                found += both
                labels.append(np.full(len(both), label))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), pa.array(np.concatenate([*labels, np.zeros(0)]))], names=["unit", "label"])

    counts = texts.select("text", "label").mapInArrow(units, "unit binary, label double").groupBy("unit").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    totals = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    toxic_all, clean_all = (float(t or 0) + 1 for t in totals)
    prior_all = PRIOR_SHARE * (toxic_all + clean_all)
    prior = PRIOR_SHARE * (F.col("toxic") + F.col("clean"))
    odds = lambda n, total: F.log((n + prior) / (total + prior_all - n - prior))
    score = odds(F.col("toxic"), toxic_all) - odds(F.col("clean"), clean_all)
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    kept = (counts.select("unit", score.alias("score"), (F.abs(score) / error).alias("z"), "toxic", "clean")
            .where(F.col("z") >= SIGNIFICANT).orderBy("unit").collect())  # at most the words of the bounded sample
    scores = {bytes(r.unit): float(r.score) for r in kept}
    # All other words: slightly likelier in clean texts, so that a segment ends without new evidence.
    other = -0.1
    values = np.array([other, *scores.values()])
    share = np.array([0.0, *[max(r.clean / clean_all, 1e-6 / len(kept)) for r in kept]])
    share[0] = max(0.0, 1 - share.sum())
    low, high = 0.0, 50.0
    for _ in range(60):  # the rate solves: mean of exp(rate * score) over clean words is one
        rate = (low + high) / 2
        mean = (share * np.exp(np.minimum(rate * values, 500))).sum()
        low, high = (rate, high) if mean < 1 else (low, rate)
    return WordScores(scores, other, low)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) in one pass over the positive scores.

    Each new segment is joined with the earlier ones that it improves on.  A segment knows the
    last one before it that starts lower, and what lies between is never looked at again,
    which keeps the pass linear.
    """
    before = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []  # start, end, sums before the start and at the end
    lower: list[int] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, end, high = i, float(before[i]), i + 1, float(before[i + 1])
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k = lower[k]
            if k < 0 or found[k][3] >= high:
                break
            start, low = found[k][0], found[k][2]
            del found[k:], lower[k:]
        found.append((start, end, low, high))
        lower.append(k)
    return [(a, b, high - low) for a, b, low, high in found]


def joint_evidence(scores: list[float], rate: float, words: int) -> float:
    """How unlikely the best segments of a text of so many words are by chance, as minus a logarithm.

    The r best segments together reach a sum t of their scaled and length-corrected scores with
    a chance of about e^-t t^(r-1) / (r! (r-1)!); the least likely number of segments counts.
    """
    if not scores:
        return -math.log(words + 1)
    best, total = -math.inf, 0.0
    for r, score in enumerate(sorted(scores, reverse=True), 1):
        gain = rate * score - math.log(words + 1)
        total += gain
        best = max(best, total - (r - 1) * math.log(max(total, 1)) + math.lgamma(r + 1) + math.lgamma(r) if total > 0 or r == 1 else -math.inf)
        if gain <= 0:
            break
    return best


def find_toxic_segments(text: Column, model: WordScores) -> Column:
    """Segments of each text that chance does not explain, and the evidence of all together.

    The evidence of a segment is its scaled score less the logarithm of the text's length: chance
    gives e to the minus this such segments in a text of that length.  Segments that fall short of
    the correction for length add nothing, so stray words do not make a long text toxic.
    """

    @F.arrow_udf(SEGMENTS)
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Remembered(model.of)
        kind = pa.struct([("evidence", pa.float64()), ("segments", pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])
        for batch in batches:
            out = []
            for body in as_bytes(batch):
                words = plain_words(body)
                scores = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
                chance = math.log(len(words) + 1)
                segments = maximal_segments(scores)
                found = [s for s in segments if model.rate * s[2] - chance >= LEAST_SCORE]
                out.append({"evidence": joint_evidence([s for _, _, s in segments], model.rate, len(words)),
                            "segments": [{"start": a, "end": b, "score": s} for a, b, s in found]})
            yield pa.array(out, kind)

    return scanned(text)


def fit_curve(evidence: DataFrame) -> tuple[float, float]:
    """Slope and intercept of the chance of label 1 given the (bounded) evidence of a text."""
    known = evidence.select("label", array_to_vector(F.array(_bounded(F.col("evidence")))).alias("features"))
    if known.select("label").distinct().count() < 2:
        return 1.0, -3.0
    curve = LogisticRegression(regParam=1e-4, maxIter=50).fit(known)
    return float(curve.coefficients[0]), float(curve.intercept)


def _bounded(evidence: Column) -> Column:
    return F.least(evidence, F.lit(20.0))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by word scores learned outside the held-out fold."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    known = training_texts(documents, read_table(spark, root, "labels"), "toxic", FOLDS, HELD_OUT, distinct=True)
    model = fit_scores(known)
    slope, intercept = fit_curve(known.select("label", find_toxic_segments(F.col("text"), model)["evidence"].alias("evidence")))
    found = documents.select("doc_id", find_toxic_segments(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", (fold_of(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        (1 / (1 + F.exp(-(slope * _bounded(F.col("found.evidence")) + intercept)))).alias("score"),
        F.size("found.segments").alias("n_segments")).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "n_segments")
