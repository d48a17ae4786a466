"""Evaluation metrics as DataFrame computations.

Curve metrics group rows by distinct score (a partial aggregate, so a score
shared by many rows costs one row per task), then take running counts in
descending score order with the range-bucketed ``running_sums``; areas are a
single aggregate over consecutive points.  Nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordered import running_sums


def accuracy(df: DataFrame, prediction: str = "prediction", label: str = "label",
             group: Sequence[str] = ()) -> DataFrame:
    """Scored rows, correct predictions and their share (NULL when there are none), per group."""
    hit = (F.col(prediction) == F.col(label))
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("scored"),
                                  F.count_if(hit).alias("correct")).select(
        *group, "scored", "correct",
        F.when(F.col("scored") > 0, F.col("correct") / F.col("scored")).alias("accuracy"))


def score_counts(df: DataFrame, score: str, label: str, group: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct score: positives and negatives at that score, running totals
    in descending score order (inclusive ``tp``/``fp``, exclusive ``tp0``/``fp0``), the
    group's class totals ``P`` and ``N`` and the 1-based position ``pos`` of the score."""
    by_score = df.groupBy(*group, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1.0).alias("_q_pos"),
        F.count_if(F.col(label) != 1.0).alias("_q_neg"))
    totals = by_score.groupBy(*group).agg(F.sum("_q_pos").alias("P"), F.sum("_q_neg").alias("N"))
    cum = running_sums(by_score, [F.col("threshold").desc()],
                       {"tp": F.col("_q_pos"), "fp": F.col("_q_neg"), "pos": F.lit(1)},
                       partition_by=group)
    cum = (cum.withColumn("tp0", F.col("tp") - F.col("_q_pos"))
           .withColumn("fp0", F.col("fp") - F.col("_q_neg")))
    if not group:
        return cum.crossJoin(F.broadcast(totals))
    return cum.join(totals, list(group))


def roc_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(fpr, tpr) per distinct score in descending order, framed by (0, 0) and (1, 1)."""
    spark = df.sparkSession
    counts = score_counts(df, score, label)
    inner = counts.select(F.col("pos").cast("int").alias("point"), F.col("threshold"),
                          F.try_divide("fp", "N").alias("fpr"),
                          F.try_divide("tp", "P").alias("tpr"))
    n_points = counts.agg(F.count(F.lit(1)).cast("int").alias("_q_m"))
    start = spark.createDataFrame([(0, None, 0.0, 0.0)],
                                  "point int, threshold double, fpr double, tpr double")
    end = n_points.select((F.col("_q_m") + 1).cast("int").alias("point"),
                          F.lit(None).cast("double").alias("threshold"),
                          F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))
    return start.union(inner).union(end)


def binary_auc(df: DataFrame, score: str = "score", label: str = "label",
               group: Sequence[str] = ()) -> DataFrame:
    """Trapezoid areas under the ROC curve and the precision-recall curve (per group).

    The PR curve starts at (0, precision at the first threshold).  With
    ``group`` many scored sets (for example every point of a parameter sweep)
    are evaluated by one plan.  An area that one class alone leaves undefined is NULL.
    """
    c = score_counts(df, score, label, group)
    roc_piece = F.try_divide(F.col("fp") - F.col("fp0"), F.col("N")) * \
                F.try_divide(F.col("tp") + F.col("tp0"), F.col("P")) / 2
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    prec0 = F.when(F.col("tp0") + F.col("fp0") == 0, prec).otherwise(
        F.col("tp0") / (F.col("tp0") + F.col("fp0")))
    pr_piece = F.try_divide(F.col("tp") - F.col("tp0"), F.col("P")) * (prec + prec0) / 2
    return c.groupBy(*group).agg(F.sum(roc_piece).alias("roc_auc"), F.sum(pr_piece).alias("pr_auc"))


def f1_by_threshold(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """F1 at every distinct score threshold, and the best threshold (ties to the larger)."""
    c = score_counts(df, score, label)
    f1 = F.when(F.col("tp") == 0, F.lit(0.0)).otherwise(
        2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + (F.col("P") - F.col("tp"))))
    scored = c.select("threshold", f1.alias("f1"))
    best = scored.agg(F.max(F.struct("f1", "threshold")).alias("_q_best"))
    return (scored.crossJoin(F.broadcast(best))
            .select("threshold", "f1",
                    (F.col("threshold") == F.col("_q_best.threshold")).alias("best")))


# The same operation under the name used for choosing a decision threshold.
best_threshold = f1_by_threshold


def regression_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """MSE, RMSE, R squared and explained variance = mean((prediction - mean(label))^2)."""
    mean = df.agg(F.avg(label).alias("_q_m"))
    j = df.crossJoin(F.broadcast(mean))
    err = F.col(prediction) - F.col(label)
    agg = j.agg(F.avg(err * err).alias("mse"),
                F.sum(err * err).alias("_q_sse"),
                F.sum((F.col(label) - F.col("_q_m")) ** 2).alias("_q_sst"),
                F.avg((F.col(prediction) - F.col("_q_m")) ** 2).alias("explained_variance"))
    return agg.select("mse", F.sqrt("mse").alias("rmse"),
                      (F.lit(1.0) - F.try_divide("_q_sse", "_q_sst")).alias("r2"),
                      "explained_variance")
