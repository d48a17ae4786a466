"""Trainers: logistic regression (MLlib and plain gradient descent), linear SVM, naive
Bayes, trees, forests, boosted trees, a perceptron network and least squares.

Inputs carry features as ``array<double>``; trainers convert them to vectors
with ``array_to_vector`` (JVM side).  Fitting runs in MLlib's distributed
aggregations; the gradient-descent trainer is one DataFrame aggregate per
step, whose result (one number per feature) is the only thing that reaches
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, MultilayerPerceptronClassifier,
                                       NaiveBayes, RandomForestClassifier)
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quarry.operators.features import dot

VEC = "_q_vec"


def with_vector(df: DataFrame, features: str) -> DataFrame:
    """Features as a vector; those that are one already, maybe sparse, stay as they are."""
    is_array = isinstance(df.schema[features].dataType, ArrayType)
    return df.withColumn(VEC, array_to_vector(F.col(features)) if is_array else F.col(features))


# ------------------------------------------------------------ logistic models

def logistic_regression(df: DataFrame, features: str = "features", label: str = "label",
                        max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8,
                        fit_intercept: bool = True):
    """Elastic-net logistic regression (MLlib); the model's summary holds the objective history."""
    lr = LogisticRegression(featuresCol=VEC, labelCol=label, maxIter=max_iter, regParam=reg,
                            elasticNetParam=elastic_net, fitIntercept=fit_intercept)
    return lr.fit(with_vector(df, features))


def objective_history(model) -> list[float]:
    return list(model.summary.objectiveHistory)


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def _weights_frame(df: DataFrame, weights: Sequence[Sequence[float]]) -> DataFrame:
    """One row holding every weight vector as ``_q_runs: array<struct<k, w>>``.

    Weights travel as data rather than as literals in the plan, so every
    iteration plans and compiles the same query.
    """
    runs = [(k, [float(v) for v in w]) for k, w in enumerate(weights)]
    return df.sparkSession.createDataFrame([(runs,)], "_q_runs array<struct<k:int, w:array<double>>>")


def _gradient_sums(df: DataFrame, features: str, label: str, dims: int,
                   weights: Sequence[Sequence[float]]) -> list[list[float]]:
    """Mean logistic-loss gradient for each weight vector, in one aggregate pass.

    Each row meets every weight vector (one broadcast row, exploded), and one
    grouped ``Summarizer.mean`` per run adds up (sigmoid(w.x) - y) x, so the
    plan does not grow with the number of runs or dimensions.
    """
    rows = (df.select(features, label).crossJoin(F.broadcast(_weights_frame(df, weights)))
            .select(features, label, F.explode("_q_runs").alias("_q_r")))
    err = sigmoid(dot(F.col(features), F.col("_q_r.w"))) - F.col(label)
    # A lambda over the one error keeps Spark from computing it again for each feature.
    grad = array_to_vector(F.transform(F.array(err), lambda e: F.transform(features, lambda v: v * e))[0])
    means = (rows.select(F.col("_q_r.k").alias("k"), grad.alias("_q_g")).groupBy("k")
             .agg(Summarizer.mean(F.col("_q_g")).alias("_q_m")).collect())
    found = {r["k"]: list(r["_q_m"]) for r in means}
    return [found.get(k, [0.0] * dims) for k in range(len(weights))]


def logistic_sgd(df: DataFrame, features: str, label: str, dims: int, iterations: int = 10,
                 step: float = 1.0, l2: float = 0.0) -> list[float]:
    """Full-batch gradient descent for logistic loss, no intercept, from zero weights.

    At step t: s = step / sqrt(t), g = mean((sigmoid(w.x) - y) x), and
    w = w * (1 - s * l2) - s * g.  Each step is one aggregate over the
    (cached) input; the current weights reach the tasks as a broadcast row.
    """
    return logistic_sgd_many(df, features, label, dims, [(step, l2, [iterations])])[0][iterations]


def logistic_sgd_many(df: DataFrame, features: str, label: str, dims: int,
                      configs: Sequence[tuple[float, float, Sequence[int]]]) -> list[dict[int, list[float]]]:
    """Several gradient-descent runs in lockstep: one aggregate per iteration for all of them.

    ``configs`` holds (step, l2, iterations to record) per run; the result has,
    per run, the weights after each recorded iteration.  Runs stop once their
    last recorded iteration is done.
    """
    weights = [[0.0] * dims for _ in configs]
    out: list[dict[int, list[float]]] = [{} for _ in configs]
    last = max(max(rec) for _, _, rec in configs)
    for t in range(1, last + 1):
        active = [k for k, (_, _, rec) in enumerate(configs) if max(rec) >= t]
        grads = _gradient_sums(df, features, label, dims, [weights[k] for k in active])
        for g, k in zip(grads, active):
            step, l2, rec = configs[k]
            s = step / math.sqrt(t)
            weights[k] = [weights[k][i] * (1.0 - s * l2) - s * g[i] for i in range(dims)]
            if t in rec:
                out[k][t] = list(weights[k])
    return out


def linear_scores(df: DataFrame, features: str, weights: Sequence[float], intercept: float = 0.0,
                  logistic: bool = True) -> DataFrame:
    """Score rows with fixed linear weights: margin, score (probability) and 0/1 prediction."""
    w = df.sparkSession.createDataFrame([([float(v) for v in weights],)], "_q_w array<double>")
    joined = df.crossJoin(F.broadcast(w))
    margin = dot(F.col(features), F.col("_q_w")) + F.lit(intercept)
    out = joined.withColumn("margin", margin).drop("_q_w")
    score = sigmoid(F.col("margin")) if logistic else F.col("margin")
    threshold = 0.5 if logistic else 0.0
    return (out.withColumn("score", score)
            .withColumn("prediction", F.when(F.col("score") > threshold, 1.0).otherwise(0.0)))


# ------------------------------------------------------------ other classifiers

def linear_svm(train: DataFrame, features: str = "features", label: str = "label",
               max_iter: int = 10, reg: float = 0.01):
    svc = LinearSVC(featuresCol=VEC, labelCol=label, maxIter=max_iter, regParam=reg)
    return svc.fit(with_vector(train, features))


def svm_scores(model, df: DataFrame, features: str) -> DataFrame:
    """Raw margin and class (1.0 when the margin is positive)."""
    out = model.transform(with_vector(df, features))
    margin = vector_to_array("rawPrediction")[1]
    return (out.withColumn("margin", margin).withColumn("score", F.col("margin"))
            .withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0))
            .drop(VEC, "rawPrediction"))


def naive_bayes(train: DataFrame, features: str = "features", label: str = "label",
                smoothing: float = 1.0):
    """Multinomial naive Bayes; features must be non-negative (clamp them first)."""
    nb = NaiveBayes(featuresCol=VEC, labelCol=label, smoothing=smoothing, modelType="multinomial")
    return nb.fit(with_vector(train, features))


def probability_scores(model, df: DataFrame, features: str) -> DataFrame:
    """Class prediction and the positive-class probability as the score."""
    out = model.transform(with_vector(df, features))
    return (out.withColumn("score", vector_to_array("probability")[1])
            .drop(VEC, "rawPrediction", "probability"))


def _tree_estimator(kind: str, max_depth: int, max_bins: int, impurity: str, trees: int,
                    max_iter: int, seed: int):
    if kind == "tree":
        return DecisionTreeClassifier(featuresCol=VEC, labelCol="_q_idx", maxDepth=max_depth,
                                      maxBins=max_bins, impurity=impurity, seed=seed)
    if kind == "forest":
        return RandomForestClassifier(featuresCol=VEC, labelCol="_q_idx", maxDepth=max_depth,
                                      maxBins=max_bins, impurity=impurity, numTrees=trees, seed=seed)
    if kind == "boosted":
        return GBTClassifier(featuresCol=VEC, labelCol="_q_idx", maxDepth=max_depth,
                             maxBins=max_bins, maxIter=max_iter, seed=seed)
    raise ValueError(kind)


def tree_model(train: DataFrame, features: str = "features", label: str = "label",
               kind: str = "tree", max_depth: int = 5, max_bins: int = 32,
               impurity: str = "gini", trees: int = 20, max_iter: int = 10, seed: int = 42):
    """A tree, forest or boosted-tree pipeline whose labels are indexed for training
    and whose predictions are mapped back to the original label values."""
    indexer = StringIndexer(inputCol=label, outputCol="_q_idx", stringOrderType="frequencyDesc")
    est = _tree_estimator(kind, max_depth, max_bins, impurity, trees, max_iter, seed)
    pipeline = Pipeline(stages=[indexer, est])
    model = pipeline.fit(with_vector(train, features))
    back = IndexToString(inputCol="prediction", outputCol="_q_pred",
                         labels=model.stages[0].labels)
    return model, back


def decision_tree(train: DataFrame, features: str = "features", label: str = "label",
                  max_depth: int = 5, max_bins: int = 32, impurity: str = "gini"):
    return tree_model(train, features, label, "tree", max_depth, max_bins, impurity)


def random_forest(train: DataFrame, features: str = "features", label: str = "label",
                  trees: int = 20, max_depth: int = 5, max_bins: int = 32):
    return tree_model(train, features, label, "forest", max_depth, max_bins, trees=trees)


def boosted_trees(train: DataFrame, features: str = "features", label: str = "label",
                  max_iter: int = 10):
    return tree_model(train, features, label, "boosted", max_iter=max_iter)


def tree_scores(fitted, df: DataFrame, features: str) -> DataFrame:
    """Predictions on the original label scale, and the probability of label 1.0 as the score."""
    model, back = fitted
    labels = [float(x) for x in model.stages[0].labels]
    out = back.transform(model.transform(with_vector(df, features)))
    prob = vector_to_array("probability")
    pos = labels.index(1.0) if 1.0 in labels else None
    score = prob[pos] if pos is not None else F.lit(0.0)
    return (out.withColumn("prediction", F.col("_q_pred").cast("double"))
            .withColumn("score", score)
            .drop(VEC, "_q_idx", "_q_pred", "rawPrediction", "probability"))


def perceptron(train: DataFrame, test: DataFrame, features: str, label: str,
               hidden: Sequence[int] = (5, 4), seed: int = 1234, max_iter: int = 100,
               block: int = 128) -> DataFrame:
    """Multiclass perceptron network on array features; returns scored test rows.

    Labels are indexed 0..C-1 by value (the label list is one row per class,
    a bounded table) and predictions mapped back to the original labels.
    """
    classes = train.select(label).distinct()
    from quarry.operators.ordered import with_index
    index = with_index(classes, [label], "_q_cls")
    index = index.select(label, F.col("_q_cls").cast("double"))
    n_classes = index.count()
    dims = len(train.select(features).first()[0])
    layers = [dims, *hidden, int(n_classes)]
    mlp = MultilayerPerceptronClassifier(featuresCol=VEC, labelCol="_q_cls", layers=layers,
                                         blockSize=block, maxIter=max_iter, seed=seed)
    model = mlp.fit(with_vector(train.join(index, label), features))
    scored = model.transform(with_vector(test, features)).select(
        *test.columns, F.col("prediction").alias("_q_cls"))
    back = index.select(F.col(label).alias("prediction"), "_q_cls")
    return scored.join(back, "_q_cls", "left").drop("_q_cls")


def linear_regression(train: DataFrame, features: str, label: str, reg: float = 0.0,
                      intercept: bool = True):
    """Least squares (normal equations, distributed Gram matrix) with optional ridge penalty."""
    lr = LinearRegression(featuresCol=VEC, labelCol=label, regParam=reg, fitIntercept=intercept,
                          solver="normal")
    return lr.fit(with_vector(train, features))


def regression_predictions(model, df: DataFrame, features: str) -> DataFrame:
    return model.transform(with_vector(df, features)).drop(VEC)
