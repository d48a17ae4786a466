"""Model selection: a logistic-regression grid, one-parameter sweeps and model comparison.

Inputs are DataFrames with an ``array<double>`` feature column and a double
0/1 label.  Each fit is a distributed MLlib fit or the DataFrame gradient
descent; only scalar metrics come back to the driver.  Inputs used by many
fits are checkpointed once to the shared folder, so every fit plans from
stored rows and survives executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.models import classifiers as M
from quarry.models import metrics as V
from quarry.operators.cleaning import clamp_array
from quarry.operators.features import array_dims
from quarry.session import cut_lineage

LOGISTIC_GRID = [(reg, intercept, en) for reg in (0.1, 0.01) for intercept in (True, False)
                 for en in (0.0, 0.25, 0.5, 0.75, 1.0)]
SWEEPS = {
    ("logistic_sgd", "iterations"): (1, 5, 10, 50),
    ("logistic_sgd", "step"): (0.001, 0.01, 0.1, 1.0, 10.0),
    ("logistic_sgd", "l2"): (0.001, 0.01, 0.1, 1.0, 10.0),
    ("naive_bayes", "smoothing"): (0.001, 0.01, 0.1, 1.0, 10.0),
    ("decision_tree_gini", "max_depth"): (1, 2, 3, 4, 5, 10, 20),
    ("decision_tree_entropy", "max_depth"): (1, 2, 3, 4, 5, 10, 20),
}
MODELS = ("logistic_sgd", "linear_svm", "naive_bayes", "decision_tree")
# Independent fits submitted at once; Spark runs their jobs side by side.
PARALLEL_FITS = 4


def in_parallel(tasks: Sequence[Callable[[], object]], workers: int = PARALLEL_FITS) -> list:
    """Run independent fitting tasks from a small thread pool, results in task order."""
    if workers <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


def tune_logistic(train: DataFrame, valid: DataFrame, features: str = "features",
                  label: str = "label", grid=LOGISTIC_GRID) -> list[tuple]:
    """Validation RMSE (prediction against label) for each (reg, intercept, elastic net)
    setting; returns rows (reg, intercept, elastic_net, rmse, best)."""
    train = M.with_vector(cut_lineage(train.select(features, label)), features)
    valid = M.with_vector(cut_lineage(valid.select(features, label)), features)
    def setting(reg, intercept, en):
        def run():
            model = M.LogisticRegression(featuresCol=M.VEC, labelCol=label, regParam=reg,
                                         fitIntercept=intercept, elasticNetParam=en).fit(train)
            err = model.transform(valid).agg(
                F.sqrt(F.avg((F.col("prediction") - F.col(label)) ** 2))).first()[0]
            return (float(reg), bool(intercept), float(en), float(err))
        return run

    rows = in_parallel([setting(*g) for g in grid])
    best = min(range(len(rows)), key=lambda i: (rows[i][3], i))
    return [(*r, i == best) for i, r in enumerate(rows)]


def _scorer(trainer: str, train: DataFrame, features: str, label: str, **params):
    """Fit one trainer and return a function that scores a DataFrame (adds ``score``
    and ``prediction``)."""
    if trainer == "logistic_sgd":
        dims = array_dims(train, features)
        w = M.logistic_sgd(train, features, label, dims, int(params.get("iterations", 10)),
                           float(params.get("step", 1.0)), float(params.get("l2", 0.0)))
        return _linear(w, features)
    if trainer == "linear_svm":
        model = M.linear_svm(train, features, label, int(params.get("iterations", 10)),
                             float(params.get("reg", 0.01)))
        return lambda df: M.svm_scores(model, df, features)
    if trainer == "naive_bayes":
        clamp = train.withColumn(features, clamp_array(features))
        model = M.naive_bayes(clamp, features, label, float(params.get("smoothing", 1.0)))
        return lambda df: M.probability_scores(model, df.withColumn(features, clamp_array(features)),
                                               features)
    if trainer.startswith("decision_tree"):
        impurity = trainer.split("_")[-1] if trainer.count("_") == 2 else "gini"
        fitted = M.tree_model(train, features, label, "tree",
                              max_depth=int(params.get("max_depth", 5)), impurity=impurity)
        return lambda df: M.tree_scores(fitted, df, features)
    raise ValueError(f"unknown trainer {trainer!r}")


fit_and_score = _scorer


def _linear(weights, features):
    return lambda df: M.linear_scores(df, features, weights)


def _tagged(scored: DataFrame, label: str, **tags) -> DataFrame:
    """The slim (tags, score, prediction, label) projection of one scored set."""
    return scored.select(*[F.lit(v).alias(k) for k, v in tags.items()], "score", "prediction",
                         F.col(label).alias("label"))


def grouped_metrics(scored: DataFrame, keys: Sequence[str]) -> dict[tuple, dict[str, float]]:
    """Accuracy, PR AUC and ROC AUC of every scored set in one plan, keyed by ``keys``.

    The scored rows are stored once (every model scores in that one pass); the
    metric jobs read the stored rows.  The result has one row per scored set.
    """
    stored = cut_lineage(scored)
    acc = {tuple(r[k] for k in keys): r["accuracy"]
           for r in V.accuracy(stored, "prediction", "label", keys).collect()}
    out = {}
    for r in V.binary_auc(stored, "score", "label", keys).collect():
        key = tuple(r[k] for k in keys)
        out[key] = {"accuracy": float(acc[key]), "pr_auc": float(r["pr_auc"]),
                    "roc_auc": float(r["roc_auc"])}
    return out


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sweep(train: DataFrame, test: DataFrame, trainer: str, param: str, values: Sequence,
          features: str = "features", label: str = "label") -> list[tuple]:
    """Train and test ROC AUC for each value of one training parameter."""
    return sweep_all(train, test, {(trainer, param): values}, features, label)


def _logistic_scorers(train, features, label, sweeps) -> dict[tuple, object]:
    """Weights of every logistic sweep point from one lockstep gradient-descent run."""
    configs, keys = [], []
    for (trainer, param), values in sweeps.items():
        if trainer != "logistic_sgd":
            continue
        for v in values:
            if param == "iterations":
                configs.append((1.0, 0.0, [int(v)]))
            elif param == "step":
                configs.append((float(v), 0.0, [10]))
            elif param == "l2":
                configs.append((1.0, float(v), [10]))
            else:
                raise ValueError(f"unknown logistic parameter {param!r}")
            keys.append((trainer, param, float(v)))
    if not configs:
        return {}
    dims = array_dims(train, features)
    runs = M.logistic_sgd_many(train, features, label, dims, configs)
    return {key: _linear(runs[i][configs[i][2][0]], features) for i, key in enumerate(keys)}


def sweep_all(train: DataFrame, test: DataFrame, sweeps=None, features: str = "features",
              label: str = "label") -> list[tuple]:
    """Every sweep point's train and test ROC AUC.

    Inputs are checkpointed once; all logistic points come from one lockstep
    run; the other fits run side by side; every scored set is evaluated by one
    grouped metric plan.
    """
    sweeps = sweeps or SWEEPS
    train = cut_lineage(train.select(features, label))
    test = cut_lineage(test.select(features, label))
    scorers = _logistic_scorers(train, features, label, sweeps)
    keys = [(trainer, param, float(v)) for (trainer, param), values in sweeps.items()
            if trainer != "logistic_sgd" for v in values]

    def fit(key):
        trainer, param, value = key
        cast = int if param in ("max_depth", "iterations") else float
        return lambda: _scorer(trainer, train, features, label, **{param: cast(value)})

    scorers.update(zip(keys, in_parallel([fit(k) for k in keys])))
    frames = []
    for (trainer, param, value), score in scorers.items():
        for part, data in (("train", train), ("test", test)):
            frames.append(_tagged(score(data), label, trainer=trainer, param=param,
                                  value=value, part=part))
    metrics = grouped_metrics(_union(frames), ["trainer", "param", "value", "part"])
    rows = []
    for (trainer, param), values in sweeps.items():
        for v in values:
            key = (trainer, param, float(v))
            rows.append((*key, metrics[(*key, "train")]["roc_auc"], metrics[(*key, "test")]["roc_auc"]))
    return rows


def compare_models(feature_sets: dict[str, DataFrame], models: Sequence[str] = MODELS,
                   features: str = "features", label: str = "label") -> list[tuple]:
    """Accuracy, PR AUC and ROC AUC of each model on each feature set, fitted and scored on
    the same rows; all scored sets are evaluated by one grouped metric plan."""
    stored = {name: cut_lineage(data.select(features, label)) for name, data in feature_sets.items()}
    pairs = [(name, model) for name in stored for model in models]

    def fit(name, model):
        return lambda: _scorer(model, stored[name], features, label)

    scorers = in_parallel([fit(n, m) for n, m in pairs])
    frames = [_tagged(score(stored[name]), label, model=model, feature_set=name)
              for (name, model), score in zip(pairs, scorers)]
    metrics = grouped_metrics(_union(frames), ["model", "feature_set"])
    return [(model, name, *[metrics[(model, name)][m] for m in ("accuracy", "pr_auc", "roc_auc")])
            for name in feature_sets for model in models]
