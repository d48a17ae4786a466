"""Evergreen-page classification jobs: cleaning, feature profiles, trainers, tuning,
parameter sweeps, model comparison and evaluation metrics.

Cleaning turns the 21 numeric text columns into one ``array<double>`` in a
single projection (quotes stripped, '?' and unparsable text to 0.0).  Splits
are keyed hashes of ``urlid`` so they are reproducible whatever the
partitioning, and checkable in SQL.  Trainers see only training rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import coerce_double
from quarry.models import classifiers as M
from quarry.models import metrics as V
from quarry.models import tuning as T
from quarry.operators import cleaning as C
from quarry.operators import features as E
from quarry.session import cut_lineage, scratch_path
from quarry.sources.files import read_exact, write_csv, write_exact
from quarry.sources.tables import PAGE_FEATURE_COLUMNS, read_table, table_schema

FEATURES = PAGE_FEATURE_COLUMNS
DIMS = len(FEATURES)
SPLIT_SEED = 12345
SWEEP_SEED = 123
TUNING_SEED = 42
DEFAULT_ALGORITHM = "RF"
ALGORITHMS = ("LR", "DT", "RF", "GBT", "NB", "SVM")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled page table: a tab-separated export with a header, or parquet."""
    if path.endswith((".tsv", ".txt", ".csv")):
        return read_exact(spark, path, table_schema("page_features"), sep="\t")
    return spark.read.schema(table_schema("page_features")).parquet(path)


def clean_pages(pages: DataFrame) -> DataFrame:
    """urlid, url, category, double label and the 21 cleaned features as one array."""
    return pages.select(
        "urlid", "url", "alchemy_category", "alchemy_category_score",
        F.col("label").cast("double").alias("label"),
        F.array(*[coerce_double(c) for c in FEATURES]).alias("features"))


def _pages(spark, root) -> DataFrame:
    return read_table(spark, root, "page_features")


def _clean(spark, root) -> DataFrame:
    return clean_pages(_pages(spark, root))


def _split(df: DataFrame, train_share: float, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    s = E.random_split(df, [train_share, 1.0 - train_share], seed, ["urlid"])
    return s.where(F.col("split") == "train").drop("split"), s.where(F.col("split") == "test").drop("split")


def _clamped(df: DataFrame) -> DataFrame:
    return df.withColumn("features", C.clamp_array("features"))


# ------------------------------------------------------------ profiles

def page_feature_coercion(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its 21 cleaned features and label."""
    return _clean(spark, root).select("urlid", "features", "label")


def page_category_missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per page column, rows marked missing ('?', empty or NULL)."""
    pages = _pages(spark, root)
    cols = [c for c in pages.columns if c not in ("url", "urlid", "boilerplate")]
    return C.marker_counts(pages, cols, ["?"], "missing")


def page_nonnegative_features(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its cleaned features clamped at zero, as naive Bayes needs."""
    return _clamped(_clean(spark, root)).select("urlid", "features", "label")


def page_category_index(spark: SparkSession, root: str) -> DataFrame:
    """Categories ranked by frequency, most frequent first, ties by name."""
    idx = E.index_by_frequency(_pages(spark, root), "alchemy_category", "category_index", "pages")
    return idx.select(F.col("alchemy_category").alias("category"), "pages", "category_index")


def page_feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, extremes, sample variance and non-zero count of each cleaned feature."""
    return E.vector_stats(_clean(spark, root), "features", FEATURES)


def page_feature_standardize(spark: SparkSession, root: str, with_mean: bool = False) -> DataFrame:
    """Every page with its features divided by their sample standard deviation."""
    scaled = E.standardize(_clean(spark, root), "features", DIMS, with_mean=with_mean)
    return scaled.select("urlid", "label", "features")


def page_random_split(spark: SparkSession, root: str, weights=(0.6, 0.4),
                      seed: int = SWEEP_SEED) -> DataFrame:
    """Every page assigned to train or test by a seeded hash of its id."""
    pages = _pages(spark, root).select("url", "urlid", "label")
    return E.random_split(pages, list(weights), seed, ["urlid"])


# ------------------------------------------------------------ trainers

def page_logistic_summary(spark: SparkSession, root: str, max_iter: int = 10, reg: float = 0.3,
                          elastic_net: float = 0.8) -> DataFrame:
    """Objective of elastic-net logistic regression after each iteration (all rows)."""
    model = M.logistic_regression(_clean(spark, root), "features", "label", max_iter, reg, elastic_net)
    history = M.objective_history(model)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)],
                                 "iteration int, objective double")


def page_logistic_sgd(spark: SparkSession, root: str, iterations: int = 10, step: float = 1.0,
                      l2: float = 0.0) -> DataFrame:
    """Weights of full-batch gradient descent on logistic loss, no intercept."""
    data = cut_lineage(_clean(spark, root).select("features", "label"))
    w = M.logistic_sgd(data, "features", "label", DIMS, iterations, step, l2)
    return spark.createDataFrame(list(zip(FEATURES, [float(v) for v in w])),
                                 "feature string, weight double")


def page_linear_svm(spark: SparkSession, root: str, iterations: int = 10, reg: float = 0.01) -> DataFrame:
    """Held-out pages scored by a linear SVM: margin and class."""
    train, test = _split(_clean(spark, root), 0.9)
    model = M.linear_svm(train, "features", "label", iterations, reg)
    return M.svm_scores(model, test, "features").select("urlid", "label", "margin", "prediction")


def page_naive_bayes(spark: SparkSession, root: str, smoothing: float = 1.0) -> DataFrame:
    """Held-out pages classified by multinomial naive Bayes on clamped features."""
    train, test = _split(_clamped(_clean(spark, root)), 0.9)
    model = M.naive_bayes(train, "features", "label", smoothing)
    return M.probability_scores(model, test, "features").select("urlid", "label", "prediction")


def _tree_query(spark, root, kind, **kw) -> DataFrame:
    train, test = _split(_clean(spark, root), 0.9)
    fitted = M.tree_model(train, "features", "label", kind, **kw)
    return M.tree_scores(fitted, test, "features").select("urlid", "label", "prediction")


def page_decision_tree(spark: SparkSession, root: str, max_depth: int = 5, max_bins: int = 32,
                       impurity: str = "gini") -> DataFrame:
    """Held-out pages classified by a decision tree."""
    return _tree_query(spark, root, "tree", max_depth=max_depth, max_bins=max_bins, impurity=impurity)


def page_random_forest(spark: SparkSession, root: str, trees: int = 20, max_depth: int = 5,
                       max_bins: int = 32) -> DataFrame:
    """Held-out pages classified by a random forest."""
    return _tree_query(spark, root, "forest", trees=trees, max_depth=max_depth, max_bins=max_bins)


def page_boosted_trees(spark: SparkSession, root: str, max_iter: int = 10) -> DataFrame:
    """Held-out pages classified by gradient-boosted trees."""
    return _tree_query(spark, root, "boosted", max_iter=max_iter)


# ------------------------------------------------------------ whole command

@dataclass
class ClassifierRun:
    """Everything the classification command reports."""
    predictions: DataFrame
    train_accuracy: DataFrame
    test_accuracy: DataFrame
    unknown_category: DataFrame


def _fit(algorithm: str, train: DataFrame):
    if algorithm == "LR":
        return M.logistic_regression(train, "features", "label", 10, 0.0, 0.0)
    if algorithm == "SVM":
        return M.linear_svm(train, "features", "label", 10, 0.01)
    if algorithm == "NB":
        return M.naive_bayes(train, "features", "label", 1.0)
    kind = {"DT": "tree", "RF": "forest", "GBT": "boosted"}[algorithm]
    return M.tree_model(train, "features", "label", kind)


def _score(algorithm: str, model, df: DataFrame) -> DataFrame:
    if algorithm == "LR":
        return model.transform(M.with_vector(df, "features")).drop(
            M.VEC, "rawPrediction", "probability")
    if algorithm == "SVM":
        return M.svm_scores(model, df, "features")
    if algorithm == "NB":
        return M.probability_scores(model, df, "features")
    return M.tree_scores(model, df, "features")


def classify(pages: DataFrame, algorithm: str = DEFAULT_ALGORITHM) -> ClassifierRun:
    """Clean, assemble, train one algorithm (LR, DT, RF, GBT, NB or SVM) and score.

    LR trains on 80% of rows, the others on 90%; the split is seeded.
    Predictions are on the label scale (0.0 or 1.0).
    """
    algorithm = algorithm.upper()
    if algorithm not in ALGORITHMS:
        raise ValueError(f"algorithm must be one of {ALGORITHMS}")
    data = clean_pages(pages)
    if algorithm == "NB":
        data = _clamped(data)
    train, test = _split(data, 0.8 if algorithm == "LR" else 0.9)
    model = _fit(algorithm, train)
    test_scored = _score(algorithm, model, test).select("urlid", "label", "prediction")
    train_scored = _score(algorithm, model, train).select("urlid", "label", "prediction")
    unknown = pages.agg(F.count_if(F.col("alchemy_category") == "?").alias("unknown_category"))
    return ClassifierRun(test_scored, V.accuracy(train_scored), V.accuracy(test_scored), unknown)


def page_classifier(spark: SparkSession, root: str, algorithm: str = DEFAULT_ALGORITHM,
                    output: str | None = None, single_file: bool = True, source: str | None = None) -> DataFrame:
    """Whole classification command: read the tab-separated pages, train, score held-out pages.

    ``source`` is the file of pages; where none is given, it is first written from the table below
    ``root``.  Predictions are exported to ``output`` as CSV; the accuracies and the number of pages
    of unknown category are written to a folder beside it, ``-reports``.
    """
    output = output or scratch_path(spark, "page_predictions")
    source = source or write_exact(_pages(spark, root), scratch_path(spark, "pages") + ".tsv", sep="\t")
    run = classify(read_pages(spark, source), algorithm)
    for name in ("train_accuracy", "test_accuracy", "unknown_category"):
        getattr(run, name).write.json(f"{output}-reports/{name}")
    write_csv(run.predictions, output, header=True, single_file=single_file)
    return spark.read.schema("urlid bigint, label double, prediction double").option(
        "header", True).csv(output)


# ------------------------------------------------------------ tuning and comparison

def page_logistic_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Validation RMSE of logistic regression over a 20-setting grid; the best is flagged."""
    train, valid = _split(_clean(spark, root), 0.8, TUNING_SEED)
    rows = T.tune_logistic(train, valid, "features", "label")
    return spark.createDataFrame(rows, "reg_param double, fit_intercept boolean, elastic_net double, "
                                       "validation_rmse double, best boolean")


def page_param_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Train and test ROC AUC while one training parameter sweeps a fixed list."""
    train, test = _split(_clean(spark, root), 0.6, SWEEP_SEED)
    rows = T.sweep_all(train, test)
    return spark.createDataFrame(rows, "trainer string, param string, value double, "
                                       "train_auc double, test_auc double")


def feature_sets(cleaned: DataFrame) -> dict[str, DataFrame]:
    """Raw, scaled, scaled plus category indicators, and category indicators only."""
    scaled = E.standardize(cleaned, "features", DIMS, out_col="scaled")
    coded = E.one_hot(scaled, "alchemy_category", "_q_cat_idx", "category")
    return {
        "raw": coded.select("label", "features"),
        "scaled": coded.select("label", F.col("scaled").alias("features")),
        "scaled_category": coded.select("label", F.concat("scaled", "category").alias("features")),
        "category": coded.select("label", F.col("category").alias("features")),
    }


def page_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, PR AUC and ROC AUC of four classifiers on four feature sets (fit and score on all rows)."""
    cleaned = cut_lineage(_clean(spark, root).select("label", "features", "alchemy_category"))
    rows = T.compare_models(feature_sets(cleaned))
    return spark.createDataFrame(rows, "model string, feature_set string, accuracy double, "
                                       "pr_auc double, roc_auc double")


def category_label_share(spark: SparkSession, root: str) -> DataFrame:
    """Pages and share labelled evergreen (label 1) per category ('?' is a category)."""
    pages = _pages(spark, root)
    return pages.groupBy(F.col("alchemy_category").alias("category")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.avg(F.col("label").cast("double")).alias("evergreen_share"))


# ------------------------------------------------------------ metrics of a scored set

def scored_pages(pages: DataFrame) -> DataFrame:
    """Rows whose category score reads as a number: score, label and 0/1 prediction."""
    score = F.trim(F.col("alchemy_category_score")).try_cast("double")
    return (pages.select(score.alias("score"), F.col("label").cast("double").alias("label"))
            .where(F.col("score").isNotNull())
            .withColumn("prediction", F.when(F.col("score") >= 0.5, 1.0).otherwise(0.0)))


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of thresholding the category score at 0.5 against the label."""
    return V.accuracy(scored_pages(_pages(spark, root)))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of the category score against the label."""
    return V.roc_curve(scored_pages(_pages(spark, root)), "score", "label")


def binary_auc(spark: SparkSession, root: str) -> DataFrame:
    """Areas under the ROC and precision-recall curves of the category score."""
    return V.binary_auc(scored_pages(_pages(spark, root)), "score", "label")


def best_f1_threshold(spark: SparkSession, root: str) -> DataFrame:
    """F1 at every category-score threshold and the best one."""
    return V.f1_by_threshold(scored_pages(_pages(spark, root)), "score", "label")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics of the category score as a prediction of the label."""
    return V.regression_metrics(scored_pages(_pages(spark, root)), "score", "label")


# ------------------------------------------------------------ reference SQL

_CLEAN_SQL = "[" + ", ".join(
    f"coalesce(TRY_CAST(replace({c}, '\"', '') AS DOUBLE), 0.0)" for c in FEATURES) + "]"

PAGE_FEATURE_COERCION_SQL = f"""
    SELECT urlid, {_CLEAN_SQL} AS features, CAST(label AS DOUBLE) AS label FROM page_features
"""

PAGE_NONNEGATIVE_FEATURES_SQL = f"""
    SELECT urlid, list_transform({_CLEAN_SQL}, lambda x: CASE WHEN x < 0 THEN 0.0 ELSE x END) AS features,
           CAST(label AS DOUBLE) AS label FROM page_features
"""

PAGE_CATEGORY_MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL OR trim(CAST({c} AS VARCHAR)) "
    f"IN ('', '?')) AS BIGINT) AS missing FROM page_features"
    for c in ["alchemy_category", "alchemy_category_score", *FEATURES, "label"])

PAGE_CATEGORY_INDEX_SQL = """
    SELECT alchemy_category AS category, CAST(count(*) AS BIGINT) AS pages,
           CAST(row_number() OVER (ORDER BY count(*) DESC, alchemy_category) - 1 AS INTEGER) AS category_index
    FROM page_features GROUP BY alchemy_category
"""

PAGE_FEATURE_STATS_SQL = f"""
    WITH f AS (SELECT {_CLEAN_SQL} AS v FROM page_features)
    SELECT feature, avg(x) AS mean, min(x) AS min, max(x) AS max, var_samp(x) AS variance,
           CAST(count(*) FILTER (WHERE x <> 0.0) AS BIGINT) AS nonzeros
    FROM (SELECT unnest({[*FEATURES]!r}) AS feature, unnest(v) AS x FROM f) GROUP BY feature
"""

PAGE_FEATURE_STANDARDIZE_SQL = f"""
    WITH f AS (SELECT urlid, CAST(label AS DOUBLE) AS label, {_CLEAN_SQL} AS v FROM page_features),
    s AS (SELECT list(sd ORDER BY i) AS sd FROM (
        SELECT i, stddev_samp(v[i]) AS sd FROM f, range(1, {DIMS + 1}) t(i) GROUP BY i))
    SELECT urlid, label, list_transform(range(1, {DIMS + 1}),
        lambda i: CASE WHEN s.sd[i] IS NULL OR s.sd[i] = 0 THEN 0.0 ELSE f.v[i] / s.sd[i] END) AS features
    FROM f, s
"""

PAGE_RANDOM_SPLIT_SQL = f"""
    SELECT url, urlid, label,
           CASE WHEN CAST(('0x' || substr(md5('{SWEEP_SEED}:' || CAST(urlid AS VARCHAR)), 1, 8)) AS BIGINT)
                     / 4294967296.0 < 0.6 THEN 'train' ELSE 'test' END AS split
    FROM page_features
"""

_SCORED_SQL = """
    SELECT score, label, CASE WHEN score >= 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM (
        SELECT TRY_CAST(trim(alchemy_category_score) AS DOUBLE) AS score, CAST(label AS DOUBLE) AS label
        FROM page_features) WHERE score IS NOT NULL
"""

PREDICTION_ACCURACY_SQL = f"""
    SELECT CAST(count(*) AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS correct,
           CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(*) END AS accuracy
    FROM ({_SCORED_SQL})
"""

_CUM_SQL = f"""
    WITH g AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1.0) AS pos,
                      count(*) FILTER (WHERE label <> 1.0) AS neg FROM ({_SCORED_SQL}) GROUP BY score),
    t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM g)
    SELECT threshold, pos, neg, P, N,
           sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
           row_number() OVER (ORDER BY threshold DESC) AS k
    FROM g, t
"""

ROC_CURVE_SQL = f"""
    WITH c AS ({_CUM_SQL})
    SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
    UNION ALL SELECT CAST(k AS INTEGER), threshold, fp / N, tp / P FROM c
    UNION ALL SELECT CAST((SELECT count(*) FROM c) + 1 AS INTEGER), NULL, 1.0, 1.0
"""

BINARY_AUC_SQL = f"""
    WITH c AS ({_CUM_SQL}),
    d AS (SELECT *, tp - pos AS tp0, fp - neg AS fp0 FROM c)
    SELECT sum((fp - fp0) / N * ((tp + tp0) / P) / 2) AS roc_auc,
           sum((tp - tp0) / P * (tp / (tp + fp)
               + CASE WHEN tp0 + fp0 = 0 THEN tp / (tp + fp) ELSE tp0 / (tp0 + fp0) END) / 2) AS pr_auc
    FROM d
"""

BEST_F1_THRESHOLD_SQL = f"""
    WITH c AS ({_CUM_SQL}),
    f AS (SELECT threshold, CASE WHEN tp = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + (P - tp)) END AS f1 FROM c)
    SELECT threshold, f1, threshold = (SELECT threshold FROM f ORDER BY f1 DESC, threshold DESC LIMIT 1) AS best
    FROM f
"""

REGRESSION_METRICS_SQL = f"""
    WITH s AS ({_SCORED_SQL}), m AS (SELECT avg(label) AS m FROM s)
    SELECT avg((score - label) ^ 2) AS mse, sqrt(avg((score - label) ^ 2)) AS rmse,
           1 - sum((score - label) ^ 2) / sum((label - m) ^ 2) AS r2,
           avg((score - m) ^ 2) AS explained_variance
    FROM s, m
"""

CATEGORY_LABEL_SHARE_SQL = """
    SELECT alchemy_category AS category, CAST(count(*) AS BIGINT) AS pages,
           avg(CAST(label AS DOUBLE)) AS evergreen_share
    FROM page_features GROUP BY alchemy_category
"""
