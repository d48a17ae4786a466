"""Page-classification queries: reference SQL, brute-force trainers and model laws."""

import math

import numpy as np
import pytest

from quarry.models import metrics as V
from quarry.plans import pages as P
from tests.compare import assert_same

CASES = [
    (P.page_feature_coercion, P.PAGE_FEATURE_COERCION_SQL),
    (P.page_nonnegative_features, P.PAGE_NONNEGATIVE_FEATURES_SQL),
    (P.page_category_missing_counts, P.PAGE_CATEGORY_MISSING_COUNTS_SQL),
    (P.page_category_index, P.PAGE_CATEGORY_INDEX_SQL),
    (P.page_feature_stats, P.PAGE_FEATURE_STATS_SQL),
    (P.page_feature_standardize, P.PAGE_FEATURE_STANDARDIZE_SQL),
    (P.page_random_split, P.PAGE_RANDOM_SPLIT_SQL),
    (P.prediction_accuracy, P.PREDICTION_ACCURACY_SQL),
    (P.roc_curve, P.ROC_CURVE_SQL),
    (P.binary_auc, P.BINARY_AUC_SQL),
    (P.best_f1_threshold, P.BEST_F1_THRESHOLD_SQL),
    (P.regression_metrics, P.REGRESSION_METRICS_SQL),
    (P.category_label_share, P.CATEGORY_LABEL_SHARE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, root, query, sql):
    assert_same(query(spark, root), duck, sql)


def _features(spark, root):
    rows = P._clean(spark, root).select("features", "label").collect()
    return np.array([r.features for r in rows]), np.array([r.label for r in rows])


def test_logistic_sgd_matches_numpy(spark, root):
    x, y = _features(spark, root)
    w = np.zeros(x.shape[1])
    for t in range(1, 11):
        s = 1.0 / math.sqrt(t)
        g = ((1 / (1 + np.exp(-(x @ w)))) - y) @ x / len(y)
        w = w - s * g
    got = {r.feature: r.weight for r in P.page_logistic_sgd(spark, root).collect()}
    assert np.allclose([got[f] for f in P.FEATURES], w, rtol=1e-9, atol=1e-12)


def test_naive_bayes_matches_closed_form(spark, root):
    data = P._clamped(P._clean(spark, root))
    train, test = P._split(data, 0.9)
    tr = train.collect()
    x = np.array([r.features for r in tr])
    y = np.array([r.label for r in tr])
    logp, logt = [], []
    for c in (0.0, 1.0):
        xc = x[y == c]
        logp.append(math.log(len(xc) + 1.0) - math.log(len(x) + 2.0))
        sums = xc.sum(axis=0) + 1.0
        logt.append(np.log(sums) - math.log(sums.sum()))
    got = {r.urlid: r.prediction for r in P.page_naive_bayes(spark, root).collect()}
    for r in test.collect():
        post = [logp[k] + float(np.dot(logt[k], r.features)) for k in (0, 1)]
        assert got[r.urlid] == (1.0 if post[1] > post[0] else 0.0)


def test_logistic_summary_laws(spark, root):
    rows = P.page_logistic_summary(spark, root).orderBy("iteration").collect()
    obj = [r.objective for r in rows]
    assert 1 <= len(obj) <= 11
    assert all(math.isfinite(v) and v > 0 for v in obj)
    assert all(b <= a * (1 + 1e-6) for a, b in zip(obj, obj[1:]))


@pytest.mark.parametrize("query", [P.page_linear_svm, P.page_naive_bayes, P.page_decision_tree,
                                   P.page_random_forest, P.page_boosted_trees])
def test_held_out_predictions_are_labels(spark, root, query):
    out = query(spark, root)
    rows = out.collect()
    train, test = P._split(P._clean(spark, root), 0.9)
    assert sorted(r.urlid for r in rows) == sorted(r.urlid for r in test.collect())
    assert {r.prediction for r in rows} <= {0.0, 1.0}
    if "margin" in out.columns:
        assert all((r.margin > 0) == (r.prediction == 1.0) for r in rows)


def test_classifier_beats_majority_on_larger_table(spark):
    from tests.conftest import data_root
    root = data_root("sf0.1")
    run = P.classify(P._pages(spark, root), "RF")
    rows = run.predictions.collect()
    share1 = sum(r.label for r in rows) / len(rows)
    majority = max(share1, 1 - share1)
    acc = run.test_accuracy.first()["accuracy"]
    assert acc >= majority + 0.05


def test_metrics_agree_with_mllib(spark, root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scored = P.scored_pages(P._pages(spark, root))
    ours = V.binary_auc(scored, "score", "label").first()
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    assert abs(ours["roc_auc"] - ev.evaluate(scored, {ev.metricName: "areaUnderROC"})) < 1e-9


def test_tuning_and_sweep_laws(spark, root):
    tuning = P.page_logistic_tuning(spark, root).collect()
    assert len(tuning) == 20 and sum(r.best for r in tuning) == 1
    assert all(0 <= r.validation_rmse <= 1 for r in tuning)
    best = [r for r in tuning if r.best][0]
    assert best.validation_rmse == min(r.validation_rmse for r in tuning)


def test_split_ignores_partitioning(spark, root):
    a = P.page_random_split(spark, root).repartition(7)
    b = P.page_random_split(spark, root).coalesce(1)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
