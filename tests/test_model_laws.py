"""Laws of the model-selection and embedding queries on the smallest tables."""

import random

import duckdb
import numpy as np
import pytest
from quarry.plans import pages as P
from quarry.plans import text as T
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small():
    return data_root("sf0.001")


def test_param_sweep_laws(spark, small):
    rows = P.page_param_sweep(spark, small).collect()
    assert len(rows) == 33
    assert len({(r.trainer, r.param, r.value) for r in rows}) == 33
    assert all(0.0 <= r.train_auc <= 1.0 and 0.0 <= r.test_auc <= 1.0 for r in rows)


def test_model_comparison_laws(spark, small):
    rows = P.page_model_comparison(spark, small).collect()
    assert len(rows) == 16
    for r in rows:
        assert all(0.0 <= v <= 1.0 for v in (r.accuracy, r.pr_auc, r.roc_auc))
    labels = [x.label for x in P._clean(spark, small).select("label").collect()]
    share = sum(labels) / len(labels)
    tree_raw = [r for r in rows if r.model == "decision_tree" and r.feature_set == "raw"][0]
    assert tree_raw.accuracy >= max(share, 1 - share)


def test_word_vectors_vocabulary_matches_counts(spark, small):
    got = T.word_vectors(spark, small).collect()
    con = duckdb.connect()
    want = {r[0] for r in con.sql(
        f"SELECT term FROM (SELECT unnest(regexp_split_to_array(text, '\\s+')) AS term "
        f"FROM read_parquet('{small}/documents.parquet') WHERE text IS NOT NULL) "
        f"WHERE term <> '' GROUP BY term HAVING count(*) >= 5").fetchall()}
    assert {r.word for r in got} == want
    assert all(len(r.vector) == 100 for r in got)
