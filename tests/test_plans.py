"""Physical-plan checks: jobs stay in the JVM and filters reach the parquet scan."""

import contextlib
import inspect
import io
import re

import pytest

from quarry.plans import flights, hr, logs, makers, movies, orders, pages, sales, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow", "PythonMapInArrow")
# Jobs that fit models, write side outputs or run several actions are checked elsewhere.
SKIP = {
    "busiest_routes", "route_bfs", "airports_in_country_lines", "employee_incremental_import",
    "employee_parallel_import", "incremental_import_run", "word_count_sorted", "word_vectors",
    "perceptron_classifier", "log_merge_clean", "log_size_segments", "sales_null_token_export",
    "sales_regression", "page_classifier", "page_logistic_summary", "page_logistic_sgd",
    "page_linear_svm", "page_naive_bayes", "page_decision_tree", "page_random_forest",
    "page_boosted_trees", "page_logistic_tuning", "page_param_sweep", "page_model_comparison",
    "movie_title_parts", "load",
}


def _jobs():
    out = []
    for module in (flights, hr, logs, makers, movies, orders, pages, sales, text):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in SKIP:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out.append((name, fn))
    return out


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name,job", _jobs(), ids=[n for n, _ in _jobs()])
def test_no_python_evaluation(spark, root, name, job):
    plan = _plan(job(spark, root))
    assert not [node for node in PYTHON_NODES if node in plan], plan


def test_filters_reach_the_scan(spark, root):
    plan = _plan(flights.long_delays_from_origin(spark, root))
    assert "PushedFilters: [IsNotNull(origin), IsNotNull(delay), EqualTo(origin,PLL), " \
           "GreaterThan(delay,100)" in plan
    assert "ReadSchema: struct<date:string,delay:int,origin:string,destination:string>" in plan


def test_dimension_join_is_broadcast(spark, root):
    plan = _plan(flights.enriched_trips(spark, root))
    joins = re.findall(r"^\(\d+\) (\w+Join)", plan, re.M)
    assert joins == ["BroadcastHashJoin", "BroadcastHashJoin"], joins


def test_term_weights_shuffle_no_row_per_term_before_counting(spark, root):
    documents = spark.read.parquet(f"{root}/documents.parquet")
    counted = text.terms_by_document(documents).groupBy("doc_id", "term").count()
    assert re.findall(r"hashpartitioning\((\w+)", _plan(counted)) == ["doc_id"]
    weights = _plan(text.tf_idf_terms(spark, root))
    assert "SortMergeJoin" not in weights
