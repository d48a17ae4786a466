"""The reports and files that whole jobs leave beside their result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.models import classifiers
from quarry.plans import logs, makers, pages, sales, text
from quarry.sources.database import import_incremental


def test_page_classifier_reports_accuracy_and_unknown_categories(spark, duck, root, tmp_path):
    output = str(tmp_path / "pages")
    rows = pages.page_classifier(spark, root, output=output).collect()
    report = lambda name: spark.read.json(f"{output}-reports/{name}").first()
    assert report("test_accuracy").accuracy == pytest.approx(sum(r.label == r.prediction for r in rows) / len(rows))
    assert report("train_accuracy").scored + len(rows) == duck.sql("SELECT count(*) FROM page_features").fetchall()[0][0]
    assert report("unknown_category")[0] == duck.sql("SELECT count(*) FROM page_features WHERE alchemy_category = '?'").fetchall()[0][0]


def test_sales_regression_reports(spark, root, tmp_path):
    sales.sales_regression(spark, root, str(tmp_path / "sales"))
    names = ("missing_before", "missing_after", "sales_by_type", "training_metrics")
    assert all(spark.read.json(str(tmp_path / "sales" / n)).count() > 0 for n in names)


def test_survey_is_read_from_its_file(spark, tmp_path, root):
    (tmp_path / "survey.csv").write_text(
        'submitted_at,space_name,town,postcode,members,founded_year,website,notes\n'
        '2015-04-01T10:00:00.000,"A, ""B""",X,ZZ9 9ZZ,,,w,"two\nlines"\n2015-04-01T10:00:00.000,C,X,,1,2,w,n\n')
    counts = makers.sites_per_region(spark, root, str(tmp_path / "out"), str(tmp_path / "survey.csv")).collect()
    assert sum(r.sites for r in counts) >= 1 and spark.read.parquet(str(tmp_path / "out")).count() == len(counts)


def test_log_sets_can_be_lists_of_file_names(spark, root):
    names = lambda day: [r.file_name for r in logs._logs(spark, root).where(logs.day_files(day)).select("file_name").distinct().collect()]
    first, second = names(logs.FIRST_DAY), names(logs.SECOND_DAY)
    for job in (logs.log_lines_only_in_first, logs.common_log_entries, logs.log_merge_clean):
        assert sorted(job(spark, root, a=first, b=second).collect()) == sorted(job(spark, root).collect())


def test_sparse_text_and_dense_rows_give_the_same_predictions(spark, tmp_path):
    rows = [(i, i % 3, [float(i % 3 == k) * (1 + i % 5) for k in range(4)] + [1.0]) for i in range(120)]
    lines = [" ".join([str(y), *[f"{k + 1}:{x}" for k, x in enumerate(v) if x]]) for _, y, v in rows]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(str(tmp_path / "sparse"))
    sparse = text.read_labelled_vectors(spark, str(tmp_path / "sparse"))
    dense = spark.createDataFrame(rows, "vec_id bigint, label int, vector array<double>").coalesce(1)
    fit = lambda t: sorted((r.vec_id, r.prediction) for r in classifiers.perceptron(t, t, "vector", "label", max_iter=20).collect())
    assert fit(sparse) == fit(dense)
    scored = text.perceptron_classifier(spark, "", max_iter=60, source=str(tmp_path / "sparse"), output=str(tmp_path / "accuracy"))
    accuracy = spark.read.json(str(tmp_path / "accuracy")).first()
    assert accuracy.scored == scored.count() and accuracy.correct == scored.where("label = prediction").count()


def test_import_from_an_old_mark_returns_its_own_rows(spark, tmp_path):
    source = spark.range(10).select(F.col("id").alias("k"))
    target = str(tmp_path / "target")
    first, mark = import_incremental(spark, source, target, "k", 4)
    again, mark2 = import_incremental(spark, source, target, "k", 4)
    assert (first.count(), again.count(), mark, mark2) == (5, 5, 9, 9)
    assert import_incremental(spark, source, target, "k", mark)[0].count() == 0
