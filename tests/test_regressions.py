"""Inputs on which positions, text and number parsing or metrics are easy to get wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions import scalar as S
from quarry.models import metrics
from quarry.operators.ordered import with_index
from quarry.plans.logs import parse_fields


def _exact(df, n):
    row = df.agg(F.countDistinct("idx").alias("d"), F.min("idx").alias("a"), F.max("idx").alias("b")).first()
    assert tuple(row) == (n, 0, n - 1)


def test_positions_over_many_ranges(spark):
    n = 2_000_000
    rows = spark.range(n).select(F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    indexed = with_index(rows, "k")
    _exact(indexed.groupBy("idx").agg(F.max("extra").alias("e")), n)
    other = spark.range(1000).repartition(7, "id").select(F.lit(None).cast("long").alias("idx"), F.lit("x").alias("extra"))
    _exact(indexed.select("idx", "extra").union(other), n)


def test_last_line_of_unicode_separators_stays(spark):
    df = spark.createDataFrame([("a\n ",), ("a\n",), ("\u0085",)], "t string")
    assert [r[0] for r in df.select(S.split_lines("t")).collect()] == [["a", " "], ["a"], ["\u0085"]]


def test_unreadable_values_are_null_or_filled(spark):
    df = spark.createDataFrame([("nan",), ("Infinity",), ("1.5",), ("01010101\n",)], "t string")
    assert [r[0] for r in df.select(S.coerce_double("t")).collect()][:3] == [0.0, 0.0, 1.5]
    assert df.where("t LIKE '0101%'").select(S.packed_timestamp("t")).first()[0] is None
    log = spark.createDataFrame([("f", 1, "h\t-\t99999999999999\tGET\t/\t200\t5")], "file_name string, line_no long, line string")
    assert parse_fields(log).first()["event_time"] is None


def test_metrics_of_one_class_are_null(spark):
    df = spark.createDataFrame([(0.1, 1.0), (0.7, 1.0)], "score double, label double")
    assert metrics.binary_auc(df).first()["roc_auc"] is None
    assert [r.fpr for r in metrics.roc_curve(df).orderBy("point").collect()][1:3] == [None, None]
    assert metrics.regression_metrics(df, "score").first()["r2"] is None
