"""General operators on small tables built here, odd rows included (NULLs, repeats, ties)."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.functions import collections as CL
from quarry.functions import scalar as S
from quarry.functions import udfs as U
from quarry.operators import aggregates as A
from quarry.operators import cleaning as C
from quarry.operators import ordered as O
from quarry.operators import relational as R
from quarry.sources import files as IO


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_project_split_filter_cast(spark):
    df = spark.createDataFrame([(1, 'a,"b,c",3'), (2, "x,y,z"), (3, None)], "id int, line string")
    parsed = R.split_fields(df, "line", "f1 string, f2 string, f3 int")
    assert rows(parsed.select("id", "f2")) == [(1, "b,c"), (2, "y"), (3, None)]
    assert [r.f3 for r in parsed.orderBy("id").collect()] == [3, None, None]
    p = R.project(df, {"twice": F.col("id") * 2}, rename={"line": "text"}, drop=["id"])
    assert p.columns == ["text", "twice"]
    assert R.filter_rows(df, "id > 1").count() == 2
    casted = R.cast_columns(spark.createDataFrame([("1.5",), ("?",)], "v string"), {"v": "double"})
    assert [r.v for r in casted.collect()] == [1.5, None]


def test_tokens_fields_and_labels(spark):
    df = spark.createDataFrame([(1, "a  b"), (2, "")], "id int, t string")
    toks = R.explode_tokens(df, "t", pos_col="pos")
    assert rows(toks) == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, "")]
    assert R.explode_tokens(df, "t", keep_empty=False).count() == 2
    flat = R.flatten_fields(spark.createDataFrame([(1, "x", None)], "a int, b string, c string"),
                            ["a", "b", "c"], keep=[])
    assert rows(flat) == [(0, "1"), (1, "x"), (2, None)]
    known, unknown = R.split_labeled(spark.createDataFrame([(1.0,), (None,)], "y double"), "y")
    assert known.count() == 1 and unknown.count() == 1


def test_joins_and_set_operations(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (None, "z")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (None, "z")], "k int, v string")
    assert rows(R.subtract(a, b)) == [(2, None)]
    assert rows(R.intersect(a, b)) == sorted([(None, "z"), (1, "x")], key=repr)
    assert R.union_all(a, b).count() == 6
    assert R.union_distinct(a, b).count() == 3
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(1, "r"), (None, "n")], "k int, w string")
    assert rows(R.inner_join(left, right, "k")) == [(1, "r")]
    assert R.left_join(left, right, "k").count() == 3
    assert R.right_join(left, right, "k").count() == 2
    assert rows(R.unmatched(left, right, "k")) == sorted([(2,), (None,)], key=repr)
    assert R.cross_join(left, right).count() == 6


def test_lookup_keeps_last_listing_and_never_multiplies(spark):
    df = spark.createDataFrame([("A",), ("B",), ("Z",), (None,)], "p string")
    table = spark.createDataFrame([("A", "one", 1), ("A", "two", 2), ("B", "bee", 1)],
                                  "key string, value string, line int")
    out = R.lookup(df, table, "key", "value", "p", order_by="line")
    assert rows(out) == sorted([(None, "Unknown"), ("A", "two"), ("B", "bee"), ("Z", "Unknown")], key=repr)


def test_sort_head_top_k(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b"), (2, "a")], "n int, s string")
    assert [r.n for r in R.sort_rows(df, ["n", "s"]).collect()] == [1, 2, 2, 3]
    pos = R.sort_rows(df, [F.col("n").desc(), "s"], position_col="position")
    assert sorted((r.position, r.n, r.s) for r in pos.collect())[0] == (1, 3, "c")
    assert [r.n for r in R.head(df, 2, order_by=["n", "s"]).collect()] == [1, 2]
    top = R.top_k(df, 2, [F.col("n").desc(), F.col("s")])
    assert [(r.rank, r.n, r.s) for r in top.orderBy("rank").collect()] == [(1, 3, "c"), (2, 2, "a")]


def test_rebalance_and_cached(spark):
    df = spark.range(100)
    assert R.rebalance(df, 5).rdd.getNumPartitions() == 5
    assert A.count_rows(R.partition_sizes(R.rebalance(df, 4))).first()[0] <= 4
    with R.cached(df) as c:
        assert c.count() == 100 and c.is_cached
    assert not df.is_cached


def test_aggregates_small(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, None), (None, 4.0)], "k int, v double")
    assert rows(A.value_counts(df, "k")) == sorted([(None, 1), (1, 2), (2, 1)], key=repr)
    assert A.reduce_column(df, "v", "sum").first()[0] == 9.0
    assert A.reduce_column(df, "v", "product").first()[0] == 24.0
    ext = A.column_extent(df, "v").first()
    assert (ext["count"], ext["min"], ext["max"], ext["mean"]) == (3, 2.0, 4.0, 3.0)
    m = A.mean_by_key(df, "k", "v")
    assert rows(m) == sorted([(None, 1, 4.0, 4.0), (1, 2, 5.0, 2.5), (2, 0, None, None)], key=repr)
    assert A.distinct_rows(df, ["k"]).count() == 3
    folded = A.fold_strings(spark.createDataFrame([(2, "b"), (1, "a")], "o int, s string"), "s", "o")
    assert folded.first()[0] == "<>ab"
    assert A.max_record(spark.createDataFrame([(2, "a"), (2, "b")], "c int, w string"),
                        ["c", "w"]).first()["w"] == "b"
    assert A.max_record(spark.createDataFrame([], "c int, w string"), ["c", "w"]).count() == 0
    grouped = A.group_values(spark.createDataFrame([(1, "x", 2), (1, "y", 1)], "k int, v string, o int"),
                             "k", "v", ["o"])
    assert grouped.first()["values"] == ["y", "x"]


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([("a", "S"), ("a", ""), ("a", "S"), ("b", None), ("b", "M")],
                               "g string, size string")
    filled = C.impute_by_group(df, "size", "g")
    assert sorted((r.g, r.size) for r in filled.collect()) == [
        ("a", "S"), ("a", "S"), ("a", "S"), ("b", "M"), ("b", "M")]
    replaced = C.replace_values(spark.createDataFrame([("",), ("x",)], "v string"), "v", {"": "NA"})
    assert sorted(r.v for r in replaced.collect()) == ["NA", "x"]
    clamped = C.clamp_nonnegative(spark.createDataFrame([(-1.0,), (2.0,), (None,)], "x double"), ["x"])
    assert sorted([r.x for r in clamped.collect() if r.x is not None]) == [0.0, 2.0]
    assert C.coerce_numeric(spark.createDataFrame([('"7"',), ("?",)], "x string"), ["x"]).collect()[1].x == 0.0


def test_span_and_running_sums(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 5, 1, 7])], "i int, v int")
    flagged = O.span(df, F.col("v") < 3, ["i"]).orderBy("i").collect()
    assert [r.in_prefix for r in flagged] == [True, True, False, False, False]
    sums = O.running_sums(df, ["i"], {"cum": F.col("v")}, buckets=3).orderBy("i").collect()
    assert [r.cum for r in sums] == [1, 3, 8, 9, 16]


def test_collections(spark):
    df = spark.createDataFrame([([3, 1, 2, 3],)], "a array<int>")
    out = df.select(*CL.array_transform("a")).first()
    assert out.mapped == [4, 2, 3, 4] and out.filtered == [3, 2, 3] and out.any_above_5 is False
    assert out.reversed == [3, 2, 1, 3] and out.stepped == [1, 3]
    s = df.select(*CL.array_as_set("a", F.array(F.lit(9), F.lit(1)))).first()
    assert s.desc == [9, 3, 2, 1]
    m = spark.createDataFrame([({"a": 1, "b": 2}, {"b": 5})], "x map<string,int>, y map<string,int>")
    assert m.select(CL.map_merge("x", "y").alias("m")).first().m == {"a": 1, "b": 5}


def test_scalar_helpers(spark):
    df = spark.createDataFrame([(" Toy Story (1995) ", 5)], "t string, n int")
    f = df.select(*[v.alias(k) for k, v in S.string_features("t").items()]).first()
    assert f.upper.startswith(" TOY") and f.length == 18 and f.trimmed == "Toy Story (1995)"
    n = df.select(*[v.alias(k) for k, v in S.numeric_features("n").items()]).first()
    assert (n.scaled, n.shifted, n.squared, n.chained) == (10, 6, 25, 12)
    assert df.select(S.time_of_day(F.lit(25)).alias("x")).first().x == "error"


def test_udf_wrappers(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, 5.0)], "k long, v double")
    out = U.map_udf(df, lambda s: s * 10, ["v"], "double")
    assert sorted(r.result for r in out.collect()) == [20.0, 30.0, 50.0]

    def explode_twice(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([pdf, pdf])

    assert U.flat_map_udtf(df, explode_twice, "k long, v double").count() == 6
    red = U.reduce_by_key(df, "k", "v", lambda s: s.sum())
    assert rows(red) == sorted([(1, 5.0), (2, 5.0)], key=repr)
    U.register_functions(spark)
    assert spark.sql("SELECT release_year_of('01-Jan-1995') AS y").first().y == 1995
    assert spark.sql("SELECT empty_to_1900('') AS y").first().y == "1900"


def test_file_round_trips(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", None), (2, "b, c", 3.5)], "id int, s string, x double")
    lines = IO.write_lines(df, str(tmp_path / "lines"), ["id", "s", "x"])
    assert sorted(r.value for r in IO.read_lines(spark, lines).collect()) == ["1, a, ", "2, b, c, 3.5"]
    csv_path = IO.write_csv(df, str(tmp_path / "csv"), single_file=True)
    back = IO.read_csv(spark, csv_path, schema="id int, s string, x double")
    assert rows(back) == rows(df)
    assert len([f for f in os.listdir(csv_path) if f.endswith(".csv")]) == 1
    (tmp_path / "docs").mkdir()
    (tmp_path / "docs" / "one.txt").write_text("l1\nl2\r\nl3\n")
    inv = IO.document_inventory(spark, str(tmp_path / "docs"), tail=2).first()
    assert (inv.file_name, inv.lines, inv.last_lines) == ("one.txt", 3, ["l2", "l3"])
    whole = IO.read_whole_files(spark, str(tmp_path / "docs")).first()
    assert whole.content.startswith("l1")
    lib = tmp_path / "svm.txt"
    lib.write_text("1 1:0.5 3:2.0\n0 2:1.0\n")
    sv = IO.read_libsvm(spark, str(lib), num_features=3).collect()
    assert [r.label for r in sv] == [1.0, 0.0] and sv[0].features.size == 3
    delim = tmp_path / "d.tsv"
    delim.write_text("1\tx\textra\n2\ty\n")
    d = IO.read_delimited(spark, str(delim), "a int, b string")
    assert rows(d) == [(1, "x"), (2, "y")]
    assert IO.from_rows(spark, [(1,)], "a int").count() == 1


@pytest.mark.parametrize("n", [1, 5])
def test_histograms(spark, n):
    df = spark.createDataFrame([(x,) for x in [0, 4, 5, 84, 85, None, -1] * n], "a int")
    h = A.histogram_fixed(df, "a", 0, 85, 5, "users").orderBy("bin_start").collect()
    assert len(h) == 17 and h[0].users == 2 * n and h[1].users == n and h[-1].users == n
    rel = A.histogram_relative(df, "a", 4).orderBy("bin").collect()
    assert abs(sum(r.share for r in rel) - 1.0) < 1e-12 and len(rel) == 4


def test_time_helpers_ignore_session_zone(spark):
    df = spark.createDataFrame([("1011230", 1388579400), ("02291200", None), ("12312359", 0)],
                               "d string, e long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(F.unix_seconds(S.packed_timestamp("d")).alias("u"),
                         S.utc_hour(S.packed_timestamp("d")).alias("h"),
                         S.hour_of_epoch("e").alias("eh")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.u, r.h, r.eh) for r in rows] == [(1388579400, 12, 12), (None, None, 0),
                                                 (1420070340, 23, 0)]


def test_lookup_leaves_the_join_strategy_to_spark(spark):
    import contextlib
    import io
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(5).selectExpr("id AS k", "string(id) AS v")

    def plan(df):
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            df.explain()
        return buffer.getvalue()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = plan(R.lookup(big, small, "k", "v", "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in shuffled


def test_replicate_rows_spreads_a_hot_row(spark):
    df = spark.createDataFrame([("hot", 250_000), ("cold", 3), ("none", 0)], "w string, n long")
    out = R.replicate_rows(df, "n", chunk=100_000)
    counts = {r.w: r["count"] for r in out.groupBy("w").count().collect()}
    assert counts == {"hot": 250_000, "cold": 3}
    tasks = out.where("w = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1
