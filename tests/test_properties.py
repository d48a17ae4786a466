"""Property tests of the distributed helpers on small generated tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import aggregates as A
from quarry.operators import ordered as O

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.integers(0, 3)),
                min_size=0, max_size=60)


@SETTINGS
@given(rows=keys, buckets=st.integers(1, 6), parts=st.integers(1, 5))
def test_index_is_dense_and_ordered(spark, rows, buckets, parts):
    df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
    got = O.with_index(df, ["a", "b"], "idx", buckets=buckets).collect()
    assert sorted(r.idx for r in got) == list(range(len(rows)))
    ordered = [(r.a is not None, r.a or 0, r.b) for r in sorted(got, key=lambda r: r.idx)]
    assert ordered == sorted(ordered)


@SETTINGS
@given(rows=keys, n=st.integers(1, 4), salts=st.integers(1, 5))
def test_top_n_per_group_matches_sorting(spark, rows, n, salts):
    data = [(g if g is not None else 0, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, v int, id long")
    got = {(r.g, r.id, r._rank) for r in O.top_n_per_group(df, ["g"], ["v"], n, salts=salts,
                                                          tie_breaker="id").collect()}
    want = set()
    for g in {d[0] for d in data}:
        members = sorted((d for d in data if d[0] == g), key=lambda d: (d[1], d[2]))[:n]
        want |= {(g, d[2], rank + 1) for rank, d in enumerate(members)}
    assert got == want


@SETTINGS
@given(ids=st.lists(st.integers(0, 10_000), unique=True, max_size=80), parts=st.integers(1, 6),
       seed=st.integers(0, 99))
def test_hash_split_is_disjoint_complete_and_stable(spark, ids, parts, seed):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    a = {(r.id, r.split) for r in O.hash_split(df.repartition(parts), ["id"], [0.6, 0.4], seed,
                                               ["train", "test"]).collect()}
    b = {(r.id, r.split) for r in O.hash_split(df.coalesce(1), ["id"], [0.6, 0.4], seed,
                                               ["train", "test"]).collect()}
    assert a == b
    assert sorted(i for i, _ in a) == sorted(ids)


@SETTINGS
@given(ages=st.lists(st.one_of(st.none(), st.integers(-10, 100)), max_size=60))
def test_histogram_counts_add_up(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = A.histogram_fixed(df, "age", 0, 85, 5, "users").collect()
    assert len(got) == 17
    assert sum(r.users for r in got) == sum(1 for a in ages if a is not None and 0 <= a < 85)
    assert df.where(F.col("age").isNotNull()).count() == sum(1 for a in ages if a is not None)
