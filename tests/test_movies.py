"""Movie rating queries against their reference SQL, plus sampling and split properties."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import ordered as O
from quarry.plans import movies as M
from tests.compare import assert_same

CASES = [
    (M.rating_value_counts, M.RATING_VALUE_COUNTS_SQL),
    (M.rating_extent, M.RATING_EXTENT_SQL),
    (M.ratings_per_user, M.RATINGS_PER_USER_SQL),
    (M.ratings_per_user_histogram, M.RATINGS_PER_USER_HISTOGRAM_SQL),
    (M.user_age_histogram, M.USER_AGE_HISTOGRAM_SQL),
    (M.user_age_share_histogram, M.USER_AGE_SHARE_HISTOGRAM_SQL),
    (M.user_occupation_counts, M.USER_OCCUPATION_COUNTS_SQL),
    (M.user_distinct_counts, M.USER_DISTINCT_COUNTS_SQL),
    (M.release_year_counts, M.RELEASE_YEAR_COUNTS_SQL),
    (M.movie_age_counts, M.MOVIE_AGE_COUNTS_SQL),
    (M.release_year_median_fill, M.RELEASE_YEAR_MEDIAN_FILL_SQL),
    (M.release_year_mean_median, M.RELEASE_YEAR_MEAN_MEDIAN_SQL),
    (M.movie_title_parts, M.MOVIE_TITLE_PARTS_SQL),
    (M.title_term_index, M.TITLE_TERM_INDEX_SQL),
    (M.title_term_vectors, M.TITLE_TERM_VECTORS_SQL),
    (M.rating_time_of_day, M.RATING_TIME_OF_DAY_SQL),
    (M.rating_hours, M.RATING_HOURS_SQL),
    (M.ratings_kfold, M.RATINGS_KFOLD_SQL),
    (M.ratings_holdout_per_user, M.RATINGS_HOLDOUT_PER_USER_SQL),
    (M.ratings_row_index, M.RATINGS_ROW_INDEX_SQL),
    (M.occupation_one_hot, M.OCCUPATION_ONE_HOT_SQL),
    (M.user_rating_lists, M.USER_RATING_LISTS_SQL),
    (M.ratings_per_genre, M.RATINGS_PER_GENRE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, root, query, sql):
    assert_same(query(spark, root), duck, sql)


def test_bernoulli_sample_is_reproducible_sub_bag(spark, root):
    full = M._ratings(spark, root)
    n = full.count()
    a = M.ratings_bernoulli_sample(spark, root)
    b = M.ratings_bernoulli_sample(spark, root)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    f = M.SAMPLE_FRACTION
    assert abs(len(rows_a) - f * n) <= 5 * math.sqrt(n * f * (1 - f)) + 1
    assert a.exceptAll(full).count() == 0


def test_bernoulli_sample_numbers_repeats_without_gathering_them(spark, root, tmp_path):
    from pyspark.sql import Window
    from quarry.operators.relational import sample_rows
    ratings = M._ratings(spark, root)
    hot = ratings.limit(1).crossJoin(spark.range(5000)).drop("id")
    ratings.limit(3000).union(hot).write.parquet(f"{tmp_path}/movie_ratings.parquet")
    got = M.ratings_bernoulli_sample(spark, str(tmp_path))
    columns = M.RATING_COLUMNS
    repeat = F.row_number().over(Window.partitionBy(*columns).orderBy(*columns))
    rows = M._ratings(spark, str(tmp_path)).select(*columns, repeat.alias("repeat"))
    expected = sample_rows(rows, M.SAMPLE_FRACTION, M.SAMPLE_SEED, key=[*columns, "repeat"]).select(*columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_copies_are_numbered_over_all_chunks(spark):
    from quarry.operators.relational import replicate_rows
    counts = spark.createDataFrame([("a", 8), ("b", 1)], "v string, n bigint")
    got = sorted((r.v, r.i) for r in replicate_rows(counts, "n", chunk=3, number="i").collect())
    assert got == [*[("a", i) for i in range(1, 9)], ("b", 1)]


def test_bernoulli_sample_ignores_partitioning(spark, root):
    from quarry.operators.relational import sample_rows
    df = spark.range(5000).withColumn("v", F.col("id") % 7)
    one = sorted(r.id for r in sample_rows(df.repartition(1), 0.2, 5, key=["id"]).collect())
    many = sorted(r.id for r in sample_rows(df.repartition(13), 0.2, 5, key=["id"]).collect())
    assert one == many


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_with_index_is_dense_under_any_bucketing(spark, buckets):
    # repeated and NULL keys are deliberate odd rows
    rows = [(None, 1), (None, 1), (5, 2), (3, 3), (3, 3), (9, 0), (1, 7)] * 11
    df = spark.createDataFrame(rows, "a int, b int")
    got = O.with_index(df, ["a", "b"], "idx", buckets=buckets).orderBy("idx").collect()
    assert [r.idx for r in got] == list(range(len(rows)))
    keys = [(r.a if r.a is not None else -10**9, r.b) for r in got]
    assert keys == sorted(keys)


def test_holdout_caps_and_hot_user(spark):
    rows = [(1, m, 3, 100 + m) for m in range(200)] + [(2, m, 4, None) for m in range(5)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, epoch_s bigint")
    out = O.holdout_per_user(df, "user_id", ["epoch_s", "movie_id", "rating"], 1, 10, salts=8)
    test = {(r.user_id, r.movie_id) for r in out.where("split = 'test'").collect()}
    assert test == {(1, m) for m in range(10)} | {(2, m) for m in range(5)}
    capped = O.holdout_per_user(df, "user_id", ["epoch_s", "movie_id", "rating"], 1, 10, max_test=12)
    assert capped.where("split = 'test'").count() == 12
    assert out.count() == len(rows)
