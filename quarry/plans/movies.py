"""Movie rating jobs: rating profiles, user demographics, release years, title terms,
time-of-day buckets, cross-validation splits and per-user lists.

Ratings are heavy-tailed per user and skewed per movie.  Counts use partial
aggregation; per-user rankings use the salted top-n; global positions use
range buckets with broadcast offsets, so no step sorts a large share of the
table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import (hour_of_epoch, release_year, split_spaces,
                                     strip_title_suffix, time_of_day, years_since)
from quarry.functions.udfs import register_functions
from quarry.operators import aggregates as A
from quarry.operators import cleaning as C
from quarry.operators import features as E
from quarry.operators import ordered as O
from quarry.operators import relational as R
from quarry.sources.tables import read_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "epoch_s"]
# Global order of rating events: time, then the remaining columns.  Spark's
# ascending order puts unknown (NULL) times first.
EVENT_ORDER = ["epoch_s", "user_id", "movie_id", "rating"]
# Order of one user's events.
USER_ORDER = ["epoch_s", "movie_id", "rating"]
SENTINEL_YEAR = 1900
AS_OF_YEAR = 1998
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 123


def _ratings(spark, root):
    return read_table(spark, root, "movie_ratings")


def _users(spark, root):
    return read_table(spark, root, "movie_users")


def _titles(spark, root):
    return read_table(spark, root, "movie_titles")


def rating_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rating events per rating value."""
    return A.value_counts(_ratings(spark, root), "rating", "ratings")


def rating_extent(spark: SparkSession, root: str) -> DataFrame:
    """Events, distinct users and movies, and the extent, mean and median rating.

    The two distinct counts are separate partial aggregates over one column
    each, which avoids expanding every row once per distinct aggregate.
    """
    r = _ratings(spark, root)
    base = r.agg(F.count(F.lit(1)).alias("ratings"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
                 F.avg("rating").alias("mean_rating"),
                 F.median("rating").cast("double").alias("median_rating"))
    users = r.where(F.col("user_id").isNotNull()).select("user_id").distinct().agg(
        F.count(F.lit(1)).alias("users"))
    movies = r.where(F.col("movie_id").isNotNull()).select("movie_id").distinct().agg(
        F.count(F.lit(1)).alias("movies"))
    return base.crossJoin(users).crossJoin(movies).select(
        "ratings", "users", "movies", "min_rating", "max_rating", "mean_rating", "median_rating")


def ratings_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Rating events per user."""
    return A.value_counts(_ratings(spark, root), "user_id", "ratings")


def ratings_per_user_histogram(spark: SparkSession, root: str, width: int = 10) -> DataFrame:
    """Users per bin of their rating count, empty bins up to the last occupied one kept."""
    per_user = A.value_counts(_ratings(spark, root), "user_id", "ratings")
    return A.count_histogram(per_user, "ratings", width, "users")


def user_age_histogram(spark: SparkSession, root: str, lo: int = 0, hi: int = 85,
                       width: int = 5) -> DataFrame:
    """Users per five-year age bin from 0 to 85, empty bins kept."""
    return A.histogram_fixed(_users(spark, root), "age", lo, hi, width, "users")


def user_age_share_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Share of users in equal-width age bins between the youngest and oldest age."""
    return A.histogram_relative(_users(spark, root), "age", bins)


def user_occupation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users per occupation."""
    return A.value_counts(_users(spark, root), "occupation", "users")


def user_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values of each user attribute, NULL counted as a value."""
    return A.distinct_counts(_users(spark, root), ["age", "gender", "occupation", "zip_code"])


def _with_year(spark, root) -> DataFrame:
    return _titles(spark, root).withColumn("release_year", release_year("release_date"))


def release_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Films per release year, unreadable dates under the 1900 sentinel."""
    return A.value_counts(_with_year(spark, root), "release_year", "movies")


def movie_age_counts(spark: SparkSession, root: str, as_of: int = AS_OF_YEAR) -> DataFrame:
    """Films per age as of ``as_of``, unreadable dates excluded."""
    known = _with_year(spark, root).where(F.col("release_year") != SENTINEL_YEAR)
    return A.value_counts(known.withColumn("age", years_since("release_year", as_of)), "age", "movies")


def release_year_median_fill(spark: SparkSession, root: str) -> DataFrame:
    """Release years with the 1900 sentinel replaced by the median of the known years."""
    years = _with_year(spark, root).select("movie_id", "release_year")
    return C.replace_with_median(years, "release_year", SENTINEL_YEAR, flag_col="filled").select(
        "movie_id", F.col("release_year").cast("int"), "filled")


def release_year_mean_median(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and exact median of the known release years."""
    stats = A.mean_median(_with_year(spark, root), "release_year", ignore=SENTINEL_YEAR)
    return stats.select(F.col("count").alias("films"), F.col("mean").alias("mean_year"),
                        F.col("median").alias("median_year"))


def movie_title_parts(spark: SparkSession, root: str) -> DataFrame:
    """Title without its year suffix and release year, through the registered SQL helpers."""
    register_functions(spark)
    titles = _titles(spark, root)
    return titles.select("movie_id", F.expr("title_name(title)").alias("name"),
                         F.expr("release_year_of(release_date)").alias("release_year"))


def _title_terms(spark, root) -> DataFrame:
    titles = _titles(spark, root)
    tokens = F.filter(split_spaces(strip_title_suffix("title")), lambda t: t != F.lit(""))
    return titles.select("movie_id", F.explode(tokens).alias("term"))


def title_term_index(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary of title words to 0-based indices in code-point order."""
    return E.index_values(_title_terms(spark, root), "term", "term_index")


def title_term_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Binary bag of title words per film, in long form (film, term index, 1.0)."""
    terms = _title_terms(spark, root)
    index = E.index_values(terms, "term", "term_index")
    return E.term_vectors(terms, "movie_id", "term", index, "term_index")


def _with_hour(spark, root) -> DataFrame:
    hour = hour_of_epoch("epoch_s")
    return _ratings(spark, root).withColumn("hour", hour).withColumn("time_of_day", time_of_day("hour"))


def rating_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Rating events per time of day of their UTC hour."""
    return A.value_counts(_with_hour(spark, root), "time_of_day", "ratings")


def rating_hours(spark: SparkSession, root: str) -> DataFrame:
    """Every rating event with its UTC hour and time-of-day label."""
    return _with_hour(spark, root)


def ratings_kfold(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Every rating event with one of ``k`` contiguous folds of the event order."""
    return O.kfold_split(_ratings(spark, root), EVENT_ORDER, k)


def ratings_holdout_per_user(spark: SparkSession, root: str, start: int = 1, stop: int = 10,
                             max_test: int = 0) -> DataFrame:
    """Every rating event marked test (the user's events ``start``..``stop``) or base."""
    return O.holdout_per_user(_ratings(spark, root), "user_id", USER_ORDER, start, stop, max_test)


def ratings_row_index(spark: SparkSession, root: str) -> DataFrame:
    """Every rating event with its 0-based position in the event order."""
    indexed = O.with_index(_ratings(spark, root), EVENT_ORDER, "idx")
    return indexed.select("idx", *RATING_COLUMNS)


def occupation_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Each user's occupation as a 0/1 vector over all occupations, none dropped."""
    users = _users(spark, root)
    return E.one_hot(users, "occupation", "occupation_index", "one_hot").select(
        "user_id", "occupation", "occupation_index", "one_hot")


def user_rating_lists(spark: SparkSession, root: str) -> DataFrame:
    """All movies of each user, ordered by time (unknown first), movie and rating.

    The output holds one list per user, so a user's list is built in one task;
    collect_list combines partial lists on the map side first.
    """
    ratings = _ratings(spark, root)
    entry = F.struct(F.col("epoch_s"), F.col("movie_id"), F.col("rating"))
    lists = ratings.groupBy("user_id").agg(F.array_sort(F.collect_list(entry)).alias("_q_l"))
    return lists.select("user_id", F.transform("_q_l", lambda e: e["movie_id"]).alias("movie_ids"))


def ratings_bernoulli_sample(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                             seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each rating event with probability ``fraction``, reproducibly.

    A row is identified by its values and its number among exact repeats, so
    repeats draw independently and the sample does not depend on how the
    table is stored.  Equal rows are counted first and numbered in chunks, so
    that a row repeated very often does not pass through one task.
    """
    counts = _ratings(spark, root).groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_q_n"))
    rows = R.replicate_rows(counts, "_q_n", number="_q_repeat")
    return R.sample_rows(rows, fraction, seed, key=[*RATING_COLUMNS, "_q_repeat"]).select(*RATING_COLUMNS)


def ratings_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Rating events and mean rating per genre flag (0-based position in the flag list).

    Ratings are first counted per movie (a partial aggregate, so popular films
    cost one row per task); only those per-movie totals meet the catalogue's
    exploded genre flags.  Ratings of films missing from the catalogue drop out.
    """
    per_movie = _ratings(spark, root).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_q_n"), F.sum("rating").alias("_q_sum"))
    genres = _titles(spark, root).select(
        "movie_id", F.posexplode("genre_flags").alias("genre", "flag")).where(F.col("flag") == 1)
    joined = per_movie.join(genres, "movie_id")
    return joined.groupBy(F.col("genre").cast("int").alias("genre")).agg(
        F.sum("_q_n").cast("long").alias("ratings"),
        (F.sum("_q_sum") / F.sum("_q_n")).alias("mean_rating"))


# ------------------------------------------------------------ reference SQL

_YEAR_SQL = ("coalesce(CASE WHEN length(release_date) >= 4 AND regexp_full_match(right(release_date, 4), "
             "'[0-9]{4}') THEN CAST(right(release_date, 4) AS INTEGER) END, 1900)")

RATING_VALUE_COUNTS_SQL = """
    SELECT rating, CAST(count(*) AS BIGINT) AS ratings FROM movie_ratings GROUP BY rating
"""

RATING_EXTENT_SQL = """
    SELECT CAST(count(*) AS BIGINT) AS ratings, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
           CAST(count(DISTINCT movie_id) AS BIGINT) AS movies, min(rating) AS min_rating,
           max(rating) AS max_rating, avg(rating) AS mean_rating,
           CAST(quantile_cont(rating, 0.5) AS DOUBLE) AS median_rating
    FROM movie_ratings
"""

RATINGS_PER_USER_SQL = """
    SELECT user_id, CAST(count(*) AS BIGINT) AS ratings FROM movie_ratings GROUP BY user_id
"""

RATINGS_PER_USER_HISTOGRAM_SQL = """
    WITH c AS (SELECT user_id, count(*) AS n FROM movie_ratings GROUP BY user_id),
    b AS (SELECT CAST(floor(n / 10) AS BIGINT) AS b, count(*) AS users FROM c GROUP BY 1),
    g AS (SELECT unnest(range(0, (SELECT max(b) FROM b) + 1)) AS b)
    SELECT CAST(g.b * 10 AS BIGINT) AS bin_start, CAST(g.b * 10 + 10 AS BIGINT) AS bin_end,
           CAST(coalesce(b.users, 0) AS BIGINT) AS users
    FROM g LEFT JOIN b ON b.b = g.b
"""

USER_AGE_HISTOGRAM_SQL = """
    WITH g AS (SELECT CAST(unnest(range(0, 85, 5)) AS INTEGER) AS bin_start),
    c AS (SELECT CAST(floor(age / 5) * 5 AS INTEGER) AS bin_start, count(*) AS users FROM movie_users
          WHERE age >= 0 AND age < 85 GROUP BY 1)
    SELECT g.bin_start, CAST(g.bin_start + 5 AS INTEGER) AS bin_end, CAST(coalesce(c.users, 0) AS BIGINT) AS users
    FROM g LEFT JOIN c USING (bin_start)
"""

USER_AGE_SHARE_HISTOGRAM_SQL = """
    WITH e AS (SELECT min(age) AS lo, max(age) AS hi, count(age) AS n FROM movie_users),
    v AS (SELECT CAST(CASE WHEN e.hi = e.lo THEN 1
                      ELSE least(floor((u.age - e.lo) / ((e.hi - e.lo) / 20.0)) + 1, 20) END AS INTEGER) AS bin
          FROM movie_users u, e WHERE u.age IS NOT NULL),
    c AS (SELECT bin, count(*) AS k FROM v GROUP BY bin),
    g AS (SELECT CAST(unnest(range(1, 21)) AS INTEGER) AS bin)
    SELECT g.bin, e.lo + (g.bin - 1) * ((e.hi - e.lo) / 20.0) AS bin_start,
           coalesce(c.k, 0) / e.n AS share
    FROM g CROSS JOIN e LEFT JOIN c ON c.bin = g.bin
"""

USER_OCCUPATION_COUNTS_SQL = """
    SELECT occupation, CAST(count(*) AS BIGINT) AS users FROM movie_users GROUP BY occupation
"""

USER_DISTINCT_COUNTS_SQL = """
    SELECT 'age' AS column_name, CAST(count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS distinct_values FROM movie_users
    UNION ALL SELECT 'gender', CAST(count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           FROM movie_users
    UNION ALL SELECT 'occupation', CAST(count(DISTINCT occupation)
           + max(CASE WHEN occupation IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM movie_users
    UNION ALL SELECT 'zip_code', CAST(count(DISTINCT zip_code)
           + max(CASE WHEN zip_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM movie_users
"""

RELEASE_YEAR_COUNTS_SQL = f"""
    SELECT CAST({_YEAR_SQL} AS INTEGER) AS release_year, CAST(count(*) AS BIGINT) AS movies
    FROM movie_titles GROUP BY 1
"""

MOVIE_AGE_COUNTS_SQL = f"""
    SELECT CAST(1998 - y AS INTEGER) AS age, CAST(count(*) AS BIGINT) AS movies
    FROM (SELECT {_YEAR_SQL} AS y FROM movie_titles) WHERE y <> 1900 GROUP BY 1
"""

RELEASE_YEAR_MEDIAN_FILL_SQL = f"""
    WITH y AS (SELECT movie_id, {_YEAR_SQL} AS y FROM movie_titles),
    m AS (SELECT CAST(trunc(quantile_cont(y, 0.5)) AS INTEGER) AS med FROM y WHERE y <> 1900)
    SELECT movie_id, CAST(CASE WHEN y = 1900 THEN m.med ELSE y END AS INTEGER) AS release_year,
           y = 1900 AS filled
    FROM y, m
"""

RELEASE_YEAR_MEAN_MEDIAN_SQL = f"""
    SELECT CAST(count(*) AS BIGINT) AS films, avg(y) AS mean_year,
           CAST(quantile_cont(y, 0.5) AS DOUBLE) AS median_year
    FROM (SELECT {_YEAR_SQL} AS y FROM movie_titles) WHERE y <> 1900
"""

MOVIE_TITLE_PARTS_SQL = f"""
    SELECT movie_id, regexp_extract(title, '^[^(]*') AS name, CAST({_YEAR_SQL} AS INTEGER) AS release_year
    FROM movie_titles
"""

_TERMS_SQL = """
    SELECT movie_id, term FROM (
        SELECT movie_id, unnest(string_split(regexp_extract(title, '^[^(]*'), ' ')) AS term FROM movie_titles)
    WHERE term <> ''
"""

TITLE_TERM_INDEX_SQL = f"""
    SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS term_index
    FROM (SELECT DISTINCT term FROM ({_TERMS_SQL}))
"""

TITLE_TERM_VECTORS_SQL = f"""
    SELECT DISTINCT t.movie_id, i.term_index, 1.0::DOUBLE AS value
    FROM ({_TERMS_SQL}) t JOIN ({TITLE_TERM_INDEX_SQL}) i ON i.term = t.term
"""

_HOURS_SQL = """
    SELECT *, CAST(coalesce(hour(to_timestamp(epoch_s)), 0) AS INTEGER) AS hour FROM movie_ratings
"""

_TOD_SQL = """CASE WHEN hour BETWEEN 7 AND 11 THEN 'morning' WHEN hour BETWEEN 12 AND 13 THEN 'lunch'
    WHEN hour BETWEEN 14 AND 17 THEN 'afternoon' WHEN hour BETWEEN 18 AND 22 THEN 'evening'
    WHEN hour BETWEEN 23 AND 24 OR hour < 7 THEN 'night' ELSE 'error' END"""

RATING_TIME_OF_DAY_SQL = f"""
    SELECT {_TOD_SQL} AS time_of_day, CAST(count(*) AS BIGINT) AS ratings FROM ({_HOURS_SQL}) GROUP BY 1
"""

RATING_HOURS_SQL = f"""
    SELECT user_id, movie_id, rating, epoch_s, hour, {_TOD_SQL} AS time_of_day FROM ({_HOURS_SQL})
"""

RATINGS_KFOLD_SQL = """
    SELECT user_id, movie_id, rating, epoch_s,
           CAST(floor((row_number() OVER (ORDER BY epoch_s NULLS FIRST, user_id, movie_id, rating) - 1) * 5
                      / count(*) OVER ()) + 1 AS INTEGER) AS fold
    FROM movie_ratings
"""

RATINGS_HOLDOUT_PER_USER_SQL = """
    SELECT user_id, movie_id, rating, epoch_s,
           CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY epoch_s NULLS FIRST, movie_id, rating)
                BETWEEN 1 AND 10 THEN 'test' ELSE 'base' END AS split
    FROM movie_ratings
"""

RATINGS_ROW_INDEX_SQL = """
    SELECT CAST(row_number() OVER (ORDER BY epoch_s NULLS FIRST, user_id, movie_id, rating) - 1 AS BIGINT) AS idx,
           user_id, movie_id, rating, epoch_s
    FROM movie_ratings
"""

OCCUPATION_ONE_HOT_SQL = """
    WITH o AS (SELECT occupation, CAST(row_number() OVER (ORDER BY occupation) - 1 AS INTEGER) AS idx
               FROM (SELECT DISTINCT occupation FROM movie_users WHERE occupation IS NOT NULL)),
    n AS (SELECT count(*) AS n FROM o)
    SELECT u.user_id, u.occupation, o.idx AS occupation_index,
           list_transform(range(n.n), lambda i: CASE WHEN i = o.idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS one_hot
    FROM movie_users u CROSS JOIN n LEFT JOIN o ON o.occupation = u.occupation
"""

USER_RATING_LISTS_SQL = """
    SELECT user_id, list(movie_id ORDER BY epoch_s NULLS FIRST, movie_id, rating) AS movie_ids
    FROM movie_ratings GROUP BY user_id
"""

RATINGS_PER_GENRE_SQL = """
    WITH g AS (SELECT movie_id, CAST(generate_subscripts(genre_flags, 1) - 1 AS INTEGER) AS genre,
                      unnest(genre_flags) AS flag FROM movie_titles)
    SELECT g.genre, CAST(count(*) AS BIGINT) AS ratings, avg(r.rating) AS mean_rating
    FROM movie_ratings r JOIN g ON g.movie_id = r.movie_id AND g.flag = 1 GROUP BY g.genre
"""
