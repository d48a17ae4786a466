"""Film recommendations from past ratings, checked on ratings that the model has not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.recommender import hit_share, recommend
from quarry.operators.ordered import holdout_per_user
from quarry.plans.movies import USER_ORDER
from quarry.session import scratch_path, stored
from quarry.sources.tables import read_table

#: Ratings per user that are kept for the check, and films recommended to each.
HELD_OUT, FILMS = 10, 10


def movie_recommendations(spark: SparkSession, root: str, k: int = FILMS, output: str | None = None) -> DataFrame:
    """Whole job: learn from all but each user's first ten ratings and list the ``k`` best new films per user.

    The recommendations are written below ``output``, and beside them, in ``hits``, the share of
    them that is found among the held-out ratings.
    """
    output = output or scratch_path(spark, "recommendations")
    ratings = read_table(spark, root, "movie_ratings")
    split = stored(holdout_per_user(ratings, "user_id", USER_ORDER, 1, HELD_OUT).select("user_id", "movie_id", "split"), "split-ratings")
    found = recommend(split.where("split = 'base'"), "user_id", "movie_id", read_table(spark, root, "movie_titles"), k)
    found.select(F.col("user").alias("user_id"), "rank", F.col("item").alias("movie_id"), "score").write.parquet(f"{output}/films")
    films = spark.read.parquet(f"{output}/films")
    share = hit_share(films, split.where("split = 'test'"), ["user_id", "movie_id"])
    spark.createDataFrame([(share,)], "hit_share double").write.json(f"{output}/hits")
    return films
