"""Recommends items from who chose what, by factors of users and items.

Implicit-feedback least squares gives every user and item a short vector; their product says how
likely the user is to choose the item.  Items are scored in blocks of bounded size, those with the
longest factors first, so most users have their best items after the first block and leave the
rest out without a loss; neither all products nor all items are ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.features import index_values
from quarry.operators.ordered import with_index
from quarry.session import checkpoint_dir, stored

#: Items sent to the tasks at once, items scored at once, and users of one piece of a batch.
ITEM_BLOCK, ITEM_STEP, USER_PIECE = 20_000, 1000, 1000


def fit_factors(choices: DataFrame, user: str, item: str, rank: int = 12, rounds: int = 8, regularisation: float = 0.1,
                weight: float = 10.0, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Factors (id, features) of all users and items in ``choices``, one row per choice."""
    checkpoint_dir(choices.sparkSession)
    choices = choices.select(user, item).distinct()
    numbers = {}
    for column in (user, item):
        # the fit takes 32-bit ids; longer ones are numbered for it
        if choices.where(~F.col(column).between(-(1 << 31), (1 << 31) - 1)).take(1):
            numbers[column] = stored(index_values(choices, column, "number"), "numbers")
            choices = choices.join(numbers[column], column).drop(column).withColumnRenamed("number", column)
    model = ALS(userCol=user, itemCol=item, ratingCol="chosen", implicitPrefs=True, rank=rank, maxIter=rounds,
                regParam=regularisation, alpha=weight, seed=seed).fit(choices.select(user, item).withColumn("chosen", F.lit(1.0)))

    def named(factors: DataFrame, column: str) -> DataFrame:
        if column in numbers:
            factors = factors.join(numbers[column], F.col("id") == F.col("number")).select(F.col(column).alias("id"), "features")
        return factors.select(F.col("id").cast("long"), "features")

    return named(model.userFactors, user), named(model.itemFactors, item)


def _highest(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest finite scores of each row, equal scores by smaller id."""
    least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else -np.inf
    row, column = np.nonzero((scores >= least) & np.isfinite(scores))
    order = np.lexsort((ids[row, column], -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def _best_of_piece(features: np.ndarray, seen_row: np.ndarray, seen_at: np.ndarray, least: np.ndarray, ids: np.ndarray,
                   items: np.ndarray, lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(users, k) ids and scores of the best items, -inf where there are fewer.

    Items come by falling length of their factors.  A score is at most the product of both lengths,
    so a user whose ``k``-th best score is above that product for the next items needs none of them.
    """
    users = len(features)
    best_ids, best = np.full((users, k), -1, np.int64), np.full((users, k), -np.inf, np.float32)
    reach = np.linalg.norm(features.astype(float), axis=1) * (1 + 1e-5) + 1e-30
    order = np.argsort(seen_at, kind="stable")
    seen_row, seen_at = seen_row[order], seen_at[order]
    place = np.empty(users, np.int64)
    for start in range(0, len(ids), ITEM_STEP):
        stop = min(start + ITEM_STEP, len(ids))
        open_rows = np.flatnonzero(np.maximum(best[:, -1], least) <= reach * lengths[start])
        if not len(open_rows):
            break
        scores = features[open_rows] @ items[start:stop].T
        place[:] = -1
        place[open_rows] = np.arange(len(open_rows))
        first, last = np.searchsorted(seen_at, (start, stop))
        row, column = place[seen_row[first:last]], seen_at[first:last] - start
        scores[row[row >= 0], column[row >= 0]] = -np.inf
        scores = np.hstack([best[open_rows], scores])
        names = np.hstack([best_ids[open_rows], np.broadcast_to(ids[start:stop], (len(open_rows), stop - start))])
        row, column = _highest(scores, names, k)
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best_ids[open_rows[row], rank], best[open_rows[row], rank] = names[row, column], scores[row, column]
    return best_ids, best


def _best_of_block(users: DataFrame, ids: np.ndarray, items: np.ndarray, k: int) -> DataFrame:
    """(user, item, score) of the ``k`` best items of a block per user, without those in the user's array ``seen``.

    The items come by falling length of their factors.  ``users`` has in ``least`` the score that a user's items must reach.
    """
    lengths = np.linalg.norm(items.astype(float), axis=1)
    by_id = np.argsort(ids)
    sorted_ids = ids[by_id]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), USER_PIECE):
                part = batch.slice(at, USER_PIECE)
                features = np.stack(part["features"].to_numpy(zero_copy_only=False)).astype(np.float32)
                seen = part["seen"].flatten().to_numpy()
                row = np.repeat(np.arange(len(part)), part["seen"].value_lengths().to_numpy())
                found = np.minimum(np.searchsorted(sorted_ids, seen), len(ids) - 1)
                here = sorted_ids[found] == seen
                best_ids, best = _best_of_piece(features, row[here], by_id[found[here]], part["least"].to_numpy(), ids, items, lengths, k)
                row, column = np.nonzero(np.isfinite(best))
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(row)), pa.array(best_ids[row, column]), pa.array(best[row, column].astype(float))],
                    names=["user", "item", "score"])

    return users.mapInArrow(run, "user bigint, item bigint, score double")


def recommend(choices: DataFrame, user: str, item: str, offered: DataFrame, k: int = 10, **settings) -> DataFrame:
    """(user, rank, item, score): the ``k`` items each user is most likely to choose next.

    Only items that are ``offered`` (a table with the column ``item``) and that somebody chose
    are recommended, and none that the user chose already.
    """
    choices = stored(choices.select(F.col(user).cast("long").alias("user"), F.col(item).cast("long").alias("item")).distinct(), "choices")
    user_factors, item_factors = fit_factors(choices, "user", "item", **settings)
    seen = choices.groupBy("user").agg(F.collect_list("item").alias("seen"))
    users = stored(user_factors.join(seen.withColumnRenamed("user", "id"), "id").repartition("id"), "user-factors")
    square = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    eligible = item_factors.withColumnRenamed("id", "item").join(offered.select(F.col(item).cast("long").alias("item")).distinct(), "item")
    eligible = stored(with_index(eligible.withColumn("square", square), [F.desc("square"), F.col("item")], "place"), "item-factors")

    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    best = None
    for start in range(0, eligible.count(), ITEM_BLOCK):
        block = eligible.where(F.col("place").between(start, start + ITEM_BLOCK - 1)).select("place", "item", "features", "square").toArrow().sort_by("place")
        ids, features = block["item"].to_numpy(), np.stack(block["features"].to_numpy()).astype(np.float32)
        if best is None:
            waiting = users.withColumn("least", F.lit(float("-inf")))
        else:
            # a user whose k-th best score is out of reach for all items that are left is done
            full = best.where(F.col("rank") == k).select(F.col("user").alias("id"), F.col("score").alias("least"))
            waiting = users.join(full, "id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf")))).where(
                F.col("least") <= F.sqrt(square * block["square"][0].as_py()) * (1 + 1e-5) + 1e-30)
        found = _best_of_block(waiting, ids, features, k)
        if best is not None:
            found = found.union(best.select("user", "item", "score"))
        best = stored(found.withColumn("rank", place).where(F.col("rank") <= k), "best-so-far")
    if best is None:
        return choices.sparkSession.createDataFrame([], "user bigint, rank int, item bigint, score double")
    return best.select("user", "rank", "item", "score")


def hit_share(recommended: DataFrame, later: DataFrame, on: list[str]) -> float:
    """The share of recommendations that are among later choices (0 without any)."""
    return recommended.join(later.select(*on).distinct().withColumn("hit", F.lit(1.0)), on, "left").agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(0.0))).first()[0]
