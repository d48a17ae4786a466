"""Order-dependent operators that stay distributed.

DataFrames carry no row order, and a window without ``partitionBy`` runs in a
single task.  The helpers here give global positions and running sums without
that bottleneck:

* rows are range-partitioned on the ordering (Spark samples the bounds, so the
  buckets are balanced), numbered inside each bucket and stored once, so that
  every later step sees the same buckets;
* the per-bucket row counts or sums (one row per bucket, a proven bound) are
  turned into offsets and broadcast back.

Per-group rankings use a two-phase, salted top-n so that one group holding a
large share of all rows never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import uniform_hash
from quarry.session import stored

_BUCKET = "_q_bucket"


def _cols(order_by: Sequence[str | Column] | str | Column) -> list[Column]:
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _ranged(df: DataFrame, buckets: int | None, *order: Column) -> DataFrame:
    """Range-partition on ``order``.

    With ``buckets`` the count is fixed; otherwise Spark uses the session's
    shuffle partitions and adaptive execution merges adjacent small ranges
    up to the advisory partition size.  Merged partitions still hold
    contiguous key ranges, so partition ids stay in key order.
    """
    if buckets:
        return df.repartitionByRange(buckets, *order)
    return df.repartitionByRange(*order)


def with_index(df: DataFrame, order_by, index_col: str = "idx",
               total_col: str | None = None, buckets: int | None = None) -> DataFrame:
    """Add a consecutive 0-based position in the order ``order_by``.

    Rows that tie on every ordering column receive adjacent positions in an
    arbitrary order, so callers order by a unique key or by every column.
    One range shuffle writes the sorted rows to the shared scratch folder;
    positions are bucket offset + position inside the bucket, both read from
    that copy.  With ``total_col`` the overall row count is attached.
    """
    order = _cols(order_by)
    ranged = stored(_ranged(df, buckets, *order).sortWithinPartitions(*order)
                    .withColumn("_q_mid", F.monotonically_increasing_id())
                    .withColumn(_BUCKET, F.shiftright("_q_mid", 33).cast("int")), "index")
    counts = ranged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_q_cnt"))
    w = Window.orderBy(_BUCKET)
    offsets = counts.select(
        _BUCKET,
        (F.sum("_q_cnt").over(w) - F.col("_q_cnt")).alias("_q_off"),
        F.sum("_q_cnt").over(Window.partitionBy()).alias("_q_total"),
    )
    out = ranged.join(F.broadcast(offsets), _BUCKET)
    local_pos = F.col("_q_mid") - F.shiftleft(F.col(_BUCKET).cast("long"), 33)
    out = out.withColumn(index_col, (F.col("_q_off") + local_pos).cast("long"))
    if total_col:
        out = out.withColumn(total_col, F.col("_q_total").cast("long"))
    return out.drop(_BUCKET, "_q_mid", "_q_off", "_q_total", "_q_cnt")


def running_sums(df: DataFrame, order_by, sums: dict[str, Column],
                 inclusive: bool = True, buckets: int | None = None,
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Running totals of ``sums`` in the order ``order_by`` (restarting per ``partition_by`` group).

    Each output column named in ``sums`` holds the total of its expression over
    all earlier rows of the same group (and the row itself when
    ``inclusive``).  Rows are range bucketed on (group, order); inside a
    bucket a window sums, and per-(bucket, group) totals turn into offsets.
    Because buckets hold contiguous key ranges, the offset table has at most
    buckets + groups rows.  Group keys are compared NULL-safely.
    """
    order = _cols(order_by)
    part = [F.col(p) for p in partition_by]
    names = list(sums)
    ranged = _ranged(df, buckets, *part, *order).withColumn(_BUCKET, F.spark_partition_id())
    for name, expr in sums.items():
        ranged = ranged.withColumn(f"_q_v_{name}", expr)
    ranged = stored(ranged, "running-sums")
    frame = Window.partitionBy(_BUCKET, *part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = ranged
    for name in names:
        within = within.withColumn(f"_q_c_{name}", F.sum(f"_q_v_{name}").over(frame))
    totals = ranged.groupBy(_BUCKET, *part).agg(
        *[F.sum(f"_q_v_{n_}").alias(f"_q_t_{n_}") for n_ in names])
    w = Window.partitionBy(*part).orderBy(_BUCKET)
    offsets = totals.select(
        F.col(_BUCKET).alias("_q_ob"), *[F.col(p).alias(f"_q_og_{i}") for i, p in enumerate(partition_by)],
        *[F.coalesce(F.sum(f"_q_t_{n_}").over(w) - F.col(f"_q_t_{n_}"), F.lit(0)).alias(f"_q_o_{n_}")
          for n_ in names])
    cond = F.col(_BUCKET) == F.col("_q_ob")
    for i, p in enumerate(partition_by):
        cond = cond & F.col(p).eqNullSafe(F.col(f"_q_og_{i}"))
    # without groups the offset table has one row per bucket, a fixed bound
    out = within.join(F.broadcast(offsets) if not partition_by else offsets, cond)
    for name in names:
        value = F.col(f"_q_o_{name}") + F.col(f"_q_c_{name}")
        if not inclusive:
            value = value - F.coalesce(F.col(f"_q_v_{name}"), F.lit(0))
        out = out.withColumn(name, value)
    drop = [_BUCKET, "_q_ob"] + [f"_q_og_{i}" for i in range(len(partition_by))] + \
        [f"_q_{k}_{n_}" for n_ in names for k in ("v", "c", "o")]
    return out.drop(*drop)


def top_n_per_group(df: DataFrame, group: Sequence[str], order_by, n: int,
                    rank_col: str = "_rank", salts: int = 32,
                    tie_breaker: str | None = None) -> DataFrame:
    """The first ``n`` rows of every group in the order ``order_by``, ranked 1..n.

    Phase one ranks rows inside (group, salt) sub-groups, where the salt
    spreads one group over ``salts`` tasks, and keeps the first ``n`` of each;
    phase two ranks the at most ``n * salts`` survivors per group.  A group
    that holds a third of the table therefore never sorts in one task.
    ``tie_breaker`` names a unique column used to make ties deterministic.
    """
    order = _cols(order_by)
    if tie_breaker:
        order = order + [F.col(tie_breaker)]
    group_cols = [F.col(g) for g in group]
    salt_src = F.col(tie_breaker) if tie_breaker else F.monotonically_increasing_id()
    salted = df.withColumn("_q_salt", F.pmod(F.xxhash64(salt_src), F.lit(salts)))
    w1 = Window.partitionBy(*group_cols, F.col("_q_salt")).orderBy(*order)
    first = salted.withColumn("_q_r1", F.row_number().over(w1)).where(F.col("_q_r1") <= n)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return (first.withColumn(rank_col, F.row_number().over(w2))
            .where(F.col(rank_col) <= n)
            .drop("_q_salt", "_q_r1"))


def span(df: DataFrame, predicate: Column, order_by, flag_col: str = "in_prefix") -> DataFrame:
    """Flag rows that come before the first row failing ``predicate`` (takeWhile).

    The first failing position is one aggregate; comparing against it is a
    broadcast of a one-row table.  Unlike a filter, passing rows after the
    first failure are not in the prefix.
    """
    order = _cols(order_by)
    key = F.struct(*order)
    first_fail = df.where(~predicate | predicate.isNull()).agg(F.min(key).alias("_q_ff"))
    out = df.crossJoin(F.broadcast(first_fail))
    return out.withColumn(flag_col, F.col("_q_ff").isNull() | (key < F.col("_q_ff"))).drop("_q_ff")


def kfold_split(df: DataFrame, order_by, k: int = 5, fold_col: str = "fold",
                buckets: int | None = None) -> DataFrame:
    """Assign rows to ``k`` contiguous, disjoint folds of the ordering.

    fold = floor(position * k / rows) + 1, so fold sizes differ by at most one.
    """
    indexed = with_index(df, order_by, "_q_idx", total_col="_q_n", buckets=buckets)
    fold = (F.floor(F.col("_q_idx") * F.lit(k) / F.col("_q_n")) + 1).cast("int")
    return indexed.withColumn(fold_col, fold).drop("_q_idx", "_q_n")


def holdout_per_user(df: DataFrame, user: str, order_by, start: int = 1, stop: int = 10,
                     max_test: int = 0, split_col: str = "split", salts: int = 32) -> DataFrame:
    """Mark each user's rows ``start``..``stop`` (1-based, inclusive) as test.

    Rows are numbered per user in the order ``order_by``; rows ranked in the
    window go to ``test`` and every other row to ``base``.  The ranking uses
    the salted top-n, so a very active user does not serialize the job.  With
    ``max_test > 0`` only the first ``max_test`` candidates in the global
    order (user, then ``order_by``) stay in test.
    """
    keyed = stored(df.withColumn("_q_rid", F.monotonically_increasing_id()), "numbered")  # ids must not be drawn twice
    ranked = top_n_per_group(keyed, [user], order_by, stop, rank_col="_q_rank",
                             salts=salts, tie_breaker="_q_rid")
    chosen = ranked.where(F.col("_q_rank") >= start).select("_q_rid", user, *_cols(order_by))
    if max_test and max_test > 0:
        chosen = (with_index(chosen, [F.col(user)] + _cols(order_by) + [F.col("_q_rid")], "_q_pos")
                  .where(F.col("_q_pos") < max_test))
    chosen = chosen.select("_q_rid", F.lit(True).alias("_q_test"))
    out = keyed.join(chosen, "_q_rid", "left")
    return (out.withColumn(split_col, F.when(F.col("_q_test"), F.lit("test")).otherwise(F.lit("base")))
            .drop("_q_rid", "_q_test"))


def hash_split(df: DataFrame, key_cols: Sequence[str | Column], weights: Sequence[float],
               seed: int, labels: Sequence[str], split_col: str = "split") -> DataFrame:
    """Disjoint splits from a keyed hash; the same key always lands in the same split.

    The uniform value comes from ``uniform_hash(seed, key)`` and is cut at the
    cumulative normalised weights, so the assignment does not depend on
    partitioning or on the order of rows.
    """
    total = float(sum(weights))
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    u = uniform_hash(seed, *key_cols)
    expr = F.lit(labels[-1])
    for bound, label in reversed(list(zip(bounds, labels[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(label)).otherwise(expr)
    return df.withColumn(split_col, expr)
