"""Projections, filters, sampling, joins, set operations, sorting and limits.

All functions take and return DataFrames and stay lazy.  Joins leave the
algorithm to Spark (AQE switches to a broadcast at run time when a side is
measured small).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import poisson_count, split_spaces, uniform_hash


def _cols(cols) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


# ------------------------------------------------------------ projections

def project(df: DataFrame, exprs: Mapping[str, Column] | None = None,
            rename: Mapping[str, str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Derive, rename and drop columns in one projection."""
    out = df
    if exprs:
        out = out.withColumns(dict(exprs))
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    drop = list(drop)
    return out.drop(*drop) if drop else out


def split_fields(df: DataFrame, col: str, schema: str, sep: str = ",",
                 quoted: bool = True, keep: bool = False) -> DataFrame:
    """Parse a delimited text column into typed fields (commas in quotes do not split)."""
    options = {"sep": sep, "mode": "PERMISSIVE"}
    if not quoted:
        options["quote"] = "\u0000"
    parsed = df.withColumn("_q_fields", F.from_csv(F.col(col), schema, options))
    base = [c for c in df.columns if keep or c != col]
    return parsed.select(*base, "_q_fields.*")


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows matching a Column predicate or SQL text; pushed to the scan where possible."""
    return df.where(predicate)


def grep_lines(df: DataFrame, col: str, needle: str, invert: bool = False) -> DataFrame:
    """Rows whose ``col`` contains ``needle`` literally (case-sensitive), or not."""
    hit = F.col(col).contains(F.lit(needle))
    return df.where(~hit if invert else hit)


def is_header(col: str | Column, starts_with: str | None = None,
              contains: str | None = None) -> Column:
    """True for header lines: text starting with ``starts_with`` and containing ``contains``."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if starts_with is not None:
        cond = cond & c.startswith(starts_with)
    if contains is not None:
        cond = cond & c.contains(contains)
    return cond


def drop_header(df: DataFrame, col: str, starts_with: str | None = None,
                contains: str | None = None) -> DataFrame:
    """Remove header lines wherever they occur (also repeats after a union)."""
    head = is_header(col, starts_with, contains)
    return df.where(~head | head.isNull())


def explode_tokens(df: DataFrame, col: str, pattern: str = " ", keep_empty: bool = True,
                   token_col: str = "token", pos_col: str | None = None) -> DataFrame:
    """One row per token of ``col`` (flatMap); case and punctuation are kept."""
    arr = split_spaces(col) if pattern == " " else F.split(F.col(col), pattern, -1)
    if not keep_empty:
        arr = F.filter(arr, lambda t: t != F.lit(""))
    others = [c for c in df.columns if c != col]
    if pos_col:
        return df.select(*others, F.posexplode(arr).alias(pos_col, token_col))
    return df.select(*others, F.explode(arr).alias(token_col))


def flatten_fields(df: DataFrame, cols: Sequence[str], value_col: str = "value",
                   pos_col: str = "pos", keep: Sequence[str] = ()) -> DataFrame:
    """Emit each chosen field of a row as its own row (fields cast to text)."""
    arr = F.array(*[F.col(c).cast("string") for c in cols])
    return df.select(*keep, F.posexplode(arr).alias(pos_col, value_col))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Bulk cast in one projection; text that does not parse becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def split_labeled(df: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Rows with a known target, and rows still to be scored."""
    return df.where(F.col(target).isNotNull()), df.where(F.col(target).isNull())


def run_sql(spark, sql: str, **views: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered under the given view names."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


# ------------------------------------------------------------ sampling

def sample_rows(df: DataFrame, fraction: float, seed: int = 123,
                key: Sequence[str | Column] | None = None) -> DataFrame:
    """Bernoulli sample without replacement.

    With ``key``, a row is kept when ``uniform_hash(seed, key) < fraction``,
    which is reproducible whatever the partitioning; without it, Spark's
    seeded sampler is used.
    """
    if key is None:
        return df.sample(False, fraction, seed)
    return df.where(uniform_hash(seed, *key) < F.lit(float(fraction)))


def sample_with_replacement(df: DataFrame, fraction: float = 0.1, seed: int = 0,
                            key: Sequence[str | Column] | None = None) -> DataFrame:
    """Each row repeats Poisson(``fraction``) times.

    With ``key`` the count comes from the keyed hash through the Poisson
    inverse CDF, so the sample does not depend on partitioning.
    """
    if key is None:
        return df.sample(True, fraction, seed)
    copies = poisson_count(uniform_hash(seed, *key), fraction)
    cols = df.columns
    return (df.withColumn("_q_k", copies).where(F.col("_q_k") > 0)
            .withColumn("_q_rep", F.explode(F.sequence(F.lit(1), F.col("_q_k"))))
            .select(*cols))


def take_sample(df: DataFrame, n: int, key: Sequence[str], seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, reproducibly.

    Rows are ranked by a keyed hash and the first ``n`` kept; Spark runs this
    as a per-partition top-n followed by one small merge.
    """
    u = uniform_hash(seed, *key)
    return df.orderBy(u, *_cols(key)).limit(n)


def replicate_rows(df: DataFrame, count_col: str, chunk: int = 100_000,
                   number: str | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times, in chunks of at most ``chunk`` rows.

    A row with a huge count first becomes ceil(count / chunk) chunk rows,
    which are hash-spread over tasks; each task then expands only its chunks,
    so no single task generates a hot row's copies.  ``number`` names a column
    that counts the copies of each row from 1.
    """
    cols = df.columns
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn("_q_chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_q_chunk") * chunk)
    # An explicit partition count: the chunk table is tiny before expansion, and
    # adaptive execution would otherwise merge it into a single task.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = chunks.withColumn("_q_size", size).repartition(tasks, "_q_chunk", *cols)
    copies = spread.withColumn("_q_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_q_size"))))
    numbers = [(F.col("_q_chunk") * chunk + F.col("_q_i")).alias(number)] if number else []
    return copies.select(*cols, *numbers)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin rows over at least ``min_partitions`` tasks (default: the cluster's
    parallelism) when the input has fewer partitions.

    Large inputs already arrive in many splits and pass through unchanged; a
    small file with one row group would otherwise put CPU-heavy per-row work
    (text splitting, tokenising) in a single task.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def rebalance(df: DataFrame, n: int, keys: Sequence[str] | None = None) -> DataFrame:
    """Change the partition count (by key when given); content is unchanged."""
    if keys:
        return df.repartition(n, *keys)
    if n < df.rdd.getNumPartitions():
        return df.coalesce(n)
    return df.repartition(n)


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per partition, as a small DataFrame."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


class cached:
    """Context manager: persist a DataFrame for several actions, then release it."""

    def __init__(self, df: DataFrame, level=None):
        self.df = df
        self.level = level

    def __enter__(self) -> DataFrame:
        return self.df.persist(self.level) if self.level is not None else self.df.persist()

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


# ------------------------------------------------------------ joins

def inner_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Equi-join with bag semantics; NULL keys never match."""
    return left.join(right, on, "inner")


def left_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "left")


def right_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "right")


def unmatched(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left rows with no partner (an anti join, not an outer join plus a NULL filter)."""
    return left.join(right, on, "left_anti")


def referenced(dim: DataFrame, fact: DataFrame, dim_key: str, fact_keys: Sequence[str]) -> DataFrame:
    """Dimension rows whose key occurs in any of ``fact_keys`` (a semi join).

    The fact side is reduced to its distinct keys with a partial aggregate
    before the semi join, so a hot key costs one row, not a third of the table.
    """
    keys = (fact.select(F.explode(F.array(*[F.col(k) for k in fact_keys])).alias("_q_key"))
            .where(F.col("_q_key").isNotNull()).distinct())
    return dim.join(keys, dim[dim_key] == keys["_q_key"], "left_semi")


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cartesian product (for small dimension tables)."""
    return left.crossJoin(right)


def lookup(df: DataFrame, table: DataFrame, key: str, value: str, on: str | Column,
           default: str | None = "Unknown", order_by: str | None = None,
           out_col: str | None = None) -> DataFrame:
    """Attach ``table.value`` to every row of ``df`` where ``on`` equals ``table.key``.

    A key listed several times keeps its entry with the largest ``order_by``,
    so rows never multiply; unmatched rows get ``default``.
    """
    out_col = out_col or value
    if order_by:
        dedup = table.groupBy(key).agg(F.max_by(F.col(value), F.col(order_by)).alias("_q_val"))
    else:
        dedup = table.groupBy(key).agg(F.max(F.col(value)).alias("_q_val"))
    dedup = dedup.withColumnRenamed(key, "_q_lk")
    probe = F.col(on) if isinstance(on, str) else on
    joined = df.join(dedup, probe == F.col("_q_lk"), "left")
    fill = F.coalesce(F.col("_q_val"), F.lit(default)) if default is not None else F.col("_q_val")
    return joined.withColumn(out_col, fill).drop("_q_lk", "_q_val")


def current_assignment(df: DataFrame, key: str, from_col: str, to_col: str) -> DataFrame:
    """Rows equal to both their key's ``max(from)`` and ``max(to)``.

    The two maxima are independent, so a key can yield zero or several rows.
    The join back runs on all three columns, which spreads a hot key's rows
    over many partitions.
    """
    latest = df.groupBy(key).agg(F.max(from_col).alias(from_col), F.max(to_col).alias(to_col))
    return df.join(latest, [key, from_col, to_col], "left_semi")


# ------------------------------------------------------------ sorting and limits

def sort_rows(df: DataFrame, by, position_col: str | None = None) -> DataFrame:
    """Global sort; with ``position_col`` the 1-based position is kept as a column."""
    if position_col is None:
        return df.orderBy(*_cols(by))
    from quarry.operators.ordered import with_index
    return with_index(df, by, position_col).withColumn(
        position_col, F.col(position_col) + 1)


def head(df: DataFrame, n: int, order_by=None, where: Column | None = None) -> DataFrame:
    """First ``n`` rows (in ``order_by`` when given) among those matching ``where``."""
    out = df.where(where) if where is not None else df
    if order_by is not None:
        out = out.orderBy(*_cols(order_by))
    return out.limit(n)


def top_k(df: DataFrame, k: int, by, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in the total order ``by`` (include a tie-breaker).

    Spark plans ``orderBy().limit()`` as a per-partition top-k and a small
    merge; the rank is numbered over the at most ``k`` surviving rows.
    """
    order = _cols(by)
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ------------------------------------------------------------ set operations

def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by position."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.union(other)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    return union_all(*dfs).distinct()


def merge_logs(a: DataFrame, b: DataFrame, col: str = "value", starts_with: str = "host",
               contains: str = "bytes") -> DataFrame:
    """Bag union of two line sets with header lines removed wherever they occur."""
    return drop_header(union_all(a.select(col), b.select(col)), col, starts_with, contains)


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both (NULL matches NULL)."""
    return a.intersect(b)


def subtract(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` absent from ``b``, keeping ``a``'s duplicates (NULL-safe).

    ``b`` is reduced to its distinct rows first (a partial aggregate), then a
    NULL-safe anti join keeps every copy of each unmatched ``a`` row.
    """
    renamed = b.distinct().toDF(*[f"_q_b_{c}" for c in b.columns])
    cond = None
    for ca, cb in zip(a.columns, renamed.columns):
        term = F.col(ca).eqNullSafe(F.col(cb))
        cond = term if cond is None else cond & term
    return a.join(renamed, cond, "left_anti")
