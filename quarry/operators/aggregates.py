"""Aggregations: counts, extents, distributions, histograms and profiles.

Every aggregate here is a built-in Spark aggregate, so Spark combines partial
results on the map side before the shuffle; a key holding a large share of
the rows costs one partial row per task, not a hot reducer.  Profiles of many
columns are computed in a single pass and reshaped afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.scalar import postcode_prefix, release_year, split_spaces, years_since


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def word_count(df: DataFrame, col: str, word_col: str = "word",
               count_col: str = "occurrences") -> DataFrame:
    """Occurrences of each token (single-space split, empty tokens kept)."""
    return (df.select(F.explode(split_spaces(col)).alias(word_col))
            .groupBy(word_col).agg(F.count(F.lit(1)).alias(count_col)))


def text_totals(lines: DataFrame, col: str) -> DataFrame:
    """Total lines, words, comma-separated fields and characters, in one pass."""
    c = F.col(col)
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.size(split_spaces(c))), F.lit(0)).cast("long").alias("words"),
        F.coalesce(F.sum(F.size(F.split(c, ",", -1))), F.lit(0)).cast("long").alias("fields"),
        F.coalesce(F.sum(F.char_length(c)), F.lit(0)).cast("long").alias("characters"),
    )


def value_counts(df: DataFrame, cols: Sequence[str] | str, count_col: str = "count") -> DataFrame:
    """Rows per value (or composite value); NULL forms its own group."""
    if isinstance(cols, str):
        cols = [cols]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def reduce_column(df: DataFrame, col: str, op: str = "sum") -> DataFrame:
    """Global sum or product of a column."""
    if op == "sum":
        return df.agg(F.sum(col).alias("sum"))
    if op == "product":
        return df.agg(F.product(col).alias("product"))
    raise ValueError(f"unknown reduction {op!r}")


def sum_numeric_tokens(df: DataFrame, col: str) -> DataFrame:
    """Count and exact sum of the integer tokens of whitespace-separated text.

    A token counts when it is an optional sign and ASCII digits that fit a
    64-bit integer; the sum is a DECIMAL(38,0), so it cannot overflow.
    """
    tokens = df.select(F.explode(F.split(F.col(col), r"\s+", -1)).alias("_q_t"))
    parsed = tokens.where(F.col("_q_t").rlike(r"^[+-]?[0-9]+$")).select(
        F.col("_q_t").try_cast("long").alias("_q_v")).where(F.col("_q_v").isNotNull())
    return parsed.agg(
        F.count(F.lit(1)).alias("numeric_tokens"),
        F.coalesce(F.sum(F.col("_q_v").cast("decimal(38,0)")),
                   F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"),
    )


def column_extent(df: DataFrame, col: str) -> DataFrame:
    """Count, min, max and mean of one column."""
    c = F.col(col)
    return df.agg(F.count(c).alias("count"), F.min(c).alias("min"),
                  F.max(c).alias("max"), F.avg(c).alias("mean"))


def route_total(df: DataFrame, src_col: str, dst_col: str, value: str, src: str, dst: str) -> DataFrame:
    """Rows and total of ``value`` over one (source, destination) pair."""
    hit = df.where((F.col(src_col) == F.lit(src)) & (F.col(dst_col) == F.lit(dst)))
    return hit.agg(
        F.lit(src).alias(src_col), F.lit(dst).alias(dst_col),
        F.count(F.lit(1)).alias("departures"),
        F.sum(F.col(value).cast("long")).alias("total_delay"))


def count_where(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Several named conditional counts in one pass."""
    return df.agg(*[F.count_if(p).cast("long").alias(name) for name, p in predicates.items()])


def max_by_year(df: DataFrame, date_col: str, value: str) -> DataFrame:
    """Largest ``value`` per calendar year of ``date_col``; NULLs ignored."""
    clean = df.where(F.col(date_col).isNotNull() & F.col(value).isNotNull())
    return clean.groupBy(F.year(date_col).alias("year")).agg(F.max(value).alias("max_price"))


def mean_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Count, total and mean of the non-null ``value`` per key."""
    v = F.col(value)
    return df.groupBy(key).agg(F.count(v).alias("count"), F.sum(v).alias("total"),
                               F.avg(v).alias("mean"))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact distinct values per column, NULL counted as one value, in one job.

    The table is reshaped to (column, value) pairs once; a distinct over the
    pairs and a count per column follow, so no column needs its own scan.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("_q_p")).select("_q_p.*")
    return (pairs.distinct().groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("distinct_values")))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, typed as doubles."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in cols]))
    return wide.select(rows.alias("_q_r")).select("_q_r.*")


def frequency_tables(df: DataFrame, cols: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Value frequencies of many columns at once: one scan, one grouping."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("_q_p")).select("_q_p.*")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(count_col))


def mean_median(df: DataFrame, col: str, ignore=None) -> DataFrame:
    """Count, mean and exact median of ``col``, ignoring a sentinel value.

    Spark's exact median keeps a count per distinct value, so memory follows
    the number of distinct values, not the number of rows.
    """
    c = F.col(col)
    rows = df.where(c.isNotNull())
    if ignore is not None:
        rows = rows.where(c != F.lit(ignore))
    return rows.agg(F.count(c).alias("count"), F.avg(c.cast("double")).alias("mean"),
                    F.median(c).cast("double").alias("median"))


def group_values(df: DataFrame, key: str, value: str, order_by: Sequence[str],
                 out_col: str = "values") -> DataFrame:
    """All values of each key as one list, ordered by ``order_by``.

    The list of one key is a single row, so it lives in one task; use it for
    reports whose output is that list.
    """
    entry = F.struct(*[F.col(o) for o in order_by], F.col(value).alias("_q_v"))
    return (df.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias("_q_l"))
            .select(key, F.transform("_q_l", lambda e: e["_q_v"]).alias(out_col)))


def fold_strings(df: DataFrame, col: str, order_by: str, prefix: str = "<>") -> DataFrame:
    """Concatenate a small column, in order, after a seed value applied once."""
    ordered = F.expr(f"listagg(CAST(`{col}` AS STRING)) WITHIN GROUP (ORDER BY `{order_by}`)")
    return df.agg(F.concat(F.lit(prefix), F.coalesce(ordered, F.lit(""))).alias("folded"))


def max_record(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The lexicographically largest tuple of ``cols`` (one row, none for no input)."""
    best = df.agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_q_m"))
    return best.where(F.col("_q_m").isNotNull()).select("_q_m.*")


def histogram_fixed(df: DataFrame, col: str, lo: int = 0, hi: int = 85, width: int = 5,
                    count_col: str = "count") -> DataFrame:
    """Counts per bin [b, b + width) from ``lo`` below ``hi``, empty bins kept."""
    spark = df.sparkSession
    c = F.col(col)
    binned = (df.where(c.isNotNull() & (c >= lo) & (c < hi))
              .groupBy((F.floor((c - lo) / width) * width + lo).cast("int").alias("bin_start"))
              .agg(F.count(F.lit(1)).alias(count_col)))
    bins = spark.range(lo, hi, width).select(F.col("id").cast("int").alias("bin_start"))
    # binned has at most (hi - lo) / width rows, a bound fixed by the parameters
    return (bins.join(F.broadcast(binned), "bin_start", "left")
            .select("bin_start", (F.col("bin_start") + width).cast("int").alias("bin_end"),
                    F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col)))


def histogram_relative(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Share of rows in ``bins`` equal-width bins between the min and the max.

    The extent is one aggregate (a one-row table, broadcast); the maximum is
    placed in the last bin.
    """
    spark = df.sparkSession
    c = F.col(col).cast("double")
    vals = df.select(c.alias("_q_x")).where(F.col("_q_x").isNotNull())
    extent = vals.agg(F.min("_q_x").alias("_q_lo"), F.max("_q_x").alias("_q_hi"),
                      F.count(F.lit(1)).alias("_q_n"))
    width = (F.col("_q_hi") - F.col("_q_lo")) / bins
    bin_no = F.when(F.col("_q_hi") == F.col("_q_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("_q_x") - F.col("_q_lo")) / width) + 1, F.lit(bins))).cast("int")
    counts = (vals.crossJoin(F.broadcast(extent)).groupBy(bin_no.alias("bin"))
              .agg(F.count(F.lit(1)).alias("_q_c")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(
        F.broadcast(extent))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (F.col("_q_lo") + (F.col("bin") - 1) * width).alias("bin_start"),
                    (F.coalesce(F.col("_q_c"), F.lit(0)) / F.col("_q_n")).alias("share")))


def latest_dates(df: DataFrame, key: str, from_col: str, to_col: str) -> DataFrame:
    """Latest start and latest end per key, taken independently."""
    return df.groupBy(key).agg(F.max(from_col).alias(from_col), F.max(to_col).alias(to_col))


def count_histogram(counts: DataFrame, count_col: str, width: int = 10,
                    out_col: str = "users") -> DataFrame:
    """Distribution of per-key counts in bins of ``width`` from 0 to the last occupied bin."""
    spark = counts.sparkSession
    binned = (counts.groupBy(F.floor(F.col(count_col) / width).cast("long").alias("_q_b"))
              .agg(F.count(F.lit(1)).alias(out_col)))
    top = binned.agg(F.max("_q_b")).first()[0]
    grid = spark.range(0 if top is None else top + 1).select(F.col("id").alias("_q_b"))
    return (grid.join(binned, "_q_b", "left")
            .select((F.col("_q_b") * width).alias("bin_start"),
                    (F.col("_q_b") * width + width).alias("bin_end"),
                    F.coalesce(F.col(out_col), F.lit(0)).alias(out_col)))


def word_stats(df: DataFrame, col: str, min_length: int = 3) -> DataFrame:
    """Each occurrence of a token of at least ``min_length`` characters with its total count.

    Counts are partial aggregates; the per-occurrence rows are generated from
    the counts in bounded chunks instead of joining every occurrence back.
    """
    from quarry.operators.relational import replicate_rows
    counts = word_count(df, col, "word", "occurrences")
    kept = counts.where(F.char_length("word") >= min_length).select(
        "word", F.char_length("word").alias("length"), "occurrences")
    return replicate_rows(kept, "occurrences")


def activity_per_user(df: DataFrame, user: str, width: int | None = None,
                      count_col: str = "ratings") -> DataFrame:
    """Rows per user, or with ``width`` the distribution of that count in bins."""
    per_user = value_counts(df, user, count_col)
    return per_user if width is None else count_histogram(per_user, count_col, width, "users")


def release_year_counts(df: DataFrame, date_col: str, as_of: int | None = None,
                        sentinel: int = 1900) -> DataFrame:
    """Items per release year (unreadable dates under ``sentinel``), or with ``as_of``
    items per age with unreadable dates excluded."""
    years = df.withColumn("release_year", release_year(date_col, sentinel))
    if as_of is None:
        return value_counts(years, "release_year", "movies")
    aged = years.where(F.col("release_year") != sentinel).withColumn(
        "age", years_since("release_year", as_of))
    return value_counts(aged, "age", "movies")


def count_by_region(df: DataFrame, postcode: str, regions: DataFrame, prefix_col: str = "prefix",
                    region_col: str = "region", order_by: str = "line_no",
                    default: str = "Unknown") -> DataFrame:
    """Rows per region by postcode prefix; empty postcodes dropped, unlisted ones ``default``."""
    from quarry.operators.relational import lookup
    with_prefix = df.withColumn("_q_prefix", postcode_prefix(postcode)).where(
        F.col("_q_prefix").isNotNull())
    named = lookup(with_prefix, regions, prefix_col, region_col, "_q_prefix", default, order_by,
                   out_col="region")
    return named.groupBy("region").agg(F.count(F.lit(1)).alias("sites"))
