"""Data cleaning and quality: missing-value profiles, imputation, constraint checks.

Statistics used for imputation (a mean, a median, a per-group mode) are
one-row or one-row-per-group aggregates; one-row results are broadcast, which
is a fixed, proven size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalar import coerce_double


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None,
                   sentinels: Mapping[str, object] | None = None) -> DataFrame:
    """Per column: NULL values, empty-after-trim text, and zeros (or another sentinel).

    All counts come from one aggregate pass and are reshaped to one row per column.
    """
    cols = list(cols or df.columns)
    sentinels = dict(sentinels or {})
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c in cols:
        x = F.col(c)
        is_text = isinstance(types[c], T.StringType)
        numeric = isinstance(types[c], T.NumericType)
        aggs.append(F.count_if(x.isNull()).alias(f"{c}__nulls"))
        aggs.append((F.count_if(F.trim(x) == "") if is_text else F.lit(0).cast("long")).alias(f"{c}__empties"))
        zero = sentinels.get(c, 0 if numeric else None)
        aggs.append((F.count_if(x == F.lit(zero)) if zero is not None and not is_text
                     else F.lit(0).cast("long")).alias(f"{c}__zeros"))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").cast("long").alias("nulls"),
                 F.col(f"{c}__empties").cast("long").alias("empties"),
                 F.col(f"{c}__zeros").cast("long").alias("zeros"))
        for c in cols]))
    return wide.select(rows.alias("_q_r")).select("_q_r.*")


def marker_counts(df: DataFrame, cols: Sequence[str], markers: Sequence[str] = ("?",),
                  count_col: str = "missing") -> DataFrame:
    """Per column, rows whose value is NULL, empty after trimming, or a marker such as '?'."""
    aggs = []
    for c in cols:
        text = F.trim(F.col(c).cast("string"))
        aggs.append(F.count_if(text.isNull() | (text == "") | text.isin(*markers)).alias(c))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                        F.col(c).cast("long").alias(count_col)) for c in cols]))
    return wide.select(rows.alias("_q_r")).select("_q_r.*")


def impute_mean(df: DataFrame, cols: Sequence[str], flag_suffix: str | None = None) -> DataFrame:
    """Fill NULLs with the column mean (one broadcast one-row aggregate)."""
    means = df.agg(*[F.avg(c).alias(f"_q_m_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(means))
    for c in cols:
        if flag_suffix:
            out = out.withColumn(f"{c}{flag_suffix}", F.col(c).isNull())
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_q_m_{c}")))
    return out.drop(*[f"_q_m_{c}" for c in cols])


def is_missing_text(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == "")


def impute_by_group(df: DataFrame, col: str, group: str,
                    mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Fill a missing (NULL or empty) category from its group.

    With ``mapping`` the fill is the group's mapped value (a literal map);
    otherwise the group's most frequent present value, ties to the smallest.
    Rows are never dropped; a group with no fill keeps NULL.
    """
    missing = is_missing_text(col)
    if mapping is not None:
        items = []
        for k, v in mapping.items():
            items += [F.lit(k), F.lit(v)]
        fill = F.try_element_at(F.create_map(*items), F.col(group))
        return df.withColumn(col, F.when(missing, fill).otherwise(F.col(col)))
    modes = (df.where(~missing).groupBy(group)
             .agg(F.mode(col, deterministic=True).alias("_q_mode")))
    out = df.join(modes, group, "left")
    return out.withColumn(col, F.when(missing, F.col("_q_mode")).otherwise(F.col(col))).drop("_q_mode")


def replace_with_mean(df: DataFrame, col: str, sentinel: float = 0.0) -> DataFrame:
    """Replace a sentinel with the mean; the mean includes the sentinel rows."""
    mean = df.agg(F.avg(col).alias("_q_mean"))
    return (df.crossJoin(F.broadcast(mean))
            .withColumn(col, F.when(F.col(col) == F.lit(sentinel), F.col("_q_mean"))
                        .otherwise(F.col(col)))
            .drop("_q_mean"))


def replace_with_median(df: DataFrame, col: str, sentinel=1900, flag_col: str | None = None,
                        as_int: bool = True) -> DataFrame:
    """Replace a sentinel with the exact median of the other values (truncated for ints)."""
    med = (df.where(F.col(col).isNotNull() & (F.col(col) != F.lit(sentinel)))
           .agg(F.median(col).alias("_q_med")))
    fill = F.col("_q_med").cast("int") if as_int else F.col("_q_med")
    out = df.crossJoin(F.broadcast(med))
    if flag_col:
        out = out.withColumn(flag_col, F.col(col) == F.lit(sentinel))
    out = out.withColumn(col, F.when(F.col(col) == F.lit(sentinel), fill).otherwise(F.col(col)))
    return out.drop("_q_med")


def coerce_numeric(df: DataFrame, cols: Sequence[str], fill: float = 0.0) -> DataFrame:
    """Strip quotes, parse as double, fill missing or unparsable values (one projection)."""
    return df.withColumns({c: coerce_double(c, fill) for c in cols})


def clamp_nonnegative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Negative values become 0.0; NULL stays NULL."""
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)) for c in cols})


def clamp_array(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(c, lambda x: F.when(x < 0, F.lit(0.0)).otherwise(x))


def replace_values(df: DataFrame, col: str, mapping: Mapping) -> DataFrame:
    """Replace listed values of one column and leave the others."""
    return df.na.replace(dict(mapping), subset=[col])


# ------------------------------------------------------------ constraints

@dataclass
class Rule:
    """A declared constraint: kind is not_null, unique, enum, foreign_key or violation.

    A ``violation`` rule counts the rows for which the SQL ``predicate`` is true.
    """
    name: str
    table: str
    kind: str
    columns: Sequence[str] = field(default_factory=list)
    values: Sequence[str] = field(default_factory=list)
    ref_table: str | None = None
    ref_columns: Sequence[str] = field(default_factory=list)
    predicate: str | None = None


def _row_check(rule: Rule, df: DataFrame) -> Column | None:
    """The condition under which one row breaks the rule; None for rules that compare rows."""
    if rule.kind == "not_null":
        return F.exists(F.array(*[F.col(c).isNull() for c in rule.columns or df.columns]), lambda missing: missing)
    if rule.kind == "enum":
        return F.col(rule.columns[0]).isNull() | ~F.col(rule.columns[0]).isin(*rule.values)
    if rule.kind == "violation":
        return F.expr(rule.predicate)
    return None


def _violations(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    """One row with the violations of a rule that compares rows."""
    df, cols = tables[rule.table], list(rule.columns or tables[rule.table].columns)
    if rule.kind == "unique":
        broken = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_q_n")).where(F.col("_q_n") > 1)
    elif rule.kind == "foreign_key":
        ref = tables[rule.ref_table].select(*[F.col(r).alias(c) for c, r in zip(cols, rule.ref_columns)]).distinct()
        broken = df.dropna("any", subset=cols).join(ref, cols, "left_anti")
    else:
        raise ValueError(f"unknown rule kind {rule.kind!r}")
    return broken.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(rule.name).alias("rule"), "violations")


def check_constraints(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Violations per rule, one row each (zero counts included).

    All rules of a table that look at one row at a time are counted in one scan.
    """
    checks = {r.name: (r.table, _row_check(r, tables[r.table])) for r in rules}
    parts = [_violations(tables, r) for r in rules if checks[r.name][1] is None]
    for table, df in tables.items():
        own = {name: check for name, (of, check) in checks.items() if of == table and check is not None}
        if own:
            counts = df.agg(*[F.count_if(check).alias(name) for name, check in own.items()])
            parts.append(counts.unpivot([], list(own), "rule", "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out
