"""Extension points for a user's own logic, and SQL-callable helpers.

``register_functions`` defines SQL functions whose bodies are native
expressions; Catalyst inlines them, so SQL callers stay in generated code.
The other helpers wrap user Python in the vectorised paths: a pandas UDF for
scalar functions, ``mapInPandas`` for one-to-many functions, and a two-phase
partial/final merge for user reductions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# SQL helper functions: name, signature and a native-expression body.
SQL_FUNCTIONS = {
    "release_year_of": ("d STRING", "INT",
                        "CAST(coalesce(CASE WHEN char_length(d) >= 4 AND substring(d, -4, 4) "
                        "RLIKE '^[0-9]{4}$' THEN CAST(substring(d, -4, 4) AS INT) END, 1900) AS INT)"),
    "title_name": ("t STRING", "STRING",
                   "CASE WHEN t IS NULL THEN NULL ELSE regexp_extract(t, '^[^(]*', 0) END"),
    "hour_of_epoch": ("s BIGINT", "INT",
                      "CAST(coalesce(pmod(floor(s / 3600), 24), 0) AS INT)"),
    "time_of_day": ("h INT", "STRING",
                    "CASE WHEN h BETWEEN 7 AND 11 THEN 'morning' WHEN h BETWEEN 12 AND 13 THEN 'lunch' "
                    "WHEN h BETWEEN 14 AND 17 THEN 'afternoon' WHEN h BETWEEN 18 AND 22 THEN 'evening' "
                    "WHEN h BETWEEN 23 AND 24 OR h < 7 THEN 'night' ELSE 'error' END"),
    "empty_to_1900": ("d STRING", "STRING",
                      "CASE WHEN d IS NULL OR d = '' THEN '1900' ELSE d END"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create the SQL helper functions as temporary functions of the session."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
                  f"RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)


def map_udf(df: DataFrame, fn: Callable[..., pd.Series], cols: Sequence[str], return_type: str,
            out_col: str = "result") -> DataFrame:
    """Apply a user's vectorised function of one or more columns (pandas Series in, Series out)."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out_col, udf(*[F.col(c) for c in cols]))


def flat_map_udtf(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a user's one-to-many function batch by batch (Arrow batches, no per-row pickling)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def reduce_by_key(df: DataFrame, key: str, value: str, fn: Callable[[pd.Series], object],
                  value_type: str = "double") -> DataFrame:
    """Merge values per key with a user's associative, commutative function.

    Phase one folds each batch per key inside ``mapInPandas`` (a map-side
    combine); phase two folds the partial results per key with
    ``applyInPandas``, so a hot key sends one partial value per batch.
    """
    schema = f"{key} {df.schema[key].dataType.simpleString()}, {value} {value_type}"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            merged = batch.groupby(key, dropna=False)[value].agg(fn).reset_index()
            yield merged

    def final(group: pd.DataFrame) -> pd.DataFrame:
        return group.groupby(key, dropna=False)[value].agg(fn).reset_index()

    return (df.select(key, value).mapInPandas(partial, schema)
            .groupBy(key).applyInPandas(final, schema))
