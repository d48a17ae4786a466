"""Database-style ingestion: split imports, incremental appends, cell layout, landing files.

``import_table`` reads a source table in key ranges, one reader per range,
either through JDBC (Spark's partitioned JDBC reader) or from a table Spark
can already scan (a DataFrame or parquet path), where each range becomes a
pushed-down filter.  Writes land in a target folder and results are read
back from it, so what a caller sees is what was stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import path_exists, stored


def _source_frame(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    return source if isinstance(source, DataFrame) else spark.read.parquet(source)


def key_ranges(lo: int, hi: int, readers: int) -> list[tuple[int, int]]:
    """Split [lo, hi] into ``readers`` contiguous half-open ranges covering every value."""
    readers = max(1, readers)
    span = hi - lo + 1
    step = max(1, -(-span // readers))
    out = []
    start = lo
    while start <= hi:
        out.append((start, min(start + step, hi + 1)))
        start += step
    return out


def import_table(spark: SparkSession, source: DataFrame | str | None = None, *,
                 split_by: str, readers: int = 1, where: Column | str | None = None,
                 target: str | None = None, url: str | None = None, table: str | None = None,
                 properties: dict | None = None) -> DataFrame:
    """Import a table, whole or filtered, split across ``readers`` by key range.

    With ``url`` and ``table`` the rows come from JDBC, partitioned on
    ``split_by`` (the filter is sent to the database).  Otherwise ``source``
    is a DataFrame or parquet path and each reader scans one key range with
    the range and the filter pushed into the scan.  NULL keys go to the
    first reader, so every row is read exactly once.  With ``target`` the rows
    are written there (parquet) and read back.
    """
    if url is not None:
        dbtable = table if where is None else f"(SELECT * FROM {table} WHERE {where}) AS src"
        bounds = spark.read.jdbc(url, f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi "
                                      f"FROM {dbtable}) AS b", properties=properties or {}).first()
        lo, hi = bounds[0], bounds[1]
        if lo is None:
            imported = spark.read.jdbc(url, dbtable, properties=properties or {})
        else:
            imported = spark.read.jdbc(url, dbtable, column=split_by, lowerBound=int(lo),
                                       upperBound=int(hi) + 1, numPartitions=readers,
                                       properties=properties or {})
    else:
        base = _source_frame(spark, source)
        if where is not None:
            base = base.where(where)
        bounds = base.agg(F.min(split_by).alias("lo"), F.max(split_by).alias("hi")).first()
        key = F.col(split_by)
        parts = [base.where(key.isNull())]
        if bounds["lo"] is not None:
            for a, b in key_ranges(int(bounds["lo"]), int(bounds["hi"]), readers):
                parts.append(base.where((key >= a) & (key < b)))
        imported = parts[0]
        for p in parts[1:]:
            imported = imported.union(p)
    if target is None:
        return imported
    imported.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def import_incremental(spark: SparkSession, source: DataFrame | str, target: str,
                       check_col: str, last_value) -> tuple[DataFrame, object]:
    """Append source rows with ``check_col > last_value`` to ``target``.

    Returns the rows that this run appended, whatever earlier runs left there, and the
    new high-water mark, taken from the target itself.  A rerun from that
    mark appends nothing; rows at or below the mark, including later changes
    to them, are never seen.
    """
    src = _source_frame(spark, source)
    appended = stored(src.where(F.col(check_col) > F.lit(last_value)), "new-rows")
    appended.write.mode("append").parquet(target)
    mark = spark.read.schema(src.schema).parquet(target).agg(F.max(check_col)).first()[0]
    return appended, mark if mark is not None else last_value


def to_cells(df: DataFrame, row_key: str, family: str) -> DataFrame:
    """Rows to wide-column cells: one (row_key, family, qualifier, value) per non-null value."""
    others = [c for c in df.columns if c != row_key]
    as_text = df.select(F.col(row_key).cast("string").alias("row_key"),
                        *[F.col(c).cast("string").alias(c) for c in others])
    cells = as_text.unpivot("row_key", others, "qualifier", "value")
    return (cells.where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))


def export_delimited(df: DataFrame, path: str, null_non_string: str = "\\N",
                     null_string: str = "", sep: str = ",") -> str:
    """Delimited landing files without header and with a NULL token for non-text columns.

    Text columns render NULL as ``null_string``; other columns render NULL as
    ``null_non_string``.  Text containing the separator or a double quote is
    quoted with inner quotes doubled.
    """
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            text = F.coalesce(c, F.lit(null_string))
            needs = text.contains(sep) | text.contains('"') | text.contains("\n") | text.contains("\r")
            fields.append(F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')),
                                                 F.lit('"'))).otherwise(text))
        else:
            fields.append(F.coalesce(c.cast("string"), F.lit(null_non_string)))
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode("overwrite").text(path)
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


__all__ = ["import_table", "import_incremental", "to_cells", "export_delimited",
           "key_ranges", "table_exists"]
