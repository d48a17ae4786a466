"""File sources and sinks: text lines, whole files, CSV, delimited, LIBSVM.

Readers take paths and return DataFrames with declared schemas where the
format has none; writers take a DataFrame and a target path.  Nothing here
collects data to the driver.  Single-file output is opt-in, because it puts
the whole result through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, paths: str | Sequence[str],
               min_partitions: int | None = None) -> DataFrame:
    """One row (``value``) per line of a file, folder or glob; LF, CR LF and CR end lines."""
    df = spark.read.text(paths if isinstance(paths, str) else list(paths))
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One (path, content, size) row per file; content is the whole text."""
    df = spark.read.text(path, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("path"),
                     F.col("value").alias("content"),
                     F.col("_metadata.file_size").alias("size"))


def from_rows(spark: SparkSession, rows, schema: str | T.StructType,
              partitions: int | None = None) -> DataFrame:
    """A DataFrame from literal rows (for small lookups and tests)."""
    df = spark.createDataFrame(list(rows), schema)
    return df.repartition(partitions) if partitions else df


def read_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
             schema: str | T.StructType | None = None, infer: bool = False) -> DataFrame:
    """CSV/TSV with optional header; a declared schema is preferred over inference."""
    reader = spark.read.option("sep", sep).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: str | T.StructType,
                   sep: str = "\t") -> DataFrame:
    """Headerless delimited text with a declared schema; surplus fields are ignored."""
    return (spark.read.schema(schema).option("sep", sep).option("header", False)
            .option("mode", "PERMISSIVE").csv(path))


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """``label index:value ...`` (1-based indices) to a label and a sparse vector."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


#: Stands for NULL while a delimited file is read.  It is no character, so no text holds it.
_NO_VALUE = "\uffff"
#: The column that keeps a line whose fields don't have the declared types.
UNREADABLE = "unreadable_line"


def write_exact(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> str:
    """Write delimited text with a header that ``read_exact`` reads back value for value.

    Text is quoted where it has to be, with quotes inside doubled, and keeps its outer spaces.
    Empty text is written as two quotes and NULL as nothing.
    """
    (df.write.mode(mode).option("sep", sep).option("header", True).option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_exact(spark: SparkSession, path: str, schema: str | T.StructType, sep: str = ",") -> DataFrame:
    """Read what ``write_exact`` wrote, or any file like it, with declared column types.

    Values may hold separators, quotes and line breaks.  A line that doesn't fit the types is kept
    whole in the column ``unreadable_line``, which is NULL for all others.
    """
    typed = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    typed = T.StructType([*typed.fields, T.StructField(UNREADABLE, T.StringType())])
    return (spark.read.schema(typed).option("sep", sep).option("header", True).option("escape", '"').option("nullValue", _NO_VALUE)
            .option("emptyValue", "").option("multiLine", True).option("columnNameOfCorruptRecord", UNREADABLE)
            .option("enforceSchema", False).csv(path))


def write_lines(df: DataFrame, path: str, cols: Sequence[str], sep: str = ", ",
                mode: str = "overwrite") -> str:
    """Format rows as text lines (NULL parts become empty text) and save part files."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.coalesce(F.col(c).cast("string"), F.lit("")))
    df.select(F.concat(*parts).alias("value")).write.mode(mode).text(path)
    return path


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False,
              mode: str = "overwrite") -> str:
    """Export as CSV; ``single_file`` writes one file, and only the write is a single task."""
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).option("header", header).csv(path)
    return path


def document_inventory(spark: SparkSession, path: str, tail: int = 20) -> DataFrame:
    """For each file of a folder: name, size in bytes, line count and last lines."""
    files = read_whole_files(spark, path)
    lines = F.split(F.col("content"), r"\r\n|\r|\n", -1)
    trimmed = F.when(F.col("content").rlike(r"[\r\n]$"),
                     F.slice(lines, F.lit(1), F.size(lines) - 1)).otherwise(lines)
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("size").alias("size_bytes"),
        F.size(trimmed).cast("long").alias("lines"),
        F.slice(trimmed, F.greatest(F.size(trimmed) - tail + 1, F.lit(1)), tail).alias("last_lines"))
