"""Makerspace survey jobs: postcode prefix to region through a small lookup.

The region lookup has one row per postcode area, a bounded domain; when an
area is listed twice, the later line wins.  It is deduplicated, its size is
checked, and it is broadcast to every task once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import postcode_prefix
from quarry.operators import relational as R
from quarry.session import scratch_path
from quarry.sources.files import read_exact, write_exact
from quarry.sources.tables import read_table, table_schema

UNKNOWN = "Unknown"


def region_per_response(survey: DataFrame, regions: DataFrame) -> DataFrame:
    """Every response with a postcode, with its prefix and region (Unknown when unlisted)."""
    with_prefix = survey.withColumn("prefix", postcode_prefix("postcode")).where(
        F.col("prefix").isNotNull())
    return R.lookup(with_prefix, regions, key="prefix", value="region", on="prefix",
                    default=UNKNOWN, order_by="line_no")


def read_survey(spark: SparkSession, path: str) -> DataFrame:
    """Read a survey export: CSV with a header line (skipped) or a parquet table."""
    if path.endswith(".csv"):
        return read_exact(spark, path, table_schema("makerspaces"))
    return spark.read.schema(table_schema("makerspaces")).parquet(path)


def sites_per_region(spark: SparkSession, root: str, output: str | None = None, source: str | None = None) -> DataFrame:
    """Whole makerspace job: read the survey file with its header and write the responses per region.

    ``source`` is the survey file; where none is given, it is first written from the table below ``root``.
    """
    source = source or write_exact(read_table(spark, root, "makerspaces"), scratch_path(spark, "survey") + ".csv")
    output = output or scratch_path(spark, "sites-per-region")
    survey = read_survey(spark, source)
    regions = read_table(spark, root, "postcode_regions")
    counts = (region_per_response(survey, regions).groupBy("region")
              .agg(F.count(F.lit(1)).alias("sites")))
    counts.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def postcode_region_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every makerspace response with a postcode, with its prefix and region."""
    survey = read_table(spark, root, "makerspaces")
    regions = read_table(spark, root, "postcode_regions")
    return region_per_response(survey, regions).select(
        "submitted_at", "space_name", "postcode", "prefix", "region")


def members_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Responses, total members and mean founding year per region (unknown values ignored)."""
    survey = read_table(spark, root, "makerspaces")
    regions = read_table(spark, root, "postcode_regions")
    return region_per_response(survey, regions).groupBy("region").agg(
        F.count(F.lit(1)).alias("sites"),
        F.coalesce(F.sum("members"), F.lit(0)).cast("long").alias("members"),
        F.avg("founded_year").alias("mean_founded_year"))


# ------------------------------------------------------------ reference SQL

_REGION_ROWS_SQL = """
    WITH m AS (SELECT *, split_part(postcode, ' ', 1) AS prefix FROM makerspaces
               WHERE postcode IS NOT NULL AND postcode <> ''),
    r AS (SELECT prefix, arg_max(region, line_no) AS region FROM postcode_regions GROUP BY prefix)
    SELECT m.submitted_at, m.space_name, m.postcode, m.prefix, coalesce(r.region, 'Unknown') AS region
    FROM m LEFT JOIN r ON r.prefix = m.prefix
"""

SITES_PER_REGION_SQL = f"""
    SELECT region, CAST(count(*) AS BIGINT) AS sites FROM ({_REGION_ROWS_SQL}) GROUP BY region
"""

POSTCODE_REGION_LOOKUP_SQL = _REGION_ROWS_SQL

MEMBERS_PER_REGION_SQL = """
    WITH m AS (SELECT *, split_part(postcode, ' ', 1) AS prefix FROM makerspaces
               WHERE postcode IS NOT NULL AND postcode <> ''),
    r AS (SELECT prefix, arg_max(region, line_no) AS region FROM postcode_regions GROUP BY prefix)
    SELECT coalesce(r.region, 'Unknown') AS region, CAST(count(*) AS BIGINT) AS sites,
           CAST(coalesce(sum(m.members), 0) AS BIGINT) AS members, avg(m.founded_year) AS mean_founded_year
    FROM m LEFT JOIN r ON r.prefix = m.prefix GROUP BY 1
"""
