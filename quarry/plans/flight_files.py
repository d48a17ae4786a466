"""Delay report from delimited files of departures and airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import packed_timestamp
from quarry.plans.flights import load
from quarry.session import scratch_path
from quarry.sources.files import UNREADABLE, read_exact, write_exact
from quarry.sources.tables import table_schema


def set_aside(departures: DataFrame, quarantine: str) -> DataFrame:
    """The departures with a readable time; the others are written to ``quarantine`` unchanged."""
    readable = F.col(UNREADABLE).isNull() & packed_timestamp("date").isNotNull()
    departures.where(~readable).write.parquet(quarantine)
    return departures.where(readable).drop(UNREADABLE)


def delays_by_state(departures: DataFrame, airports: DataFrame) -> DataFrame:
    """Trips, delayed trips and mean delay per state of origin and month; unlisted origins drop out.

    Departures are summed per origin before the airports are joined, so a busy hub is a few rows.
    """
    month = F.substring(F.lpad("date", 8, "0"), 1, 2).cast("int")
    per_origin = departures.groupBy("origin", month.alias("month")).agg(
        F.count("*").alias("trips"), F.count_if(F.col("delay") > 0).alias("delayed"),
        F.sum("delay").alias("minutes"), F.count("delay").alias("known"))
    listed = airports.select(F.col("iata").alias("origin"), "state")
    return per_origin.join(listed, "origin").groupBy("state", "month").agg(
        F.sum("trips").alias("trips"), F.sum("delayed").alias("delayed"),
        F.try_divide(F.sum("minutes"), F.sum("known")).alias("mean_delay"))


def flight_file_report(spark: SparkSession, root: str, departures: str | None = None, airports: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Whole job: read both files, set unreadable departures aside and report delays per state and month.

    ``departures`` is comma-separated and ``airports`` tab-separated, both with a header; where one is
    not given, it is first written from the table below ``root``.  The report and the quarantine
    are written below ``output``.
    """
    output = output or scratch_path(spark, "flight-report")
    flights, listed = load(spark, root)
    departures = departures or write_exact(flights, f"{output}/departures.csv")
    airports = airports or write_exact(listed, f"{output}/airports.tsv", sep="\t")
    readable = set_aside(read_exact(spark, departures, table_schema("flight_delays")), f"{output}/quarantine")
    report = delays_by_state(readable, read_exact(spark, airports, table_schema("airport_codes"), sep="\t"))
    report.write.parquet(f"{output}/report")
    return spark.read.parquet(f"{output}/report")


FLIGHT_FILE_REPORT_SQL = """
    SELECT state, CAST(substr(lpad(date, 8, '0'), 1, 2) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS trips,
           CAST(count(*) FILTER (WHERE delay > 0) AS BIGINT) AS delayed, avg(delay) AS mean_delay
    FROM flight_delays JOIN airport_codes ON origin = iata
    WHERE try_strptime('2014' || lpad(date, 8, '0'), '%Y%m%d%H%M') IS NOT NULL
    GROUP BY 1, 2
"""
