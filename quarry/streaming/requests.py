"""Turns arriving log files into a table of requests, each request once.

A retried write repeats a line, maybe in a later file, batch or run.  The table itself says what
is known: each batch looks up its lines in the days that they belong to and appends the others.
There is no watermark, so a line counts however late it arrives, and no state besides the table,
so old days cost nothing.  If a batch fails half way, its retry finds the rows that were written
and adds the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.logs import header_line, request_fields
from quarry.session import discard, path_exists, stored
from quarry.streaming.ingest import line_stream

REQUESTS = ("host string, logname string, event_time timestamp, method string, url string, response int, bytes bigint, "
            "line_key binary, day date")
COLUMNS = ["day", "host", "logname", "event_time", "method", "url", "response", "bytes"]


def read_requests(spark: SparkSession, table: str) -> DataFrame:
    """The request table, without the keys that tell its lines apart."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], REQUESTS).select(*COLUMNS)
    return spark.read.schema(REQUESTS).parquet(table).select(*COLUMNS)


def add_requests(lines: DataFrame, batch_id: int, table: str, quarantine: str) -> None:
    """Append the requests among ``lines`` (line) that ``table`` lacks; malformed lines go to ``quarantine``.

    The table is partitioned by the day of the request, the quarantine by batch, of which a
    retry replaces its own.  Equal lines are told apart by a 128-bit hash.
    """
    spark = lines.sparkSession
    parsed = stored(request_fields(lines.where(~header_line())).withColumn("line_key", F.unhex(F.md5("line"))), "parsed-lines")
    (parsed.where("request IS NULL").select(F.col("line").alias("value"), F.lit(batch_id).alias("batch_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").text(quarantine))
    new = parsed.where("request IS NOT NULL").select("request.*", "line_key").dropDuplicates(["day", "line_key"])
    if path_exists(spark, table):
        days = [row["day"] for row in new.select("day").distinct().collect()]  # no more than the calendar has
        known = spark.read.schema(REQUESTS).parquet(table).where(F.col("day").isin(days)).select("day", "line_key")
        new = new.join(known, ["day", "line_key"], "left_anti")
    new.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(table)
    discard(parsed)


def request_stream(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                   max_files: int | None = None, wait: bool = True) -> StreamingQuery:
    """Take in the log files that have arrived under ``source`` since the last run, then stop.

    ``checkpoint`` remembers which files are done; ``max_files`` bounds those of one batch.
    """
    query = (line_stream(spark, source, max_files).select(F.col("value").alias("line")).writeStream
             .foreachBatch(lambda lines, batch_id: add_requests(lines, batch_id, table, quarantine))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query
