"""Streaming ingestion of log files and size-based output rolling.

``spool_ingest`` watches a landing folder: every new file's lines are copied
once to uncompressed text output, at most ``max_files`` files per batch, with
progress kept in a checkpoint so a restart picks up only unprocessed files.
The file sink commits each batch atomically through its metadata log, so a
retried batch never duplicates lines.

``log_stream`` passes a line stream to an inspection sink (console or
in-memory); it is meant for looking at a stream, not for storing it.

``roll_by_size`` assigns lines to fixed-size byte segments in file order and
writes each segment as its own output folder; ``roll_stream_by_size`` does the
same for a stream of arriving files, carrying the byte count across batches
in a small ledger so that retried batches stay exactly-once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.ordered import running_sums
from quarry.session import path_exists

SEGMENT_BYTES = 524_288


def line_stream(spark: SparkSession, src: str, max_files: int | None = None) -> DataFrame:
    """A stream of text lines (``value``) from new files under ``src``, oldest first."""
    reader = (spark.readStream.format("text").option("recursiveFileLookup", "true")
              .option("latestFirst", "false"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(src)


def spool_ingest(spark: SparkSession, src: str, dst: str, checkpoint: str,
                 max_files: int | None = 1, wait: bool = True) -> StreamingQuery:
    """Copy each newly arrived file's lines once to text files under ``dst``.

    Runs as an ``availableNow`` trigger: it processes what has arrived, in
    batches of at most ``max_files`` files, then stops.  Running it again with
    the same checkpoint takes only files that arrived since.
    """
    query = (line_stream(spark, src, max_files).writeStream.format("text")
             .option("path", dst).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def log_stream(stream: DataFrame, sink: str = "memory", name: str = "log_lines",
               checkpoint: str | None = None) -> StreamingQuery:
    """Send a line stream to an inspection sink: ``memory`` (a queryable table) or ``console``."""
    writer = stream.writeStream.format(sink).outputMode("append")
    if sink == "memory":
        writer = writer.queryName(name)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def size_segments(df: DataFrame, line_col: str, order_by: list[str | Column],
                  max_bytes: int = SEGMENT_BYTES, segment_col: str = "segment",
                  offset: int = 0) -> DataFrame:
    """segment = floor((offset + bytes of all earlier lines, UTF-8 length + 1) / max_bytes).

    A segment starts once the previous one reaches ``max_bytes``, so it
    overshoots by less than one line.  ``offset`` counts bytes already written
    before these rows.  The running byte count uses range buckets and
    broadcast offsets, never a single-task window.
    """
    size = F.octet_length(F.col(line_col)).cast("long") + 1
    with_before = running_sums(df, order_by, {"_q_before": size}, inclusive=False)
    before = F.col("_q_before") + F.lit(int(offset))
    return with_before.withColumn(
        segment_col, F.floor(before / F.lit(max_bytes)).cast("long")).drop("_q_before")


def roll_by_size(df: DataFrame, line_col: str, order_by: list[str | Column], path: str,
                 max_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Write each byte segment as its own output folder (``segment=<n>``), lines in order."""
    segmented = size_segments(df, line_col, order_by, max_bytes)
    (segmented.repartition("segment").sortWithinPartitions(*order_by)
     .select("segment", F.col(line_col).alias("value"))
     .write.mode("overwrite").partitionBy("segment").text(path))
    return segmented


def roll_stream_by_size(spark: SparkSession, src: str, dst: str, checkpoint: str,
                        max_bytes: int = SEGMENT_BYTES, max_files: int | None = None,
                        wait: bool = True) -> StreamingQuery:
    """Roll the lines of newly arrived files into byte-size segments, batch by batch.

    Lines are ordered by arrival: batch by batch (the stream takes new files
    oldest modification first), then by file and position inside a batch.  A
    line's segment is floor(bytes of all earlier lines / max_bytes), counting
    every earlier batch: each batch records its byte total in ``dst/_ledger``.  Output lands
    in ``dst/segment=<n>/batch_id=<b>``; a retried batch overwrites exactly its
    own partitions (dynamic partition overwrite), so nothing is duplicated.
    """
    ledger = f"{dst.rstrip('/')}/_ledger"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = 0
        if path_exists(session, ledger):
            earlier = (session.read.parquet(ledger).where(F.col("batch_id") < batch_id)
                       .agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0])
        lines = batch.withColumn("_q_pos", F.monotonically_increasing_id())
        order = ["_q_file", "_q_block", "_q_pos"]
        segmented = size_segments(lines, "value", order, max_bytes, offset=earlier)
        (segmented.withColumn("batch_id", F.lit(batch_id))
         .repartition("segment").sortWithinPartitions(*order)
         .select("value", "segment", "batch_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("segment", "batch_id").text(dst))
        total = lines.agg(F.coalesce(F.sum(F.octet_length("value") + 1), F.lit(0)).cast("long")
                          .alias("bytes"))
        (total.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(ledger))

    stream = line_stream(spark, src, max_files).select(
        "value", F.col("_metadata.file_path").alias("_q_file"),
        F.col("_metadata.file_block_start").alias("_q_block"))
    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query
