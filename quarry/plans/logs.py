"""Web-server log jobs: merging daily files, header removal, common and exclusive
lines, sampling, field parsing, size-based rolling and a per-file inventory.

Sets of log files are chosen by a predicate on ``file_name`` (for example all
files of one day), so no file list passes through the driver.  Header lines
start with 'host' and contain 'bytes'; they are removed wherever they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import ordered as O
from quarry.operators import relational as R
from quarry.functions.scalar import poisson_thresholds
from quarry.session import scratch_path
from quarry.sources.tables import read_table
from quarry.streaming.ingest import roll_by_size

HEADER_START = "host"
HEADER_WORD = "bytes"
# The two daily log sets compared by the log jobs: first day of July, last day of August.
FIRST_DAY = "20160701"
SECOND_DAY = "20160831"
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 0
TAIL_LINES = 20
#: Seconds without a request after which a visit has ended.
SESSION_GAP = 1800
FIELDS = ["host", "logname", "time", "method", "url", "response", "bytes"]


def day_files(day: str) -> Column:
    """Predicate selecting the log files of one day, on every node."""
    return F.col("file_name").endswith(f"_{day}.tsv")


def _logs(spark, root) -> DataFrame:
    return read_table(spark, root, "server_logs")


def header_line() -> Column:
    """True for header lines: they start with the header word and name the bytes field."""
    return R.is_header("line", HEADER_START, HEADER_WORD)


def chosen(files: Column | Sequence[str]) -> Column:
    """The log files meant by a list of their names or by a condition on ``file_name``."""
    return files if isinstance(files, Column) else F.col("file_name").isin(*files)


def _both(a, b) -> tuple[Column, Column]:
    """The two sets of files that a job compares, by default those of the first and the last day."""
    return chosen(day_files(FIRST_DAY) if a is None else a), chosen(day_files(SECOND_DAY) if b is None else b)


def lines_of(logs: DataFrame, files: Column | Sequence[str]) -> DataFrame:
    """The lines of the ``chosen`` log files, as ``value``."""
    return logs.where(chosen(files)).select(F.col("line").alias("value"))


def merged_clean(logs: DataFrame, a: Column, b: Column) -> DataFrame:
    """Bag union of the lines of both sets (a file in both counts twice), headers removed."""
    both = R.union_all(lines_of(logs, a), lines_of(logs, b))
    return R.drop_header(both, "value", HEADER_START, HEADER_WORD)


def common_entries(logs: DataFrame, a: Column, b: Column, by: str = "line") -> DataFrame:
    """Distinct non-header lines (or hosts) present in both sets."""
    la = R.drop_header(lines_of(logs, a), "value", HEADER_START, HEADER_WORD)
    lb = R.drop_header(lines_of(logs, b), "value", HEADER_START, HEADER_WORD)
    if by == "host":
        la = la.select(F.substring_index("value", "\t", 1).alias("value"))
        lb = lb.select(F.substring_index("value", "\t", 1).alias("value"))
    elif by != "line":
        raise ValueError("by must be 'line' or 'host'")
    return R.intersect(la, lb)


def log_merge_clean(spark: SparkSession, root: str, a: Column | Sequence[str] | None = None, b: Column | Sequence[str] | None = None,
                    output: str | None = None) -> DataFrame:
    """Whole log job: clean combined lines, a 10% sample with replacement and the common lines.

    Three text outputs are written under ``output``: ``all``, ``sample`` and
    ``common``.  The clean combined lines are returned.
    """
    logs = _logs(spark, root)
    a, b = _both(a, b)
    output = output or scratch_path(spark, "log_merge")
    keyed = R.union_all(logs.where(a).withColumn("_q_set", F.lit("a")),
                        logs.where(b).withColumn("_q_set", F.lit("b")))
    clean = keyed.where(~header_line())
    clean.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{output}/all")
    sample = R.sample_with_replacement(keyed, SAMPLE_FRACTION, SAMPLE_SEED,
                                       key=["_q_set", "file_name", "line_no"])
    sample.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{output}/sample")
    common_entries(logs, a, b).write.mode("overwrite").text(f"{output}/common")
    return clean.select(F.col("line").alias("value"))


def common_log_entries(spark: SparkSession, root: str, by: str = "line", a: Column | Sequence[str] | None = None,
                       b: Column | Sequence[str] | None = None) -> DataFrame:
    """Distinct lines (or hosts) present in both sets of log files."""
    return common_entries(_logs(spark, root), *_both(a, b), by)


def log_lines_only_in_first(spark: SparkSession, root: str, a: Column | Sequence[str] | None = None,
                            b: Column | Sequence[str] | None = None) -> DataFrame:
    """Lines of the first set of log files that never occur in the second, repeats kept."""
    logs = _logs(spark, root)
    first, second = _both(a, b)
    return R.subtract(lines_of(logs, first), lines_of(logs, second))


def log_sample_with_replacement(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                                seed: int = SAMPLE_SEED) -> DataFrame:
    """Each line appears Poisson(fraction) times, drawn from a hash of its file and line number."""
    logs = _logs(spark, root)
    return R.sample_with_replacement(logs, fraction, seed, key=["file_name", "line_no"]).select(
        F.col("line").alias("value"))


#: Seconds since 1970 from year 1 to the end of year 9999; other times are unreadable.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_fields(logs: DataFrame) -> DataFrame:
    """Split non-header lines on tabs into typed fields; bad or missing fields give NULL."""
    parts = F.split(F.col("line"), "\t", -1)
    seconds = F.get(parts, 2).try_cast("long")
    time = F.when(seconds.between(*EPOCH_RANGE), seconds)
    return logs.where(~header_line()).select(
        "file_name", "line_no",
        F.get(parts, 0).alias("host"), F.get(parts, 1).alias("logname"),
        time.alias("time"), F.timestamp_seconds(time).alias("event_time"),
        F.get(parts, 3).alias("method"), F.get(parts, 4).alias("url"),
        F.get(parts, 5).try_cast("int").alias("response"),
        F.get(parts, 6).try_cast("long").alias("bytes"))


def request_fields(lines: DataFrame) -> DataFrame:
    """``lines`` (with a column ``line``) with the typed ``request`` in each, NULL where a line is malformed.

    A request has exactly seven fields; its time and response are digits only, and so are its
    bytes unless they are '-', which gives NULL.
    """
    part = lambda i: F.get(F.split("line", "\t", -1), F.lit(i))
    digits = lambda i, kind: F.when(part(i).rlike(r"^[0-9]+\z"), part(i).try_cast(kind))
    seconds = digits(2, "long")
    event_time = F.when(seconds <= EPOCH_RANGE[1], F.timestamp_seconds(seconds))
    fields = F.struct(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).alias("day"), part(0).alias("host"),
                      part(1).alias("logname"), event_time.alias("event_time"), part(3).alias("method"), part(4).alias("url"),
                      digits(5, "int").alias("response"), digits(6, "long").alias("bytes"))
    well_formed = (F.size(F.split("line", "\t", -1)) == len(FIELDS)) & event_time.isNotNull() & digits(5, "int").isNotNull() & (
        digits(6, "long").isNotNull() | (part(6) == "-"))
    return lines.withColumn("request", F.when(well_formed, fields))


def sessions(logs: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Visits of each host: requests of which none comes more than ``gap`` seconds after the one before.

    Requests in the same stretch of ``gap`` seconds always belong together.  They are summed per
    host and stretch before the shuffle, so a host with a large share of all lines arrives as
    a few rows from each task; then only neighbouring stretches are compared.
    """
    parts = F.split(F.col("line"), "\t", -1)
    digits = lambda i: F.when(F.get(parts, F.lit(i)).rlike(r"^[0-9]+\z"), F.get(parts, F.lit(i)).try_cast("long"))
    requests = logs.where(~header_line()).select(parts[0].alias("host"), digits(2).alias("time"), digits(6).alias("bytes")).where(
        F.col("time") <= EPOCH_RANGE[1])
    stretches = requests.groupBy("host", F.floor(F.col("time") / gap).alias("stretch")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))
    in_order = Window.partitionBy("host").orderBy("stretch")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    numbered = stretches.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("host", "session").agg(
        F.timestamp_seconds(F.min("first")).alias("started_at"), F.timestamp_seconds(F.max("last")).alias("ended_at"),
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")).drop("session")


def log_sessions(spark: SparkSession, root: str, gap: int = SESSION_GAP) -> DataFrame:
    """Visits of each host over all log files, with their length, requests and bytes."""
    return sessions(_logs(spark, root), gap)


def log_fields_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every non-header log line."""
    return parse_fields(_logs(spark, root))


def log_size_segments(spark: SparkSession, root: str, max_bytes: int = 524_288,
                      output: str | None = None) -> DataFrame:
    """Segment of every line when output rolls every ``max_bytes`` bytes; segments are written."""
    logs = _logs(spark, root)
    output = output or scratch_path(spark, "log_segments")
    rolled = roll_by_size(logs, "line", ["file_name", "line_no"], output, max_bytes)
    return rolled.select("file_name", "line_no", "segment")


def file_inventory(logs: DataFrame, tail: int = TAIL_LINES) -> DataFrame:
    """Per file: size in bytes (UTF-8 length + 1 per line), line count and last lines."""
    sizes = logs.groupBy("file_name").agg(
        F.sum(F.octet_length("line") + 1).cast("long").alias("size_bytes"),
        F.count(F.lit(1)).alias("lines"))
    last = O.top_n_per_group(logs, ["file_name"], [F.col("line_no").desc()], tail, "_q_r")
    tails = last.groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_q_t"))
    return sizes.join(tails, "file_name").select(
        "file_name", "size_bytes", "lines", F.transform("_q_t", lambda e: e["line"]).alias("last_lines"))


def log_file_inventory(spark: SparkSession, root: str, tail: int = TAIL_LINES) -> DataFrame:
    """Name, size in bytes, line count and last lines of every log file."""
    return file_inventory(_logs(spark, root), tail)


def log_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Requests, distinct hosts and bytes served per hour of the request time.

    Lines whose time does not parse fall under a NULL hour; missing byte
    counts ('-') add nothing to the total.
    """
    fields = parse_fields(_logs(spark, root))
    hour = F.timestamp_seconds(F.floor(F.col("time") / 3600) * 3600)
    return fields.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("host").alias("hosts"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))


def log_response_codes(spark: SparkSession, root: str) -> DataFrame:
    """Requests and bytes served per log day and response code (unreadable codes under NULL)."""
    fields = parse_fields(_logs(spark, root))
    day = F.regexp_extract("file_name", r"_([0-9]{8})\.tsv$", 1)
    return fields.groupBy(day.alias("day"), "response").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))


# ------------------------------------------------------------ reference SQL

_A = f"file_name LIKE '%\\_{FIRST_DAY}.tsv' ESCAPE '\\'"
_B = f"file_name LIKE '%\\_{SECOND_DAY}.tsv' ESCAPE '\\'"
_NOT_HEADER = "NOT (starts_with(line, 'host') AND contains(line, 'bytes'))"

LOG_MERGE_CLEAN_SQL = f"""
    SELECT line AS value FROM server_logs WHERE {_A} AND {_NOT_HEADER}
    UNION ALL SELECT line FROM server_logs WHERE {_B} AND {_NOT_HEADER}
"""

COMMON_LOG_ENTRIES_SQL = f"""
    SELECT line AS value FROM server_logs WHERE {_A} AND {_NOT_HEADER}
    INTERSECT SELECT line FROM server_logs WHERE {_B} AND {_NOT_HEADER}
"""

LOG_LINES_ONLY_IN_FIRST_SQL = f"""
    SELECT line AS value FROM server_logs a WHERE {_A}
      AND NOT EXISTS (SELECT 1 FROM server_logs b WHERE {_B} AND b.line = a.line)
"""

_U_SQL = (f"CAST(('0x' || substr(md5('{SAMPLE_SEED}:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 8)) "
          f"AS BIGINT) / 4294967296.0")


def _poisson_case(u: str, mean: float) -> str:
    cuts, top = poisson_thresholds(mean)
    parts = " ".join(f"WHEN {u} < {bound!r} THEN {k}" for bound, k in cuts)
    return f"CASE {parts} ELSE {top} END"


LOG_SAMPLE_WITH_REPLACEMENT_SQL = f"""
    SELECT line AS value FROM (SELECT line, {_poisson_case(_U_SQL, SAMPLE_FRACTION)} AS k FROM server_logs),
           LATERAL (SELECT unnest(range(k))) WHERE k > 0
"""

LOG_FIELDS_PARSE_SQL = f"""
    SELECT file_name, line_no, p[1] AS host, p[2] AS logname, TRY_CAST(p[3] AS BIGINT) AS time,
           to_timestamp(TRY_CAST(p[3] AS BIGINT)) AS event_time, p[4] AS method, p[5] AS url,
           TRY_CAST(p[6] AS INTEGER) AS response, TRY_CAST(p[7] AS BIGINT) AS bytes
    FROM (SELECT file_name, line_no, string_split(line, chr(9)) AS p, line FROM server_logs)
    WHERE {_NOT_HEADER}
"""

LOG_SIZE_SEGMENTS_SQL = """
    SELECT file_name, line_no,
           CAST(floor(coalesce(sum(octet_length(encode(line)) + 1) OVER (ORDER BY file_name, line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / 524288) AS BIGINT) AS segment
    FROM server_logs
"""

LOG_FILE_INVENTORY_SQL = f"""
    SELECT file_name, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS size_bytes,
           CAST(count(*) AS BIGINT) AS lines,
           list(line ORDER BY line_no) FILTER (WHERE r <= {TAIL_LINES}) AS last_lines
    FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no DESC) AS r FROM server_logs)
    GROUP BY file_name
"""

LOG_HOURLY_TRAFFIC_SQL = f"""
    SELECT date_trunc('hour', event_time) AS hour, CAST(count(*) AS BIGINT) AS requests,
           CAST(count(DISTINCT host) AS BIGINT) AS hosts, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
    FROM ({LOG_FIELDS_PARSE_SQL}) GROUP BY 1
"""

LOG_RESPONSE_CODES_SQL = f"""
    SELECT regexp_extract(file_name, '_([0-9]{{8}})\\.tsv$', 1) AS day, response,
           CAST(count(*) AS BIGINT) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
    FROM ({LOG_FIELDS_PARSE_SQL}) GROUP BY 1, 2
"""

LOG_SESSIONS_SQL = f"""
    WITH fields AS (SELECT string_split(line, chr(9)) AS p FROM server_logs WHERE {_NOT_HEADER}),
    requests AS (
        SELECT p[1] AS host, TRY_CAST(p[3] AS BIGINT) AS time,
               CASE WHEN regexp_full_match(p[7], '[0-9]+') THEN TRY_CAST(p[7] AS BIGINT) END AS bytes
        FROM fields WHERE regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS BIGINT) <= {EPOCH_RANGE[1]}),
    marked AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY host ORDER BY time) > {SESSION_GAP}, true) AS starts FROM requests),
    numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY host ORDER BY time) AS n FROM marked)
    SELECT host, to_timestamp(min(time)) AS started_at, to_timestamp(max(time)) AS ended_at,
           CAST(count(*) AS BIGINT) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
    FROM numbered GROUP BY host, n
"""

REQUEST_TABLE_SQL = f"""
    WITH lines AS (SELECT DISTINCT line FROM server_logs WHERE {_NOT_HEADER}),
    fields AS (SELECT string_split(line, chr(9)) AS p FROM lines),
    typed AS (SELECT p, TRY_CAST(p[3] AS BIGINT) AS time, TRY_CAST(p[6] AS INTEGER) AS response, TRY_CAST(p[7] AS BIGINT) AS bytes
              FROM fields WHERE len(p) = 7 AND regexp_full_match(p[3], '[0-9]+') AND regexp_full_match(p[6], '[0-9]+')
                AND regexp_full_match(p[7], '[0-9]+|-'))
    SELECT CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS day, p[1] AS host, p[2] AS logname, to_timestamp(time) AS event_time,
           p[4] AS method, p[5] AS url, response, bytes
    FROM typed WHERE time <= {EPOCH_RANGE[1]} AND response IS NOT NULL AND (bytes IS NOT NULL OR p[7] = '-')
"""
