"""Server-log queries against reference SQL, plus streaming restart and sampling laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import logs as L
from quarry.streaming import ingest as S
from tests.compare import assert_same

CASES = [
    (L.log_merge_clean, L.LOG_MERGE_CLEAN_SQL),
    (L.common_log_entries, L.COMMON_LOG_ENTRIES_SQL),
    (L.log_lines_only_in_first, L.LOG_LINES_ONLY_IN_FIRST_SQL),
    (L.log_sample_with_replacement, L.LOG_SAMPLE_WITH_REPLACEMENT_SQL),
    (L.log_fields_parse, L.LOG_FIELDS_PARSE_SQL),
    (L.log_size_segments, L.LOG_SIZE_SEGMENTS_SQL),
    (L.log_file_inventory, L.LOG_FILE_INVENTORY_SQL),
    (L.log_hourly_traffic, L.LOG_HOURLY_TRAFFIC_SQL),
    (L.log_response_codes, L.LOG_RESPONSE_CODES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, root, query, sql):
    assert_same(query(spark, root), duck, sql)


def test_sample_size_law(spark, root):
    n = L._logs(spark, root).count()
    k = L.log_sample_with_replacement(spark, root).count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(0.1 * n) + 1


def test_segments_small_bound(spark):
    # made-up lines of known byte sizes; multi-byte characters count in UTF-8
    rows = [("f1", i, "x" * 9) for i in range(10)] + [("f2", 0, "é" * 5)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {(r.file_name, r.line_no): r.segment
           for r in S.size_segments(df, "line", ["file_name", "line_no"], 25).collect()}
    before = 0
    for f, i, line in sorted(rows):
        assert got[(f, i)] == before // 25
        before += len(line.encode("utf-8")) + 1


def _stage(spark, logs, landing, files):
    for name in files:
        (logs.where(F.col("file_name") == name).orderBy("line_no").select(F.col("line").alias("value"))
         .coalesce(1).write.mode("overwrite").text(os.path.join(landing, name.replace("/", "_"))))


def test_spool_ingest_resumes_without_loss_or_duplicates(spark, root, tmp_path):
    logs = L._logs(spark, root)
    files = sorted(r.file_name for r in logs.select("file_name").distinct().collect())
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    _stage(spark, logs, landing, files[:1])
    S.spool_ingest(spark, landing, out, ckpt, max_files=1)
    _stage(spark, logs, landing, files[1:])
    S.spool_ingest(spark, landing, out, ckpt, max_files=1)
    S.spool_ingest(spark, landing, out, ckpt, max_files=1)
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == sorted(r.line for r in logs.collect())


def test_stream_roll_by_size_matches_batch_segments(spark, tmp_path):
    # made-up log files of known sizes, arriving in two waves
    files = {"a.log": [f"a{i:03d} " + "x" * (i % 7) for i in range(40)],
             "b.log": [f"b{i:03d} " + "é" * (i % 5) for i in range(30)],
             "c.log": [f"c{i:03d}" for i in range(25)]}
    landing, out, ckpt = tmp_path / "in", tmp_path / "out", tmp_path / "ckpt"
    landing.mkdir()
    stamp = 1_700_000_000
    for wave in (["a.log", "b.log"], ["c.log"]):
        for name in wave:
            path = landing / name
            path.write_text("\n".join(files[name]) + "\n", encoding="utf-8")
            stamp += 60
            os.utime(path, (stamp, stamp))
        S.roll_stream_by_size(spark, str(landing), str(out), str(ckpt), max_bytes=100, max_files=1)
    got = sorted((r.value, r.segment) for r in spark.read.text(str(out))
                 .selectExpr("value", "cast(segment as long) segment").collect())
    before, want = 0, []
    for name in ["a.log", "b.log", "c.log"]:
        for line in files[name]:
            want.append((line, before // 100))
            before += len(line.encode("utf-8")) + 1
    assert got == sorted(want)
