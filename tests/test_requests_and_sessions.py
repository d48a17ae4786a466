"""Log visits and the request table: reference SQL, restarts, repeated, late and malformed lines."""

from __future__ import annotations

import datetime as dt

from quarry.plans import logs
from quarry.streaming.requests import read_requests, request_stream
from tests.compare import assert_same

DAY = 1_467_331_200  # 2016-07-01


def line(second: int, host: str = "a.example", size: str = "10") -> str:
    return f"{host}\t-\t{DAY + second}\tGET\t/x\t200\t{size}"


def test_sessions_match_reference(spark, duck, root):
    assert_same(logs.log_sessions(spark, root), duck, logs.LOG_SESSIONS_SQL)


def test_sessions_end_after_more_than_the_gap(spark):
    lines = [line(0), line(0), line(1800, size="-"), line(3601), line(86_399 + 1), line(86_400 + 1800), line(5, "b", "-"), "host\tbytes", "broken", "c\t-\tsoon"]
    table = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no bigint, line string")
    at = lambda s: dt.datetime(2016, 7, 1) + dt.timedelta(seconds=s)
    got = {tuple(r) for r in logs.sessions(table).collect()}
    assert got == {("a.example", at(0), at(1800), 3, 20), ("a.example", at(3601), at(3601), 1, 10),
                   ("a.example", at(86_400), at(88_200), 2, 20), ("b", at(5), at(5), 1, None)}


def test_busy_host_is_summed_before_the_shuffle(spark):
    table = spark.range(0, 100_000, 1, 8).selectExpr("'f' AS file_name", "id AS line_no", f"concat('a\t-\t', {DAY} + id, '\tGET\t/\t200\t1') AS line")
    plan = logs.sessions(table)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange hashpartitioning(host"):]
    assert "partial_min" in plan and "Window" not in below[below.index("partial_"):]
    assert logs.sessions(table).collect()[0].requests == 100_000


def test_request_table_takes_each_line_once_across_runs(spark, tmp_path):
    source, table, quarantine, checkpoint = (str(tmp_path / n) for n in ("in", "table", "bad", "ckpt"))
    run = lambda: request_stream(spark, source, table, quarantine, checkpoint, max_files=1)
    arrive = lambda lines: spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(source)
    seen = lambda: [(str(r.day), r.host, r.response, r.bytes) for r in read_requests(spark, table).collect()]

    arrive(["host\tlogname\tbytes", line(1), line(1), line(2, size="-"), "not a request", line(3) + "\tmore"])
    run()
    first = [("2016-07-01", "a.example", 200, 10), ("2016-07-01", "a.example", 200, None)]
    assert set(seen()) == set(first) and len(seen()) == 2
    run()
    assert len(seen()) == 2
    arrive([line(1), line(-86_400), line(100_000), "not a request"])
    arrive([line(100_000), "a\t-\t1\tGET\t/\t2x\t1", "a\t-\t253402300800\tGET\t/\t200\t1"])
    run()
    assert len(seen()) == 4 and {r[0] for r in seen()} == {"2016-06-30", "2016-07-01", "2016-07-02"}
    bad = sorted(r.value for r in spark.read.text(quarantine).collect())
    assert bad == sorted(["not a request", line(3) + "\tmore", "not a request", "a\t-\t1\tGET\t/\t2x\t1", "a\t-\t253402300800\tGET\t/\t200\t1"])
    run()
    assert len(seen()) == 4


def test_retried_batch_adds_only_what_is_missing(spark, tmp_path):
    from quarry.streaming.requests import add_requests

    table, quarantine = str(tmp_path / "table"), str(tmp_path / "bad")
    lines = lambda *xs: spark.createDataFrame([(x,) for x in xs], "line string")
    add_requests(lines(line(1), "bad"), 5, table, quarantine)
    add_requests(lines(line(1), line(2), "bad"), 5, table, quarantine)
    assert read_requests(spark, table).count() == 2 and spark.read.text(quarantine).count() == 1
