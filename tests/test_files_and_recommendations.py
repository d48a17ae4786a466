"""Delimited files that come back exactly, the report made from them, and film recommendations."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.models import recommender
from quarry.models.recommender import recommend
from quarry.plans import flight_files, recommendations
from quarry.sources.files import read_exact, write_exact
from tests.compare import assert_same

TEXTS = [None, "", '"', "a,b", 'x"y,"', " lead ", "two\nlines\r\nand\rmore", "\\", "\\N", "null", "é\t|", "#c", "a\\", '""', "'", "\t", ","]


def test_delimited_files_come_back_exactly(spark, tmp_path):
    rows = [(i, t, x) for i, (t, x) in enumerate(zip(TEXTS, [None, 0.1, 1e300, -0.0, 5e-324] * 4))]
    for name, sep in (("comma", ","), ("tab", "\t")):
        path = write_exact(spark.createDataFrame(rows, "i int, t string, x double"), str(tmp_path / name), sep)
        got = read_exact(spark, path, "i int, t string, x double", sep).orderBy("i").collect()
        assert [tuple(r) for r in got] == [(*r, None) for r in rows]


def test_flight_report_matches_reference(spark, duck, root):
    assert_same(flight_files.flight_file_report(spark, root), duck, flight_files.FLIGHT_FILE_REPORT_SQL)


def test_flight_report_from_given_files_sets_bad_lines_aside(spark, root, tmp_path):
    # Made-up departures with damaged lines, only for this test.
    (tmp_path / "flights.csv").write_text(
        'date,delay,distance,origin,destination\n01011245,5,10,"A,1",B\n1011245,,10,"A,1",B\n02291200,5,10,"A,1",B\n03011200,late,10,"A,1",B\n03011200,-1,10,Z,B\n')
    (tmp_path / "airports.tsv").write_text('city\tstate\tcountry\tiata\tlatitude\tlongitude\nX\t""\tUSA\tA,1\t1.5\t\nY\tWA\tUSA\tA,1\t\t2\n')
    output = str(tmp_path / "out")
    report = flight_files.flight_file_report(spark, root, str(tmp_path / "flights.csv"), str(tmp_path / "airports.tsv"), output)
    assert sorted(map(tuple, report.collect())) == [("", 1, 2, 1, 5.0), ("WA", 1, 2, 1, 5.0)]
    aside = spark.read.parquet(f"{output}/quarantine").orderBy("date").collect()
    assert [r.unreadable_line for r in aside] == [None, '03011200,late,10,"A,1",B'] and aside[0].date == "02291200"


def test_recommendations_are_new_films_and_hit_held_out_ratings(spark, duck, root, tmp_path):
    films = recommendations.movie_recommendations(spark, root, output=str(tmp_path / "out"))
    duck.register("recommended", films.toPandas())
    duck.execute("""CREATE OR REPLACE TEMP TABLE rating_events AS SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY epoch_s NULLS FIRST, movie_id, rating) > 10 AS training FROM movie_ratings""")
    one = lambda sql: duck.sql(sql).fetchall()[0][0]
    users = one("SELECT count(DISTINCT user_id) FROM rating_events WHERE training")
    assert one("SELECT count(*) FROM recommended") == 10 * users
    assert one("SELECT count(*) FROM recommended r JOIN rating_events e USING (user_id, movie_id) WHERE e.training") == 0
    assert one("SELECT count(*) FROM recommended WHERE movie_id NOT IN (SELECT movie_id FROM movie_titles)") == 0
    hits = "SELECT count(*) FROM {} r WHERE EXISTS (SELECT 1 FROM rating_events e WHERE NOT training AND e.user_id = r.user_id AND e.movie_id = r.movie_id)"
    duck.execute("""CREATE OR REPLACE TEMP TABLE popular AS SELECT user_id, movie_id FROM (
        SELECT u.user_id, p.movie_id, row_number() OVER (PARTITION BY u.user_id ORDER BY n DESC, p.movie_id) AS k
        FROM (SELECT DISTINCT user_id FROM rating_events WHERE training) u,
             (SELECT movie_id, count(*) AS n FROM rating_events WHERE training AND movie_id IN (SELECT movie_id FROM movie_titles) GROUP BY 1) p
        WHERE NOT EXISTS (SELECT 1 FROM rating_events e WHERE training AND e.user_id = u.user_id AND e.movie_id = p.movie_id)) WHERE k <= 10""")
    found = one(hits.format("recommended"))
    assert 2 * found >= one(hits.format("popular"))
    assert abs(spark.read.json(str(tmp_path / "out/hits")).first()[0] - found / (10 * users)) < 1e-9


def test_few_items_are_all_recommended_over_several_blocks(spark, monkeypatch):
    from quarry.models import recommender

    rows = [(u, i) for u in range(8) for i in range(6) if (u + i) % 3 or u == i] * 2
    choices = spark.createDataFrame(rows, "u bigint, i bigint")
    offered = spark.range(5).select(F.col("id").alias("i"))
    whole = sorted(map(tuple, recommend(choices, "u", "i", offered, 10).select("user", "rank", "item").collect()))
    assert {(u, i) for u, _, i in whole} == {(u, i) for u in range(8) for i in range(5)} - set(rows)
    monkeypatch.setattr(recommender, "ITEM_BLOCK", 2)
    assert sorted(map(tuple, recommend(choices, "u", "i", offered, 10).select("user", "rank", "item").collect())) == whole


def test_recommendations_take_long_ids_and_any_block_size(spark, monkeypatch):
    # made-up choices: users of two tastes, with ids beyond 32 bits
    far = 1 << 40
    rows = [(far + u, far + 2 * i + u % 2) for u in range(40) for i in range(12) if (u * 7 + i * 5) % 4]
    choices = spark.createDataFrame(rows, "user long, item long")
    offered = choices.select("item").distinct()
    whole = recommender.recommend(choices, "user", "item", offered, 3, rank=4, rounds=3).collect()
    assert {r.user for r in whole} == {u for u, _ in rows}
    assert not {(r.user, r.item) for r in whole} & set(rows)
    monkeypatch.setattr(recommender, "ITEM_BLOCK", 9)
    monkeypatch.setattr(recommender, "ITEM_STEP", 4)
    parts = recommender.recommend(choices, "user", "item", offered, 3, rank=4, rounds=3).collect()
    scores = {(r.user, r["rank"]): r.score for r in whole}
    assert {(r.user, r["rank"]) for r in parts} == set(scores)
    assert all(abs(scores[r.user, r["rank"]] - r.score) < 1e-4 for r in parts)
