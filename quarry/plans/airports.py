"""How airports depend on each other: importance, knock-on delays and routes of several legs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import packed_timestamp
from quarry.operators import graph as G
from quarry.plans.flights import load, trip_graph
from quarry.sources.tables import read_table

#: A departure this many minutes late is badly delayed, and its effects are looked for this long after.
LATE_MINUTES = 100
AFTER_MINUTES = 24 * 60


def airport_pagerank(spark: SparkSession, root: str, reset: float = 0.15) -> DataFrame:
    """PageRank of every airport with a trip; each trip passes on an equal share of its origin's rank."""
    return G.pagerank(trip_graph(*load(spark, root)), reset)


def knock_on_delays(spark: SparkSession, root: str, late: int = LATE_MINUTES, after: int = AFTER_MINUTES) -> DataFrame:
    """Per airport, its late arrivals and the trips, all and late ones, that leave within a day of each.

    A late arrival at minute t is followed by the departures up to t + ``after`` less those up
    to t.  Departures and both kinds of look-up are first summed per airport and minute, then
    one running count answers all look-ups.  No pair of trips is ever formed, and an airport
    has no more rows than its year has minutes.
    """
    trips = read_table(spark, root, "flight_delays").select(
        "origin", "destination", (F.unix_seconds(packed_timestamp("date")) / 60).cast("long").alias("minute"),
        F.coalesce(F.col("delay") > late, F.lit(False)).cast("long").alias("late")).where("minute IS NOT NULL")
    event = lambda airport, minute, trips, late, arrivals, look_up: F.struct(
        F.col(airport).alias("airport"), minute.alias("minute"), F.lit(trips).cast("long").alias("trips"), late.alias("late"),
        F.lit(arrivals).cast("long").alias("arrivals"), F.lit(look_up).cast("long").alias("look_up"))
    minute, none = F.col("minute"), F.lit(0).cast("long")
    departure = event("origin", minute, 1, F.col("late"), 0, 0)
    arrival = F.array(event("destination", minute, 0, none, 1, -1), event("destination", minute + after, 0, none, 0, 1))
    events = trips.select(F.explode(F.when(F.col("late") == 1, F.concat(F.array(departure), arrival)).otherwise(F.array(departure))).alias("e"))
    summed = events.groupBy("e.airport", "e.minute").agg(*[F.sum(f"e.{c}").alias(c) for c in ("trips", "late", "arrivals", "look_up")])
    so_far = Window.partitionBy("airport").orderBy("minute")
    counted = summed.select("airport", "arrivals", "look_up", F.sum("trips").over(so_far).alias("trips"), F.sum("late").over(so_far).alias("late"))
    return counted.groupBy("airport").agg(
        F.sum("arrivals").alias("late_arrivals"), F.sum(F.col("look_up") * F.col("trips")).alias("onward_trips"),
        F.sum(F.col("look_up") * F.col("late")).alias("late_onward_trips")).where("late_arrivals > 0")


def _quiet_start_and_busy_goal(graph: G.Graph) -> tuple[str | None, str | None]:
    """The code that the fewest trips leave, and the other one with the most arrivals, none of them from there."""
    links = graph.edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    first = links.groupBy("src").agg(F.sum("n").alias("n")).orderBy("n", "src").first()
    if first is None:
        return None, None
    arrivals = links.where(F.col("dst") != first["src"]).groupBy("dst").agg(
        F.sum("n").alias("n"), F.max(F.col("src") == first["src"]).alias("direct"))
    goal = arrivals.where("NOT direct").orderBy(F.desc("n"), "dst").first()
    return first["src"], goal and goal["dst"]


def route_bfs_multi_hop(spark: SparkSession, root: str, start: Column | None = None, goal: Column | None = None,
                        max_hops: int = 3) -> DataFrame:
    """Shortest routes from any airport that meets ``start`` to any that meets ``goal``.

    Both are conditions on rows of the airport list.  By default the quietest origin is
    connected with the busiest airport that it has no direct trip to.
    """
    flights, airports = load(spark, root)
    graph = trip_graph(flights, airports)
    if start is None or goal is None:
        quiet, busy = _quiet_start_and_busy_goal(graph)
        start = F.col("iata") == F.lit(quiet) if start is None else start
        goal = F.col("iata") == F.lit(busy) if goal is None else goal
    ids = lambda condition: airports.where(condition).select(F.col("iata").alias("id"))
    return G.shortest_routes(graph, ids(start), ids(goal), max_hops)


KNOCK_ON_DELAYS_SQL = f"""
    WITH trips AS (
        SELECT origin, destination, coalesce(delay > {LATE_MINUTES}, false) AS late,
               try_strptime('2014' || lpad(date, 8, '0'), '%Y%m%d%H%M') AS leaves
        FROM flight_delays),
    ranked AS (SELECT *, row_number() OVER () AS k FROM trips WHERE leaves IS NOT NULL)
    SELECT a.destination AS airport, CAST(count(DISTINCT a.k) AS BIGINT) AS late_arrivals,
           CAST(count(b.k) AS BIGINT) AS onward_trips, CAST(count(b.k) FILTER (WHERE b.late) AS BIGINT) AS late_onward_trips
    FROM ranked a LEFT JOIN ranked b
      ON b.origin = a.destination AND b.leaves > a.leaves AND b.leaves <= a.leaves + INTERVAL {AFTER_MINUTES} MINUTE
    WHERE a.late GROUP BY 1
"""
