"""Flight-network jobs: departures joined to the airport list, as a trip graph.

A trip is a departure whose origin and destination both appear in the
airport list (exact, case-sensitive codes).  A code listed n times matches n
times, and repeated departures stay separate trips.  The airport list is a
small dimension: Spark broadcasts it when its measured size is under the
broadcast threshold and falls back to a shuffle join otherwise, so the hub
that owns a tenth of all departures never becomes a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import aggregates as A
from quarry.operators import graph as G
from quarry.operators import relational as R
from quarry.functions.scalar import packed_timestamp, utc_hour
from quarry.session import scratch_path
from quarry.sources.files import write_lines, read_lines
from quarry.sources.tables import read_table

# Default parameters: the busiest hub and its busiest destination.
HUB = "PLL"
HUB_PARTNER = "SJC"
DEFAULT_COUNTRY = "Canada"


def load(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The departure and airport tables with their declared schemas."""
    return read_table(spark, root, "flight_delays"), read_table(spark, root, "airport_codes")


def enrich_trips(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Trips with origin and destination city and state and a parsed departure time."""
    o = airports.select(F.col("iata").alias("_o_iata"), F.col("city").alias("city_src"),
                        F.col("state").alias("state_src"))
    d = airports.select(F.col("iata").alias("_d_iata"), F.col("city").alias("city_dst"),
                        F.col("state").alias("state_dst"))
    joined = (flights.join(o, flights["origin"] == o["_o_iata"])
              .join(d, flights["destination"] == d["_d_iata"]))
    return joined.select(
        F.col("date").try_cast("int").alias("tripid"),
        packed_timestamp("date").alias("localdate"),
        F.col("delay"), F.col("distance"),
        F.col("origin").alias("src"), F.col("destination").alias("dst"),
        "city_src", "city_dst", "state_src", "state_dst")


def trip_graph(flights: DataFrame, airports: DataFrame) -> G.Graph:
    """Vertices: listed airports used by some departure; edges: one per trip."""
    used = R.referenced(airports, flights, "iata", ["origin", "destination"])
    vertices = used.select(F.col("iata").alias("id"), "city", "state", "country")
    edges = enrich_trips(flights, airports).select(
        "tripid", "delay", "src", "dst", "city_dst", "state_dst")
    return G.build_graph(vertices, edges)


# ------------------------------------------------------------------ queries

def busiest_routes(spark: SparkSession, root: str, k: int = 20,
                   output: str | None = None) -> DataFrame:
    """Whole flight-network job: the ``k`` busiest direct routes, written as output.

    Reads both inputs with declared types, keeps the airports some trip uses,
    builds the trip graph and ranks routes by trips with a known delay.  The
    ranked routes are written as parquet to ``output`` (a fresh folder under
    the shared checkpoint folder by default) and read back.
    """
    flights, airports = load(spark, root)
    graph = trip_graph(flights, airports)
    ranked = G.top_routes(graph, k)
    output = output or scratch_path(spark, "busiest_routes")
    ranked.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output).select(
        F.col("rank").cast("int"), "src", "dst", F.col("trips").cast("long"))


def referenced_airports(spark: SparkSession, root: str) -> DataFrame:
    """Airport rows whose code is the origin or destination of some departure."""
    flights, airports = load(spark, root)
    return R.referenced(airports, flights, "iata", ["origin", "destination"])


def enriched_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with origin and destination city and state and its parsed departure time."""
    flights, airports = load(spark, root)
    return enrich_trips(flights, airports)


def airport_degrees(spark: SparkSession, root: str) -> DataFrame:
    """In- and out-degree of every airport of the trip graph, parallel trips counted."""
    flights, airports = load(spark, root)
    return G.degrees(trip_graph(flights, airports))


def transfer_hubs(spark: SparkSession, root: str, lo: float = 0.9, hi: float = 1.1,
                  k: int = 10) -> DataFrame:
    """The ten airports with the lowest in/out trip ratio between 0.9 and 1.1, with city."""
    flights, airports = load(spark, root)
    graph = trip_graph(flights, airports)
    return G.transfer_hubs(graph, airports, lo, hi, k)


def route_bfs(spark: SparkSession, root: str, from_code: str = HUB,
              to_code: str = HUB_PARTNER, max_hops: int = 1) -> DataFrame:
    """Shortest directed routes between two airports within a hop limit, with trip counts."""
    flights, airports = load(spark, root)
    return G.bfs(trip_graph(flights, airports), from_code, to_code, max_hops)


def flight_delay_extent(spark: SparkSession, root: str) -> DataFrame:
    """Airports used, trips, and the largest, smallest and mean delay of the trips."""
    flights, airports = load(spark, root)
    graph = trip_graph(flights, airports)
    airports_used = graph.vertices.agg(F.countDistinct("id").alias("airports"))
    stats = graph.edges.agg(F.count(F.lit(1)).alias("trips"),
                            F.max("delay").alias("max_delay"),
                            F.min("delay").alias("min_delay"),
                            F.avg("delay").alias("mean_delay"))
    return airports_used.crossJoin(stats)


def on_time_vs_delayed(spark: SparkSession, root: str) -> DataFrame:
    """Trips leaving on time or early against trips leaving late (unknown delays in neither)."""
    flights, airports = load(spark, root)
    edges = trip_graph(flights, airports).edges
    return A.count_where(edges, {"on_time": F.col("delay") <= 0, "delayed": F.col("delay") > 0})


def route_delay_total(spark: SparkSession, root: str, origin: str = HUB,
                      destination: str = HUB_PARTNER) -> DataFrame:
    """Departures and total delay between one origin and one destination."""
    flights = read_table(spark, root, "flight_delays")
    return A.route_total(flights, "origin", "destination", "delay", origin, destination)


def long_delays_from_origin(spark: SparkSession, root: str, origin: str = HUB,
                            min_delay: int = 100) -> DataFrame:
    """Every trip from one airport that left more than ``min_delay`` minutes late."""
    flights, airports = load(spark, root)
    edges = trip_graph(flights, airports).edges
    return edges.where((F.col("src") == origin) & (F.col("delay") > min_delay)).select(
        "tripid", "delay", "src", "dst", "city_dst", "state_dst")


def departure_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every departure with its packed MMddHHmm text parsed to a 2014 timestamp."""
    flights = read_table(spark, root, "flight_delays")
    return flights.withColumn("departure", packed_timestamp("date"))


def airports_in_country_lines(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY,
                              output: str | None = None) -> DataFrame:
    """Airports of one country written as 'city, state, country' text lines, read back."""
    airports = read_table(spark, root, "airport_codes")
    chosen = airports.where(F.col("country") == country)
    output = output or scratch_path(spark, "airport_lines")
    write_lines(chosen, output, ["city", "state", "country"], sep=", ")
    return read_lines(spark, output).select("value")


def trips_with_origin_state(spark: SparkSession, root: str) -> DataFrame:
    """Each departure paired with the state of every listing of its origin airport."""
    flights, airports = load(spark, root)
    a = airports.select(F.col("iata").alias("_q_iata"), "state")
    return flights.join(a, flights["origin"] == a["_q_iata"]).select("origin", "date", "state")


def delay_by_departure_hour(spark: SparkSession, root: str) -> DataFrame:
    """Trips, delayed trips and mean delay per hour of the scheduled departure.

    Departures whose packed time is no valid 2014 minute fall under a NULL hour.
    """
    flights, airports = load(spark, root)
    edges = enrich_trips(flights, airports)
    return edges.groupBy(utc_hour("localdate").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("delay") > 0).alias("delayed"),
        F.avg("delay").alias("mean_delay"))


def route_delay_stats(spark: SparkSession, root: str, late_after: int = 15) -> DataFrame:
    """Per directed route: trips, trips with a known delay, mean delay and the share of
    known delays above ``late_after`` minutes."""
    flights, airports = load(spark, root)
    edges = enrich_trips(flights, airports)
    known = F.col("delay").isNotNull()
    return edges.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("delay").alias("timed"),
        F.avg("delay").alias("mean_delay"),
        F.try_divide(F.count_if(known & (F.col("delay") > late_after)).cast("double"),
                     F.count("delay")).alias("late_share"))


# ------------------------------------------------------------ reference SQL

TRIPS_SQL = """
    SELECT TRY_CAST(f.date AS INTEGER) AS tripid,
           CASE WHEN regexp_full_match(f.date, '[0-9]{1,8}')
                THEN try_strptime('2014' || lpad(f.date, 8, '0'), '%Y%m%d%H%M') END AS localdate,
           f.delay, f.distance, f.origin AS src, f.destination AS dst,
           o.city AS city_src, d.city AS city_dst, o.state AS state_src, d.state AS state_dst
    FROM flight_delays f
    JOIN airport_codes o ON o.iata = f.origin
    JOIN airport_codes d ON d.iata = f.destination
"""

BUSIEST_ROUTES_SQL = f"""
    WITH trips AS ({TRIPS_SQL}),
    routes AS (SELECT src, dst, count(delay) AS trips FROM trips GROUP BY src, dst)
    SELECT CAST(row_number() OVER (ORDER BY trips DESC, src, dst) AS INTEGER) AS rank,
           src, dst, CAST(trips AS BIGINT) AS trips
    FROM routes ORDER BY trips DESC, src, dst LIMIT 20
"""

REFERENCED_AIRPORTS_SQL = """
    SELECT * FROM airport_codes a
    WHERE a.iata IN (SELECT origin FROM flight_delays UNION SELECT destination FROM flight_delays)
"""

ENRICHED_TRIPS_SQL = TRIPS_SQL

AIRPORT_DEGREES_SQL = f"""
    WITH trips AS ({TRIPS_SQL}),
    ends AS (SELECT dst AS id, 1 AS i, 0 AS o FROM trips UNION ALL SELECT src, 0, 1 FROM trips)
    SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree
    FROM ends GROUP BY id
"""

TRANSFER_HUBS_SQL = f"""
    WITH deg AS ({AIRPORT_DEGREES_SQL}),
    r AS (SELECT id, CAST(in_degree AS DOUBLE) / out_degree AS degree_ratio FROM deg
          WHERE in_degree > 0 AND out_degree > 0),
    named AS (SELECT r.id, a.city, r.degree_ratio FROM r JOIN airport_codes a ON a.iata = r.id
              WHERE r.degree_ratio BETWEEN 0.9 AND 1.1)
    SELECT CAST(row_number() OVER (ORDER BY degree_ratio, id, city) AS INTEGER) AS rank,
           id, city, degree_ratio
    FROM named ORDER BY degree_ratio, id, city LIMIT 10
"""

ROUTE_BFS_SQL = f"""
    WITH trips AS ({TRIPS_SQL})
    SELECT src || '>' || dst AS path, 1 AS hops, CAST(count(*) AS BIGINT) AS trips
    FROM trips WHERE src = '{HUB}' AND dst = '{HUB_PARTNER}' GROUP BY src, dst
"""

FLIGHT_DELAY_EXTENT_SQL = f"""
    WITH trips AS ({TRIPS_SQL})
    SELECT (SELECT CAST(count(DISTINCT iata) AS BIGINT) FROM ({REFERENCED_AIRPORTS_SQL})) AS airports,
           CAST(count(*) AS BIGINT) AS trips, max(delay) AS max_delay, min(delay) AS min_delay,
           avg(delay) AS mean_delay
    FROM trips
"""

ON_TIME_VS_DELAYED_SQL = f"""
    WITH trips AS ({TRIPS_SQL})
    SELECT CAST(count(*) FILTER (WHERE delay <= 0) AS BIGINT) AS on_time,
           CAST(count(*) FILTER (WHERE delay > 0) AS BIGINT) AS delayed
    FROM trips
"""

ROUTE_DELAY_TOTAL_SQL = f"""
    SELECT '{HUB}' AS origin, '{HUB_PARTNER}' AS destination,
           CAST(count(*) AS BIGINT) AS departures, CAST(sum(delay) AS BIGINT) AS total_delay
    FROM flight_delays WHERE origin = '{HUB}' AND destination = '{HUB_PARTNER}'
"""

LONG_DELAYS_FROM_ORIGIN_SQL = f"""
    WITH trips AS ({TRIPS_SQL})
    SELECT tripid, delay, src, dst, city_dst, state_dst FROM trips
    WHERE src = '{HUB}' AND delay > 100
"""

DEPARTURE_TIMESTAMPS_SQL = """
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{1,8}')
                   THEN try_strptime('2014' || lpad(date, 8, '0'), '%Y%m%d%H%M') END AS departure
    FROM flight_delays
"""

AIRPORTS_IN_COUNTRY_LINES_SQL = f"""
    SELECT coalesce(city, '') || ', ' || coalesce(state, '') || ', ' || coalesce(country, '') AS value
    FROM airport_codes WHERE country = '{DEFAULT_COUNTRY}'
"""

TRIPS_WITH_ORIGIN_STATE_SQL = """
    SELECT f.origin, f.date, a.state FROM flight_delays f JOIN airport_codes a ON a.iata = f.origin
"""

DELAY_BY_DEPARTURE_HOUR_SQL = f"""
    WITH trips AS ({TRIPS_SQL})
    SELECT hour(localdate) AS hour, CAST(count(*) AS BIGINT) AS trips,
           CAST(count(*) FILTER (WHERE delay > 0) AS BIGINT) AS delayed, avg(delay) AS mean_delay
    FROM trips GROUP BY 1
"""

ROUTE_DELAY_STATS_SQL = f"""
    WITH trips AS ({TRIPS_SQL})
    SELECT src, dst, CAST(count(*) AS BIGINT) AS trips, CAST(count(delay) AS BIGINT) AS timed,
           avg(delay) AS mean_delay,
           CASE WHEN count(delay) > 0 THEN count(*) FILTER (WHERE delay > 15) / count(delay) END AS late_share
    FROM trips GROUP BY src, dst
"""
