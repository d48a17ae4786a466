"""Flight-network queries against their reference SQL, plus BFS edge cases."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.plans import flights as P
from tests.compare import assert_same

CASES = [
    (P.busiest_routes, P.BUSIEST_ROUTES_SQL),
    (P.referenced_airports, P.REFERENCED_AIRPORTS_SQL),
    (P.enriched_trips, P.ENRICHED_TRIPS_SQL),
    (P.airport_degrees, P.AIRPORT_DEGREES_SQL),
    (P.transfer_hubs, P.TRANSFER_HUBS_SQL),
    (P.route_bfs, P.ROUTE_BFS_SQL),
    (P.flight_delay_extent, P.FLIGHT_DELAY_EXTENT_SQL),
    (P.on_time_vs_delayed, P.ON_TIME_VS_DELAYED_SQL),
    (P.route_delay_total, P.ROUTE_DELAY_TOTAL_SQL),
    (P.long_delays_from_origin, P.LONG_DELAYS_FROM_ORIGIN_SQL),
    (P.departure_timestamps, P.DEPARTURE_TIMESTAMPS_SQL),
    (P.airports_in_country_lines, P.AIRPORTS_IN_COUNTRY_LINES_SQL),
    (P.trips_with_origin_state, P.TRIPS_WITH_ORIGIN_STATE_SQL),
    (P.delay_by_departure_hour, P.DELAY_BY_DEPARTURE_HOUR_SQL),
    (P.route_delay_stats, P.ROUTE_DELAY_STATS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, root, query, sql):
    assert_same(query(spark, root), duck, sql)


def _brute_force_paths(edges, src, dst, max_hops):
    """All simple paths up to max_hops, then those of the least length."""
    adj = {}
    for a, b in edges:
        adj.setdefault(a, []).append(b)
    found = []
    stack = [[src]]
    while stack:
        path = stack.pop()
        if path[-1] == dst and len(path) > 1:
            found.append(path)
            continue
        if len(path) - 1 >= max_hops:
            continue
        for nxt in adj.get(path[-1], []):
            if nxt not in path:
                stack.append(path + [nxt])
    if not found:
        return {}
    k = min(len(p) for p in found)
    out = {}
    for p in found:
        if len(p) == k:
            key = ">".join(p)
            out[key] = out.get(key, 0)
    for p in found:
        if len(p) == k:
            trips = 1
            for a, b in zip(p, p[1:]):
                trips *= sum(1 for e in edges if e == (a, b))
            out[">".join(p)] = trips
    return out


@pytest.mark.parametrize("src,dst,hops", [
    ("A", "D", 3), ("A", "D", 2), ("A", "E", 4), ("D", "A", 3), ("A", "A", 2), ("Z", "A", 2),
])
def test_bfs_matches_brute_force(spark, src, dst, hops):
    # parallel edges A->B twice, a cycle B->C->B and two shortest routes to D
    edges = [("A", "B"), ("A", "B"), ("B", "C"), ("C", "B"), ("A", "C"), ("B", "D"),
             ("C", "D"), ("D", "E"), ("E", "A")]
    e = spark.createDataFrame(edges, "src string, dst string").withColumn("delay", F.lit(1))
    v = spark.createDataFrame([(x,) for x in "ABCDE"], "id string")
    got = {r.path: (r.hops, r.trips) for r in G.bfs(G.Graph(v, e), src, dst, hops).collect()}
    if src == dst:
        assert got == {src: (0, 1)}
        return
    want = _brute_force_paths(edges, src, dst, hops)
    assert {k: t for k, (_, t) in got.items()} == want
    for path, (h, _) in got.items():
        assert h == path.count(">")
