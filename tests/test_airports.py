"""Airport jobs against reference SQL and direct computation on small trip graphs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.plans import airports
from tests.compare import assert_same


def random_graph(spark, seed: int, airports_: int, trips: int):
    rng = random.Random(seed)
    edges = [(f"v{rng.randrange(airports_)}", f"v{min(rng.randrange(airports_), rng.randrange(airports_))}") for _ in range(trips)]
    return edges, G.Graph(spark.createDataFrame([(v,) for v in {x for e in edges for x in e}], "id string"),
                          spark.createDataFrame(edges, "src string, dst string"))


def test_knock_on_delays_match_every_pair(spark, duck, root):
    assert_same(airports.knock_on_delays(spark, root), duck, airports.KNOCK_ON_DELAYS_SQL)


def test_knock_on_window_includes_its_ends(spark, tmp_path):
    rows = [("01011200", 101, "A", "B"), ("01011200", 500, "B", "C"), ("01011201", 101, "B", "A"), ("01021200", None, "B", "C"),
            ("01021201", 200, "B", "C"), ("2291200", 200, "B", "B"), ("1011300", 100, "C", "B")]
    spark.createDataFrame([(d, m, 1, o, t) for d, m, o, t in rows], "date string, delay int, distance int, origin string, destination string") \
        .write.parquet(f"{tmp_path}/flight_delays.parquet")
    got = {r.airport: tuple(r)[1:] for r in airports.knock_on_delays(spark, str(tmp_path)).collect()}
    assert got == {"B": (1, 2, 1), "C": (2, 1, 0), "A": (1, 0, 0)}


@pytest.mark.parametrize("seed", [1, 2])
def test_pagerank_solves_its_equations(spark, seed):
    edges, graph = random_graph(spark, seed, 30, 150)
    names = sorted({x for e in edges for x in e})
    shares = np.zeros((len(names), len(names)))
    out = Counter(src for src, _ in edges)
    for src, dst in edges:
        shares[names.index(dst), names.index(src)] += 1 / out[src]
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * shares, np.full(len(names), 0.15))
    got = {r.id: r.pagerank for r in G.pagerank(graph).collect()}
    assert sorted(got) == names
    assert max(abs(got[v] / x - 1) for v, x in zip(names, exact)) < 1e-4
    doubled = G.Graph(graph.vertices, graph.edges.union(graph.edges))
    assert {r.id: pytest.approx(r.pagerank, rel=1e-9) for r in G.pagerank(doubled).collect()} == got


@pytest.mark.parametrize("starts,goals,hops", [("v1 v2", "v3", 3), ("v1", "v1 v9", 2), ("v20 v21", "v22 v23 v24", 4), ("v5", "none", 3), ("v26", "v27", 1)])
def test_shortest_routes_between_sets(spark, starts, goals, hops):
    edges, graph = random_graph(spark, 5, 30, 70)
    trips, used = Counter(edges), {x for e in edges for x in e}
    expected = {}
    for k in range(hops + 1):
        for start, goal in itertools.product(set(starts.split()) & used, set(goals.split()) & used):
            paths = [((start,), 1)]
            for _ in range(k):
                paths = [((*p, dst), n * m) for p, n in paths for (src, dst), m in trips.items() if src == p[-1]]
            expected.update({">".join(p): (k, n) for p, n in paths if p[-1] == goal})
        if expected:
            break
    table = lambda names: spark.createDataFrame([(n,) for n in [*names.split(), names.split()[0]]], "id string")
    got = G.shortest_routes(graph, table(starts), table(goals), hops).collect()
    assert {r.path: (r.hops, r.trips) for r in got} == expected and len(got) == len(expected)


def test_default_route_avoids_a_direct_trip(spark, root):
    rows = airports.route_bfs_multi_hop(spark, root).collect()
    assert rows and len({r.hops for r in rows}) == 1 and rows[0].hops > 1
    state = airports.route_bfs_multi_hop(spark, root, F.col("iata") == "PLL", F.col("iata").isin("PLL", "SJC")).collect()
    assert [tuple(r) for r in state] == [("PLL", 0, 1)]
