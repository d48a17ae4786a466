"""Directed multigraph analytics on two DataFrames: vertices and edges.

A graph is ``vertices(id, ...)`` plus ``edges(src, dst, ...)``; parallel edges
are kept.  Degrees are one aggregate over exploded endpoints.  Breadth-first
search works on layers of vertices (never on enumerated paths) and only
follows the edges that lie on a shortest route.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import top_k
from quarry.session import discard, stored


@dataclass
class Graph:
    vertices: DataFrame
    edges: DataFrame

    def counts(self) -> DataFrame:
        """One row: number of vertices and number of edges."""
        v = self.vertices.agg(F.count(F.lit(1)).alias("vertices"))
        e = self.edges.agg(F.count(F.lit(1)).alias("edges"))
        return v.crossJoin(e)


def build_graph(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> Graph:
    """Distinct vertices (renamed to ``id``) and one edge per trip."""
    verts = vertices.withColumnRenamed(id_col, "id") if id_col != "id" else vertices
    return Graph(verts.distinct(), edges)


def degrees(graph: Graph) -> DataFrame:
    """In- and out-degree of every endpoint, parallel edges counted.

    Each edge contributes (dst, 1, 0) and (src, 0, 1); one grouping with
    partial aggregation sums them, so a hub costs no hot reducer.
    """
    ends = graph.edges.select(F.explode(F.array(
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
    )).alias("_q_e")).select("_q_e.*")
    return ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"),
                                  F.sum("o").cast("long").alias("out_degree"))


def transfer_hubs(graph: Graph, listings: DataFrame, lo: float = 0.9, hi: float = 1.1,
                  k: int = 10, key: str = "iata", label: str = "city") -> DataFrame:
    """Vertices with both in- and out-edges and in/out ratio in [lo, hi]; the k lowest."""
    deg = degrees(graph).where((F.col("in_degree") > 0) & (F.col("out_degree") > 0))
    ratio = deg.select("id", (F.col("in_degree").cast("double") /
                              F.col("out_degree").cast("double")).alias("degree_ratio"))
    kept = ratio.where(F.col("degree_ratio").between(lo, hi))
    named = kept.join(listings.select(F.col(key).alias("id"), F.col(label).alias("city")), "id")
    ranked = top_k(named, k, [F.col("degree_ratio"), F.col("id"), F.col("city")])
    return ranked.select("rank", "id", "city", "degree_ratio")


def top_routes(graph: Graph, k: int = 20, weight: str = "delay") -> DataFrame:
    """The ``k`` busiest (src, dst) pairs; ``count(weight)`` skips NULL weights."""
    routes = graph.edges.groupBy("src", "dst").agg(F.count(F.col(weight)).alias("trips"))
    ranked = top_k(routes, k, [F.col("trips").desc(), F.col("src"), F.col("dst")])
    return ranked.select("rank", "src", "dst", "trips")


def shortest_routes(graph: Graph, starts: DataFrame, goals: DataFrame, max_hops: int) -> DataFrame:
    """All shortest directed routes from any of ``starts`` to any of ``goals`` (tables with ``id``).

    Output: path (ids joined by '>'), hops, trips (product of the parallel edge counts of its
    legs, i.e. the number of trip-level paths).  Only vertices with an edge take part.  The
    search goes out from all starts at once, one layer per hop, until a layer holds a goal;
    then it keeps, layer by layer backwards, the edges that lead to such a goal.  Paths are
    built along those only, so no more of them exist than the answer has rows.
    """
    spark = graph.edges.sparkSession
    links = stored(graph.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("trips")), "links")
    layers, goals = [starts.select("id").distinct()], goals.select("id").distinct()
    arrived = layers[0].join(goals, "id")
    if not arrived.isEmpty():
        arrived = arrived.join(links.select(F.explode(F.array("src", "dst")).alias("id")), "id", "left_semi")
    while arrived.isEmpty():
        if len(layers) > max_hops or layers[-1].isEmpty():
            return spark.createDataFrame([], "path string, hops int, trips bigint")
        reached = links.join(layers[-1].withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id")).distinct()
        for layer in layers:
            reached = reached.join(layer, "id", "left_anti")
        layers.append(stored(reached, "layer"))
        arrived = layers[-1].join(goals, "id")

    legs = []
    for layer in reversed(layers[:-1]):
        leg = links.join(layer.withColumnRenamed("id", "src"), "src").join(
            arrived.select(F.col("id").alias("dst")), "dst").select("src", "dst", "trips")
        legs.insert(0, stored(leg, "leg") if len(layers) > 2 else leg)
        arrived = legs[0].select(F.col("src").alias("id")).distinct()
    routes = arrived.select(F.col("id").alias("path"), F.col("id").alias("src"), F.lit(1).cast("long").alias("trips"))
    for leg in legs:
        routes = routes.join(leg.withColumnRenamed("trips", "more"), "src").select(
            F.concat_ws(">", "path", "dst").alias("path"), F.col("dst").alias("src"), (F.col("trips") * F.col("more")).alias("trips"))
    return routes.select("path", F.lit(len(legs)).alias("hops"), "trips")


def bfs(graph: Graph, from_id: str, to_id: str, max_hops: int = 1) -> DataFrame:
    """All shortest directed routes from ``from_id`` to ``to_id`` within ``max_hops``."""
    one = lambda name: graph.edges.sparkSession.range(1).select(F.lit(name).alias("id"))
    return shortest_routes(graph, one(from_id), one(to_id), max_hops)


def pagerank(graph: Graph, reset: float = 0.15, tolerance: float = 1e-5) -> DataFrame:
    """(id, pagerank) of every vertex with an edge: reset + (1 - reset) * the shares that arrive.

    A vertex hands its value on in equal shares along its edges; one without outgoing edges hands
    on nothing.  Each round applies these equations to the values of the one before.  A round
    shrinks the total error by (1 - reset) at least, so the total change bounds what is left,
    and rounds end when that is below ``tolerance`` of the smallest possible value.
    """
    links = graph.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("trips"))
    out = links.groupBy("src").agg(F.sum("trips").alias("all"))
    shares = stored(links.join(out, "src").select("src", "dst", (F.col("trips") / F.col("all")).alias("share")), "shares")
    vertices = stored(shares.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), "vertices")
    ranks = stored(vertices.select("id", F.lit(1.0).alias("pagerank"), F.lit(1.0).alias("change")), "ranks")
    while True:
        passed = shares.join(ranks.select(F.col("id").alias("src"), "pagerank"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("pagerank") * F.col("share")).alias("arrived"))
        value = F.lit(reset) + (1 - reset) * F.coalesce("arrived", F.lit(0.0))
        after = stored(ranks.join(passed, "id", "left").select(
            "id", value.alias("pagerank"), F.abs(value - F.col("pagerank")).alias("change")), "ranks")
        discard(ranks)
        ranks = after
        change = ranks.agg(F.sum("change")).first()[0] or 0.0
        if change * (1 - reset) <= tolerance * reset * reset:
            return ranks.select("id", "pagerank")
