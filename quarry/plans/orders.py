"""Order, line item and event jobs: outer and anti joins, yearly maxima, arrays and maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import collections as C
from quarry.operators import aggregates as A
from quarry.operators import relational as R
from quarry.sources.tables import read_table

SAMPLE_USERS = 100
SAMPLE_SEED = 0


def orders_with_items(spark: SparkSession, root: str) -> DataFrame:
    """All orders with their line items; an order without items appears once with NULL items."""
    orders = read_table(spark, root, "orders")
    items = read_table(spark, root, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey",
                                                       "l_quantity")
    joined = orders.join(items, orders["o_orderkey"] == items["l_orderkey"], "left")
    return joined.select("o_orderkey", "o_custkey", "o_orderstatus", "l_linenumber",
                         "l_partkey", "l_quantity")


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    """Orders that have no line item."""
    orders = read_table(spark, root, "orders")
    keys = read_table(spark, root, "lineitem").select(F.col("l_orderkey").alias("o_orderkey"))
    return R.unmatched(orders, keys, "o_orderkey").select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate")


def max_price_by_year(spark: SparkSession, root: str, date_col: str = "o_orderdate",
                      value: str = "o_totalprice") -> DataFrame:
    """Highest value of ``value`` per calendar year of ``date_col``."""
    return A.max_by_year(read_table(spark, root, "orders"), date_col, value)


def order_line_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Per order, its sorted line numbers with element, set and summary operations."""
    items = read_table(spark, root, "lineitem").where(
        F.col("l_orderkey").isNotNull() & F.col("l_linenumber").isNotNull())
    lines = items.groupBy("l_orderkey").agg(
        F.array_sort(F.collect_list("l_linenumber")).alias("lines"))
    return lines.select("l_orderkey", "lines", *C.array_summary("lines"))


def user_event_maps(spark: SparkSession, root: str, key: str = "click", default: int = 0) -> DataFrame:
    """Per user, a map from event type to count, its sorted keys and one defaulted lookup."""
    events = read_table(spark, root, "events").where(
        F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    counts = events.groupBy("user_id", "event_type").agg(F.count(F.lit(1)).alias("n"))
    maps = counts.groupBy("user_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("event_type", "n")))).alias("counts"))
    return maps.select("user_id", "counts", *C.map_lookups("counts", key, default, "clicks"))


def users_take_sample(spark: SparkSession, root: str, n: int = SAMPLE_USERS,
                      seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly ``n`` users (or all, if fewer) chosen by a seeded hash of their id."""
    return R.take_sample(read_table(spark, root, "movie_users"), n, ["user_id"], seed)


# ------------------------------------------------------------ reference SQL

ORDERS_WITH_ITEMS_SQL = """
    SELECT o.o_orderkey, o.o_custkey, o.o_orderstatus, l.l_linenumber, l.l_partkey, l.l_quantity
    FROM orders o LEFT JOIN lineitem l ON l.l_orderkey = o.o_orderkey
"""

ORDERS_WITHOUT_ITEMS_SQL = """
    SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate FROM orders o
    WHERE NOT EXISTS (SELECT 1 FROM lineitem l WHERE l.l_orderkey = o.o_orderkey)
"""

MAX_PRICE_BY_YEAR_SQL = """
    SELECT CAST(year(o_orderdate) AS INTEGER) AS year, max(o_totalprice) AS max_price FROM orders
    WHERE o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL GROUP BY 1
"""

ORDER_LINE_ARRAYS_SQL = """
    WITH g AS (SELECT l_orderkey, list(l_linenumber ORDER BY l_linenumber) AS lines FROM lineitem
               WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL GROUP BY l_orderkey)
    SELECT l_orderkey, lines, CAST(len(lines) AS INTEGER) AS n, lines[1] AS first, lines[-1] AS last,
           CAST(list_sum(lines) AS BIGINT) AS total, list_min(lines) AS smallest, list_max(lines) AS largest,
           list_reverse_sort(list_distinct(lines)) AS distinct_desc,
           list_transform(lines, lambda x: CAST(x * 2 AS INTEGER)) AS doubled,
           list_filter(lines, lambda x: x % 2 = 0) AS evens
    FROM g
"""

USER_EVENT_MAPS_SQL = """
    WITH c AS (SELECT user_id, event_type, count(*) AS n FROM events
               WHERE user_id IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2)
    SELECT user_id, map(list(event_type ORDER BY event_type), list(n ORDER BY event_type)) AS counts,
           list(event_type ORDER BY event_type) AS types,
           CAST(coalesce(max(n) FILTER (WHERE event_type = 'click'), 0) AS BIGINT) AS clicks
    FROM c GROUP BY user_id
"""

USERS_TAKE_SAMPLE_SQL = f"""
    SELECT * FROM movie_users
    ORDER BY CAST(('0x' || substr(md5('{SAMPLE_SEED}:' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT), user_id
    LIMIT {SAMPLE_USERS}
"""
