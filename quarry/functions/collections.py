"""Array, set and map column operations (higher-order functions, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def array_summary(col) -> list[Column]:
    """Size, first and last element, sum, extremes, distinct values descending,
    doubled elements and even elements of an integer array."""
    a = _c(col)
    return [
        F.size(a).cast("int").alias("n"),
        F.get(a, 0).alias("first"),
        F.element_at(a, -1).alias("last"),
        F.aggregate(a, F.lit(0).cast("long"), lambda acc, x: acc + x).alias("total"),
        F.array_min(a).alias("smallest"),
        F.array_max(a).alias("largest"),
        F.sort_array(F.array_distinct(a), asc=False).alias("distinct_desc"),
        F.transform(a, lambda x: x * 2).alias("doubled"),
        F.filter(a, lambda x: x % 2 == 0).alias("evens"),
    ]


def array_transform(col) -> list[Column]:
    """Map, filter, flat-map, exists, concatenation, reverse and a stepped range."""
    a = _c(col)
    return [
        F.transform(a, lambda x: x + 1).alias("mapped"),
        F.filter(a, lambda x: x > 1).alias("filtered"),
        F.flatten(F.transform(a, lambda x: F.array(x, x))).alias("flat_mapped"),
        F.exists(a, lambda x: x > 5).alias("any_above_5"),
        F.concat(a, a).alias("concatenated"),
        F.reverse(a).alias("reversed"),
        F.sequence(F.lit(1), F.greatest(F.size(a), F.lit(1)), F.lit(2)).alias("stepped"),
    ]


def array_as_set(a, b) -> list[Column]:
    """Set union of two arrays, and its distinct values in descending order."""
    union = F.array_union(_c(a), _c(b))
    return [union.alias("union"), F.sort_array(F.array_distinct(union), asc=False).alias("desc")]


def map_lookups(col, key: str, default, out_col: str) -> list[Column]:
    """Sorted keys of a map and one lookup that defaults when the key is missing."""
    m = _c(col)
    return [F.array_sort(F.map_keys(m)).alias("types"),
            F.coalesce(F.try_element_at(m, F.lit(key)), F.lit(default)).cast("long").alias(out_col)]


def map_merge(a, b) -> Column:
    """Merge two maps; on a shared key the right side wins (map_concat would throw)."""
    return F.map_zip_with(_c(a), _c(b), lambda k, x, y: F.coalesce(y, x))


def map_operations(a, b, key: str, default) -> list[Column]:
    """Keys and values of map ``a``, a defaulted lookup of ``key``, and ``a`` merged with
    ``b`` where ``b`` wins on shared keys."""
    m = _c(a)
    return [F.array_sort(F.map_keys(m)).alias("keys"), F.map_values(m).alias("values"),
            F.coalesce(F.try_element_at(m, F.lit(key)), F.lit(default)).alias("lookup"),
            map_merge(a, b).alias("merged")]
