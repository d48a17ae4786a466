"""Column-level helpers: native Spark expressions, no Python per row.

Each helper returns a ``Column`` so it composes inside ``select`` and stays in
whole-stage code generation.  Parsing that can fail uses the ``try_`` family,
because ANSI mode raises on bad input where a NULL is wanted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- hashing

def uniform_hash(seed: int, *keys: str | Column) -> Column:
    """A uniform value in [0, 1) from the first 8 hex digits of md5(seed:key...).

    It depends only on the seed and the key values, never on partitioning,
    which makes sampling and splitting reproducible and checkable in SQL.
    """
    parts = [F.lit(str(seed))] + [_c(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def poisson_thresholds(mean: float, tail: float = 1e-15) -> tuple[list[tuple[float, int]], int]:
    """Cumulative Poisson(``mean``) probabilities as (bound, k) cut points.

    A uniform value below the first bound maps to 0, below the next to 1, and
    so on; values past the last bound map to the returned top count.
    """
    if mean > 700:
        raise ValueError("a Poisson mean above 700 has no exact table; add up several smaller draws")
    cuts = []
    p = math.exp(-mean)
    acc = p
    k = 0
    while acc < 1.0 - tail and k < 10 * mean + 100:
        cuts.append((acc, k))
        k += 1
        p = p * mean / k
        acc += p
    return cuts, k


def poisson_count(u: Column, mean: float) -> Column:
    """Inverse CDF of Poisson(``mean``) at the uniform value ``u``."""
    cuts, top = poisson_thresholds(mean)
    expr = F.lit(top)
    for bound, value in reversed(cuts):
        expr = F.when(u < F.lit(bound), F.lit(value)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- text

def split_lines(text: str | Column) -> Column:
    """Lines of a text: split at LF, CR LF or a lone CR.

    A terminator at the very end adds no empty line; NULL text gives NULL
    (which explodes to no rows).
    """
    t = _c(text)
    parts = F.split(t, LINE_BREAK, -1)
    trimmed = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.when(t.rlike(r"[\r\n]\z"), trimmed).otherwise(parts)


def split_spaces(line: str | Column) -> Column:
    """Tokens at every single space, empty tokens kept (as Python's split(' '))."""
    return F.split(_c(line), " ", -1)


def split_whitespace(text: str | Column) -> Column:
    """Tokens at runs of white space, empty tokens dropped (as Python's split())."""
    return F.filter(F.split(_c(text), r"\s+", -1), lambda t: t != F.lit(""))


def string_features(col: str | Column) -> dict[str, Column]:
    """Common string derivations: upper case, length, concatenation, substring, trim."""
    c = _c(col)
    return {
        "upper": F.upper(c),
        "length": F.char_length(c),
        "doubled": F.concat(c, c),
        "first3": F.substring(c, 1, 3),
        "trimmed": F.trim(c),
        "unquoted": F.replace(c, F.lit('"'), F.lit("")),
    }


def strip_title_suffix(col: str | Column) -> Column:
    """The text before the first '(' (the whole text if there is none); trailing space kept."""
    c = _c(col)
    return F.when(c.isNotNull(), F.regexp_extract(c, r"^[^(]*", 0))


def postcode_prefix(col: str | Column) -> Column:
    """The text before the first space; NULL for NULL or empty text."""
    return F.substring_index(F.nullif(_c(col), F.lit("")), " ", 1)


def release_year(col: str | Column, default: int = 1900) -> Column:
    """The last four characters read as an integer, else ``default``."""
    c = _c(col)
    last4 = F.when(F.char_length(c) >= 4, F.substring(c, -4, 4))
    digits = F.when(last4.rlike(r"^[0-9]{4}$"), last4.cast("int"))
    return F.coalesce(digits, F.lit(default)).cast("int")


def packed_timestamp(col: str | Column, year: int = 2014) -> Column:
    """Packed ``MMddHHmm`` text to the UTC instant of that minute in ``year``.

    Short text is left-padded with zeros (a lost leading zero); non-digits and
    impossible dates such as 29 February 2014 give NULL.  The instant is built
    in UTC explicitly, so it does not depend on the session time zone.
    """
    c = _c(col)
    p = F.lpad(c, 8, "0")
    month, day, hour, minute = (F.substring(p, start, 2).cast("int") for start in (1, 3, 5, 7))
    ts = F.try_make_timestamp(F.lit(year), month, day, hour, minute, F.lit(0), F.lit("UTC"))
    return F.when(c.rlike(r"^[0-9]{1,8}\z"), ts)


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(_c(ts)) / 3600), F.lit(24)).cast("int")


def hour_of_epoch(col: str | Column) -> Column:
    """Hour of day (UTC) of epoch seconds; 0 when missing."""
    return F.coalesce(F.pmod(F.floor(_c(col) / 3600), F.lit(24)), F.lit(0)).cast("int")


def time_of_day(hour: str | Column) -> Column:
    """Label an hour: morning 7-11, lunch 12-13, afternoon 14-17, evening 18-22,
    night 23-24 or below 7, else ``error``."""
    h = _c(hour)
    return (F.when(h.between(7, 11), "morning")
            .when(h.between(12, 13), "lunch")
            .when(h.between(14, 17), "afternoon")
            .when(h.between(18, 22), "evening")
            .when(h.between(23, 24) | (h < 7), "night")
            .otherwise("error"))


def years_since(col: str | Column, as_of: int) -> Column:
    """Age in years as of ``as_of``."""
    return (F.lit(as_of) - _c(col)).cast("int")


def mapping_lookup(col: str | Column, mapping: Mapping[str, str]) -> Column:
    """Look a value up in a literal map; unlisted values give NULL."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*items), _c(col))


def prefix_category(col: str | Column, mapping: Mapping[str, str], n: int = 2) -> Column:
    """Category from the first ``n`` characters of an identifier."""
    return mapping_lookup(F.substring(_c(col), 1, n), mapping)


def canonical_label(col: str | Column, synonyms: Mapping[str, str]) -> Column:
    """Merge spellings through a synonym map; unlisted spellings give NULL."""
    return mapping_lookup(col, synonyms)


def numeric_features(col: str | Column) -> dict[str, Column]:
    """Element-wise scale, shift, square, chained steps and a safe ratio."""
    c = _c(col)
    return {
        "scaled": c * 2,
        "shifted": c + 1,
        "squared": c * c,
        "chained": (c + 1) * 2,
        "ratio": F.try_divide(c, c + 1),
    }


def coerce_double(col: str | Column, fill: float | None = 0.0) -> Column:
    """Strip double quotes and parse as double.

    Missing markers such as '?', empty text, NULL and anything else that is no
    finite number give ``fill`` (NULL when ``fill`` is None).
    """
    text = F.replace(_c(col).cast("string"), F.lit('"'), F.lit(""))
    value = text.try_cast("double")
    value = F.when(F.abs(value) < float("inf"), value)
    return value if fill is None else F.coalesce(value, F.lit(float(fill)))
