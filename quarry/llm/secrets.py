"""Secret scanning with a trigram inverted index.

Every rule is a regular expression.  From it a Boolean trigram query is derived: what
three-letter sequences a text must hold for the rule to match at all.  The corpus is
indexed by those trigrams, segment by segment; intersecting and uniting posting lists
gives each rule's candidate texts, and only those are matched with the expression
itself.  Rules without mandatory trigrams (runs of hexadecimal digits) read every text.

All steps are DataFrame operations.  Posting lists are bounded by the segment size, and
the join that brings candidates back to their texts is keyed by a hash of id and text,
so copies of one text spread over all tasks.

A NULL text counts as empty and has no secrets; repeated rows are scanned alike.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import let, sha256_hex
from quarry.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret: its expression, and the least length of one of its groups.

    Matches are taken leftmost and non-overlapping first; those whose group is too
    short are dropped afterwards, without a second try inside them.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Kinds that every scan reports, in the order used to break ties.
BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
]

#: Further published credential formats.
EXTRA_RULES = [
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]

#: Texts per index segment, which bounds a posting list.
SEGMENT_ROWS = 4096
#: A literal with more spellings than this is cut; the query then asks for less.
MAX_SPELLINGS = 64

Query = list[list[frozenset[str]]]


def _spellings(node) -> list[str] | None:
    """All texts that a part of an expression matches, or None if they are many or unbounded."""
    kind, value = node
    if kind is op.LITERAL:
        return [chr(value).lower()]
    if kind is op.IN:
        out = []
        for k, v in value:
            if k is op.LITERAL:
                out.append(chr(v).lower())
            elif k is op.RANGE and v[1] - v[0] < 8:
                out += [chr(c).lower() for c in range(v[0], v[1] + 1)]
            else:
                return None
        return sorted(set(out))
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        parts = [_joined(p) for p in value[1]]
        return None if None in parts else sorted({s for p in parts for s in p})
    if kind is op.MAX_REPEAT and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else sorted({*inner, *([""] if value[0] == 0 else [])})
    return None


def _joined(nodes) -> list[str] | None:
    out = [""]
    for node in nodes:
        part = _spellings(node)
        if part is None or len(out) * len(part) > MAX_SPELLINGS:
            return None
        out = sorted({a + b for a, b in product(out, part)})
    return out


def trigram_query(pattern: str) -> Query:
    """What trigrams (in lower case) a text must hold for ``pattern`` to match.

    Every clause must hold; a clause holds if all trigrams of one of its sets occur.
    An empty query means that no trigram is mandatory.
    """
    clauses, spelled = [], [""]

    def close() -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in spelled}
        if frozenset() not in sets:
            clauses.append(sorted((s for s in sets if not any(t < s for t in sets)), key=sorted))

    for node in _parser.parse(pattern):
        part = _spellings(node)
        if part is None or len(spelled) * len(part) > MAX_SPELLINGS:
            close()
            spelled = [""] if part is None else part
        else:
            spelled = sorted({a + b for a, b in product(spelled, part)})
    close()
    return clauses


def _postings(texts: DataFrame, trigrams: list[str], segments: int) -> DataFrame:
    """The inverted index: (segment, lists), where lists maps a trigram to its sorted keys."""
    present = let(F.lower("text"), lambda low: F.filter(
        F.array(*[F.when(F.contains(low, F.lit(g)), F.lit(g)) for g in trigrams]),
        lambda g: g.isNotNull()))
    entries = texts.select("key", F.explode(present).alias("trigram"))
    lists = entries.groupBy(F.pmod("key", F.lit(segments)).alias("segment"), "trigram").agg(
        F.collect_set("key").alias("keys"))
    return lists.groupBy("segment").agg(
        F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("lists"))


def _matching(lists: Column, query: Query) -> Column:
    """Keys whose texts satisfy ``query``, by intersections and unions of posting lists."""
    none = F.array().cast("array<bigint>")

    def fold(join, columns):
        out = columns[0]
        for c in columns[1:]:
            out = join(out, c)
        return out

    return fold(F.array_intersect, [
        fold(F.array_union, [
            fold(F.array_intersect, [F.coalesce(F.try_element_at(lists, F.lit(g)), none) for g in sorted(grams)])
            for grams in clause])
        for clause in query])


def candidates(texts: DataFrame, rules: list[Rule], rows: int) -> DataFrame:
    """(key, kinds): the rules with mandatory trigrams that may match the text of each key."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({g for q in queries.values() for clause in q for s in clause for g in s})
    index = _postings(texts, trigrams, max(1, -(-rows // SEGMENT_ROWS)))
    found = index.select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), _matching(F.col("lists"), q).alias("keys"))
        for kind, q in queries.items()])).alias("f"))
    return (found.select("f.kind", F.explode("f.keys").alias("key"))
            .groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of one rule in one text: (start, order, kind, end) in code points, end exclusive.

    Splitting at the matches gives the text between them, so positions follow from the
    lengths of what lies before.
    """
    kept = F.transform(
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)),
        lambda g: F.char_length(g) >= rule.least)
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.char_length).alias("size"),
        kept.alias("kept"))
    span = "array<struct<start:int,order:int,kind:string,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def step(done: Column, s: Column) -> Column:
        begin = done["at"] + s["gap"]
        end = begin + F.coalesce(s["size"], F.lit(0))
        new = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(s["kept"], F.array_append(done["spans"], new))
                        .otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, step, lambda d: d["spans"])).otherwise(
        F.array().cast(span))


def find_secrets(documents: DataFrame, text: str = "text", rules: list[Rule] | None = None,
                 column: str = "secrets") -> DataFrame:
    """Add ``column``: the secrets of each text as sorted (start, order, kind, end) structs.

    All rows and columns of ``documents`` are kept; a column of that name is replaced.
    """
    rules = [*BASE_RULES, *EXTRA_RULES] if rules is None else rules
    body = F.coalesce(F.col(text), F.lit(""))
    others = [c for c in documents.columns if c != column]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), body.alias("text"),
                            F.xxhash64(body, F.hash(*[F.col(f"`{c}`").cast("string") for c in others if c != text]))
                            .alias("key"))
    found = candidates(rows.select("key", "text"), rules, documents.count())
    indexed = {r.kind for r in rules if trigram_query(r.pattern)}
    spans = [
        F.when(F.array_contains("kinds", r.kind), _spans(F.col("text"), r, i)).otherwise(F.array())
        if r.kind in indexed else _spans(F.col("text"), r, i)
        for i, r in enumerate(rules)]
    return rows.join(found, "key", "left").select("row.*", F.sort_array(F.concat(*spans)).alias(column))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans become one."""
    step = lambda done, s: F.when(
        s["start"] < F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(-1)),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.get(done, F.size(done) - 1)["start"].alias("start"),
            F.greatest(F.get(done, F.size(done) - 1)["end"], s["end"]).alias("end")))),
    ).otherwise(F.array_append(done, F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    merged = F.aggregate(spans, F.array().cast("array<struct<start:int,end:int>>"), step)
    pieces = lambda m: F.transform(
        F.sequence(F.lit(0), F.size(m)),
        lambda i: let(F.coalesce(F.get(m, i - 1)["end"], F.lit(0)), lambda begin: F.substring(
            text, begin + 1, F.coalesce(F.get(m, i)["start"], F.char_length(text)) - begin)))
    return F.when(F.size(spans) > 0, F.array_join(let(merged, pieces), mark)).otherwise(text)


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: secrets of each base kind, their digest and all spans found."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind))
    return find_secrets(documents).select(
        "doc_id",
        *[count(r.kind).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES],
        sha256_hex(listed(base)).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def redact_secrets(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: every document, with the secrets in its text replaced by a mark."""
    found = find_secrets(documents, column="__secrets")
    clean = redact(F.col("text"), F.col("__secrets"))
    return (found.withColumn("text", clean).withColumn("n_chars", F.when(
        F.size("__secrets") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*documents.columns))
