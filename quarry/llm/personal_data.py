"""Personal data, labelled consistently over each document by a skip-chain random field.

Addresses, card and telephone numbers in their usual form are found by patterns.  The same
number often returns in a text without the sign that gives it away: a telephone number
without its plus, a card number in other groups.  Every digit group and user name is
therefore a node of a conditional random field.  Its own potential comes from its shape;
neighbours form a chain; and nodes with equal digits or letters, however far apart, share
a potential that favours one label for all.  Loopy message passing settles the labels.
A user name that may well be an ordinary word, short and of letters only, has a potential of its
own against it.

Equal nodes exchange messages through one hub, so their number costs linear time.  The
potentials of shapes are estimated from all the documents themselves, in which the patterns
serve as labels.  Spans found by pattern always stay.

NULL and empty texts have no spans.  Every text is labelled on its own.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import sha256_hex
from quarry.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
OTHER = len(KINDS)
#: Digit groups of this length or longer share one shape, so the table of shapes is bounded.
LONGEST_SHAPE = 24
#: Log-potential of two equal nodes with one label, and of two neighbours in the chain.
SAME, NEXT = 12.0, 0.2
ROUNDS = 6
#: Chance that a digit group is personal data when only its shape speaks for it.
BY_SHAPE = 0.3
#: Digits that a number needs to be tied to equal ones.
TIED_LENGTH = 7
#: Log-potential against a user name, and what each of its characters and each that is no letter takes off.
ORDINARY, PER_CHARACTER, PER_SIGN = 27.0, 2.0, 4.0

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_GROUP = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}")
_DIGITS = re.compile(r"[^0-9]+")
_NAME = re.compile(r"[\w.%+-]+@?")

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses: for each at-sign, the characters before it that may belong to a name."""
    low, at = 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield 0, start, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find("@", low)


def luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of everything in its usual form, by kind and start."""
    found = list(_emails(text))
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _DIGITS.sub("", m[0])) <= 19 and luhn(d):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGITS.sub("", m[0])) <= 15]
    return found


def _nodes(text: str, known: list[Span]) -> list[tuple[int, int, int, str, str]]:
    """(start, end, observed kind or -1, key, shape) of all nodes, in text order."""
    taken = np.zeros(len(text) + 1, bool)
    nodes = []
    for kind, start, end in known:
        taken[start:end] = True
        body = text[start:end]
        key = body.lower() if kind == 0 else _DIGITS.sub("", body)
        nodes.append((start, end, kind, key, ""))
    for m in _GROUP.finditer(text):
        if not taken[m.start():m.end()].any():
            digits = _DIGITS.sub("", m[0])
            nodes.append((*m.span(), -1, digits, _shape(m[0])))
    if names := {text[s:e].lower().partition("@")[0] for k, s, e in known if k == 0}:
        for m in _NAME.finditer(text):
            name = m[0].strip(".").lower()
            if name in names:
                start = m.start() + len(m[0]) - len(m[0].lstrip("."))
                if not taken[start:start + len(name)].any():
                    nodes.append((start, start + len(name), -1, name, "name"))
    return sorted(nodes)


def _shape(body: str) -> str:
    """Digits of a group, and whether it is written in parts."""
    return f"{min(len(_DIGITS.sub('', body)), LONGEST_SHAPE)}{'parts' if _DIGITS.search(body) else ''}"


def _tie(key: str) -> str:
    """What equal nodes have in common: the name of an address, or the last digits of a number."""
    return key.partition("@")[0] if not key.isdigit() else key[-9:]


def label_nodes(nodes: list[tuple[int, int, int, str, str]], shapes: dict[str, list[float]]) -> np.ndarray:
    """The likeliest kind of each node after message passing over chain and skip edges."""
    if not nodes:
        return np.zeros(0, int)
    labels = len(KINDS) + 1
    own = np.array([
        [0.0 if k == kind else -12.0 for k in range(labels)] if kind >= 0 else shapes.get(shape, shapes[""])
        for _, _, kind, _, shape in nodes])
    ties = defaultdict(list)
    for i, (_, _, _, key, shape) in enumerate(nodes):
        if shape == "name":
            signs = sum(not c.isalpha() for c in key)
            own[i, OTHER] += max(0.0, ORDINARY - PER_CHARACTER * len(key) - PER_SIGN * signs)
        if not key.isdigit() or len(key) >= TIED_LENGTH:
            ties[_tie(key)].append(i)
    hub = np.full(len(nodes), -1)
    for h, members in enumerate(m for m in ties.values() if len(m) > 1):
        hub[members] = h
    hubs, tied = int(hub.max()) + 1, hub >= 0

    def passed(belief: np.ndarray, weight: float) -> np.ndarray:
        """The message of nodes with ``belief`` over an edge that rewards equal labels."""
        top = belief.max(axis=1, keepdims=True)
        p = np.exp(belief - top)
        out = np.log(p.sum(axis=1, keepdims=True) + p * (np.exp(weight) - 1))
        return out - out.max(axis=1, keepdims=True)

    up, down = np.zeros_like(own), np.zeros_like(own)
    left, right = np.zeros_like(own), np.zeros_like(own)
    for _ in range(ROUNDS):
        total = own + down + left + right
        up[tied] = passed((total - down)[tied], SAME)
        if hubs:
            sums = np.zeros((hubs, labels))
            np.add.at(sums, hub[tied], up[tied])
            down[tied] = passed(sums[hub[tied]] - up[tied], SAME)
        total = own + down + left + right
        left[1:], right[:-1] = passed((total - right)[:-1], NEXT), passed((total - left)[1:], NEXT)
    return (own + down + left + right).argmax(axis=1)


def personal_spans(text: str, shapes: dict[str, list[float]]) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, found by pattern) of all personal data in a text."""
    known = pattern_spans(text)
    spans = [(*s, True) for s in known]
    nodes = _nodes(text, known)
    spans += [(int(k), n[0], n[1], False) for n, k in zip(nodes, label_nodes(nodes, shapes)) if n[2] < 0 and k != OTHER]
    return sorted(spans)


def fit_shapes(documents: DataFrame, text: str = "text") -> dict[str, list[float]]:
    """Log-potentials of the kinds for digit groups of each shape, counted over all documents.

    They follow the shares of the kinds among the groups of a shape that patterns know.  By
    its shape alone a group is never personal data: together the kinds get ``BY_SHAPE``, and
    it takes an equal node with a known label to outweigh the rest.
    """

    @F.arrow_udf("map<string,int>")
    def counted(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            t = t or ""
            known, groups = pattern_spans(t), Counter()
            starts, ends = ([[s[i] for s in known if s[0] == k] for k in range(len(KINDS))] for i in (1, 2))
            for m in _GROUP.finditer(t) if known else ():
                for kind in range(1, len(KINDS)):
                    at = bisect_right(starts[kind], m.start()) - 1
                    if at >= 0 and m.start() < ends[kind][at]:
                        groups[f"{_shape(m[0])}:{kind}"] += 1
            out.append(list(groups.items()))
        return pa.array(out, pa.map_(pa.string(), pa.int32()))

    counts = documents.select(F.explode(counted(text))).groupBy("key").agg(F.sum("value").alias("n")).collect()
    table = defaultdict(lambda: np.full(len(KINDS), 0.5))
    for row in counts:
        shape, _, kind = row["key"].partition(":")
        table[shape][int(kind)] += row["n"]
    potentials = lambda c: [*np.log(BY_SHAPE * c / c.sum()).tolist(), float(np.log(1 - BY_SHAPE))]
    return {"": potentials(np.ones(len(KINDS))), "name": potentials(np.array([1, 1e-3, 1e-3, 1e-3])),
            **{s: potentials(c) for s, c in table.items()}}


def find_personal_data(text: Column, shapes: dict[str, list[float]]) -> Column:
    """The personal data of each text as (kind, start, end, by_pattern), by kind and start."""
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    @F.arrow_udf("array<struct<kind:int,start:int,end:int,by_pattern:boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "by_pattern")
        return pa.array([[dict(zip(names, s)) for s in personal_spans(t or "", shapes)] for t in texts.to_pylist()], kind)

    return found(text)


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: spans of each kind found by pattern, their digest, and all spans."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = documents.select("doc_id", find_personal_data(F.col("text"), fit_shapes(documents)).alias("spans"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda k: F.size(F.filter("spans", lambda s: s["by_pattern"] & (s["kind"] == k))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
                        sha256_hex(listed(base)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
