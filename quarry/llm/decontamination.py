"""Benchmark decontamination with an FM-index over each shard of the training text.

The words of a shard (one Arrow batch of documents) are numbered by the benchmark's
vocabulary.  Only stretches that consist of benchmark words and are as long as the
shortest phrase can hold a match, so the index covers those alone.  Every phrase is
searched backwards, word by word: ranks in a wavelet matrix over the Burrows-Wheeler
transform narrow the range of suffixes that start with it.  Sampled suffix positions
then locate the occurrences, and overlapping ones merge into spans to remove.

The benchmark is read in blocks of bounded size, each broadcast and searched in the same
pass over the documents, so that neither side is ever joined to the other.

NULL and empty texts have no words and no matches.  Repeated rows are searched alike.
Items without words match nothing; those without an id mark words but are not listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import as_bytes, in_parts
from quarry.llm.columns import sha256_hex
from quarry.sources.tables import read_table

#: Consecutive words of an item that make a phrase; a shorter item is one phrase.
PHRASE_WORDS = 10
#: Characters of benchmark text that are broadcast at once.
BLOCK_CHARS = 20_000_000
#: Every so many positions of the indexed words, the place of the suffix is stored.
SAMPLE_EVERY = 8

FOUND = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,cuts:array<struct<start:int,end:int>>,items:array<string>>"

#: Letters and digits keep their place (A to Z in lower case), other ASCII becomes a space.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split()


class Phrases:
    """The phrases of a block of benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str | None, bytes]], size: int = PHRASE_WORDS):
        self.numbers: dict[bytes, int] = {}
        self.item_ids = [i for i, _ in items]
        owners: dict[tuple[int, ...], set[int]] = {}
        for k, (_, text) in enumerate(items):
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)]
            for i in range(max(1, len(words) - size + 1) if words else 0):
                owners.setdefault(tuple(words[i:i + size]), set()).add(k)
        self.owners = list(owners.values())
        lengths = np.array([len(p) for p in owners], np.int64)
        self.shortest = int(lengths.min()) if len(owners) else 0
        self.by_length = [
            (int(n), np.flatnonzero(lengths == n), np.array([p for p in owners if len(p) == n], np.int64))
            for n in np.unique(lengths)]


class FMIndex:
    """Full-text index of an array of numbers from 0 to ``top``, by suffix order.

    The last number occurs only there, which makes all rotations of the array differ.
    """

    def __init__(self, symbols: np.ndarray, top: int):
        n = len(symbols)
        order = self._suffix_order(symbols)
        before = symbols[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top + 1))])
        self.levels, left = [], before
        for bit in reversed(range(max(1, int(top).bit_length()))):
            ones = (left >> bit) & 1
            ranks = np.zeros(n + 1, np.int32)
            np.cumsum(ones, out=ranks[1:])
            self.levels.append((bit, ranks, n - int(ranks[-1])))
            left = np.concatenate([left[ones == 0], left[ones == 1]])
        self.before = before
        sampled = order % SAMPLE_EVERY == 0
        self.sampled, self.sample_rank = sampled, np.cumsum(sampled) - 1
        self.samples = order[sampled]

    @staticmethod
    def _suffix_order(symbols: np.ndarray) -> np.ndarray:
        """Start positions of all rotations in sorted order, by doubling the compared length."""
        n, width = len(symbols), 1
        _, rank = np.unique(symbols, return_inverse=True)
        while True:
            key = rank * np.int64(n + 1) + np.roll(rank, -width)
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            changed = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            rank = np.empty(n, np.int64)
            rank[order] = changed
            width *= 2
            if changed[-1] == n - 1 or width >= n:
                return order

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before position ``end``."""
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            is_one = (symbol >> bit) & 1 == 1
            start = np.where(is_one, zeros + ones[start], start - ones[start])
            end = np.where(is_one, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each row of ``phrases``, from its last word back."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        for symbol in phrases.T[::-1]:
            low, high = (self.first[symbol] + self.rank(symbol, x) for x in (low, high))
            high = np.maximum(low, high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back through the text up to a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        away = np.flatnonzero(~self.sampled[rows])
        while len(away):
            symbol = self.before[rows[away]]
            rows[away] = self.first[symbol] + self.rank(symbol, rows[away])
            steps[away] += 1
            away = away[~self.sampled[rows[away]]]
        return self.samples[self.sample_rank[rows]] + steps


def _candidates(numbers: np.ndarray, document: np.ndarray, shortest: int) -> np.ndarray:
    """Positions inside runs of benchmark words of one document, ``shortest`` words long at least."""
    known = numbers > 0
    edge = np.flatnonzero((known[1:] != known[:-1]) | (document[1:] != document[:-1])) + 1
    starts = np.concatenate([[0], edge])
    lengths = np.diff(np.concatenate([starts, [len(numbers)]]))
    return np.repeat(known[starts] & (lengths >= shortest), lengths)


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(zip(starts.tolist(), ends.tolist())):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def search_shard(texts: list[bytes], phrases: Phrases) -> Iterator[dict]:
    """For each text: its words, the spans that benchmark phrases cover and whose they are."""
    words = [plain_words(t) for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    get, total = phrases.numbers.get, int(offsets[-1])
    numbers = np.fromiter((n for w in words for n in map(get, w, [0] * len(w))), np.int64, total)
    document = np.repeat(np.arange(len(texts)), sizes)
    hits: dict[int, list] = {}
    places = np.flatnonzero(_candidates(numbers, document, phrases.shortest)) if phrases.shortest and total else []
    if len(places):
        gap = np.flatnonzero((np.diff(places) > 1) | (np.diff(document[places]) > 0)) + 1
        end = len(phrases.numbers) + 1
        symbols = np.append(np.insert(numbers[places], gap, 0), end)
        origin = np.append(np.insert(places, gap, -1), -1)
        index = FMIndex(symbols, end)
        for length, which, rows in phrases.by_length:
            low, high = index.search(rows)
            count = high - low
            if not count.any():
                continue
            inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            starts = origin[index.locate(np.repeat(low, count) + inside)]
            for at, phrase in zip(starts.tolist(), np.repeat(which, count).tolist()):
                hits.setdefault(int(document[at]), []).append((at, length, phrase))
    for k, text in enumerate(texts):
        found = {"n_words": len(words[k]), "spans": [], "cuts": [], "items": []}
        if k in hits:
            at, length, phrase = (np.array(x) for x in zip(*hits[k]))
            spans = _merged(at - offsets[k], at - offsets[k] + length)
            places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_WORD_BYTES))]
            chars = lambda end, text=text: len(text[:end].decode(errors="replace"))
            owners = {phrases.item_ids[i] for p in set(phrase.tolist()) for i in phrases.owners[p]}
            found |= {"spans": [{"start": a, "end": b} for a, b in spans],
                      "cuts": [{"start": chars(places[a][0]), "end": chars(places[b - 1][1])} for a, b in spans],
                      "items": sorted(owners - {None})}
        yield found


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in lists of at most ``BLOCK_CHARS`` characters, or of one longer item."""
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        body = (row[1] or "").encode()
        if block and size + len(body) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row[0], body))
        size += len(body)
    yield block


def _searching(shared: Broadcast):
    """The search for one broadcast block of phrases, as a column function of a text.

    Declared nondeterministic, or else Spark repeats it for every filter on what it finds,
    with one more Python process for each running task.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    kind = pa.struct([("n_words", pa.int64()), ("spans", span), ("cuts", span), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(FOUND)
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = as_bytes(batch)
            yield pa.array([f for a, b in in_parts(texts) for f in search_shard(texts[a:b], shared.value)], kind)

    return searched.asNondeterministic()


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                        benchmark_text: str = "text", column: str = "benchmark") -> DataFrame:
    """Add ``column``: word count, matched spans (in words), cuts (in code points) and item ids."""
    spark = documents.sparkSession
    parts = []
    for block in _blocks(benchmark, item, benchmark_text):
        shared = spark.sparkContext.broadcast(Phrases(block))
        parts.append(_searching(shared)(F.col(text)))
    names = [f"__block_{i}" for i in range(len(parts))]
    found = documents.select("*", *[p.alias(n) for p, n in zip(parts, names)])
    union = lambda field: F.flatten(F.array(*[F.col(n)[field] for n in names]))
    whole = F.col(names[0]) if len(names) == 1 else F.struct(
        F.col(names[0])["n_words"].alias("n_words"), merge_spans(union("spans")).alias("spans"),
        merge_spans(union("cuts")).alias("cuts"), F.array_sort(F.array_distinct(union("items"))).alias("items"))
    return found.withColumn(column, whole).drop(*names)


def merge_spans(spans: Column) -> Column:
    """Sorted spans in which touching or overlapping ones are joined."""
    last = lambda done: F.get(done, F.size(done) - 1)
    step = lambda done, s: F.when(s["start"] <= last(done)["end"], F.concat(
        F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
            last(done)["start"].alias("start"), F.greatest(last(done)["end"], s["end"]).alias("end")))),
    ).otherwise(F.array_append(done, s))
    return F.aggregate(F.sort_array(spans), F.array().cast("array<struct<start:int,end:int>>"), step)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark phrases, and the items they come from."""
    found = find_benchmark_text(read_table(spark, root, "documents").select("doc_id", "text"),
                                read_table(spark, root, "benchmark"))
    hit = F.aggregate("benchmark.spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    return found.select("doc_id", "benchmark.n_words", hit.alias("n_hit"),
                        F.size("benchmark.items").cast("long").alias("n_items"),
                        sha256_hex(F.array_join("benchmark.items", ",")).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def cut_benchmark_text(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: every document without the passages it shares with the benchmark.

    A document that consists of such passages alone is dropped.
    """
    found = find_benchmark_text(documents, read_table(spark, root, "benchmark"), column="__benchmark")
    cuts = F.col("__benchmark.cuts")
    kept = F.transform(F.sequence(F.lit(0), F.size(cuts)), lambda i: F.substring(
        F.col("text"), F.coalesce(F.get(cuts, i - 1)["end"], F.lit(0)) + 1,
        F.coalesce(F.get(cuts, i)["start"], F.char_length("text")) - F.coalesce(F.get(cuts, i - 1)["end"], F.lit(0))))
    hit = F.size(cuts) > 0
    cleaned = found.withColumn("text", F.when(hit, F.array_join(kept, "\n")).otherwise(F.col("text")))
    return (cleaned.where(~hit | F.col("text").rlike(r"[A-Za-z0-9\x{80}-\x{10FFFF}]"))
            .withColumn("n_chars", F.when(hit, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*documents.columns))
