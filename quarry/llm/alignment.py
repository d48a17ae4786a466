"""Aligns the tokens of two tokenizers over the same texts, and counts which tokens stand for each other.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the text can be
divided, and each side aligned by itself.  All texts of a batch are divided at once: every
interval looks up a common end near its middle by bisection and splits there.  An interval
without one is a group, whose tokens on both sides are linked with each other.

A pair of tokens counts once for every document that links it.  A batch of documents knows its
distinct pairs, so only those meet in the shuffle, and their corpus-wide counts return to the
batch rather than to each document.

Texts that are NULL, empty, or not restored byte for byte by both vocabularies have no groups.
Repeated rows count one by one; documents without an id are kept.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import in_parts
from quarry.llm.byte_tokens import byte_encoding, byte_ranks, default_ranks, token_ids
from quarry.session import discard, stored
from quarry.sources.tables import read_table

#: How far from the middle an interval looks for a common end before it tries all of its ends.
NEAR = (0, 1, -1, 2, -2)


class PieceVocabulary:
    """A SentencePiece model with the bytes that each piece stands for."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.bytes = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            self.bytes.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
        self.sizes = np.array([len(b) for b in self.bytes])


@lru_cache(maxsize=2)
def piece_vocabulary(model_file: str) -> PieceVocabulary:
    return PieceVocabulary(model_file)


@lru_cache(maxsize=2)
def _byte_sizes(rank_file: str) -> np.ndarray:
    sizes = np.zeros(len(byte_ranks(rank_file)) + 1, np.int64)
    for token, rank in byte_ranks(rank_file).items():
        sizes[rank] = len(token)
    return sizes


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first[i], first[i] + 1, ... (size[i] of them) for every i, in a row."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def common_ends(a: np.ndarray, b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of the ends that ``b`` has too; both ascend, and ``last`` has those that are known.

    Works on all intervals between known ends at once, halving each at a common end near its middle.
    """

    def shared(at: np.ndarray) -> np.ndarray:
        return b[np.searchsorted(b, a[at])] == a[at]

    cuts = [last]
    low, high = np.concatenate([[0], last[:-1] + 1]), last
    while len(low):
        wide = high > low
        low, high = low[wide], high[wide]
        middle, cut = (low + high - 1) // 2, np.full(len(low), -1)
        for step in NEAR:
            open_ = np.flatnonzero(cut < 0)
            at = middle[open_] + step
            inside = (at >= low[open_]) & (at < high[open_])
            open_, at = open_[inside], at[inside]
            hit = shared(at)
            cut[open_[hit]] = at[hit]
        if len(rest := np.flatnonzero((cut < 0) & (high - low > len(NEAR)))):
            size = high[rest] - low[rest]
            at, owner = _ranges(low[rest], size), np.repeat(rest, size)
            hit = shared(at)
            at, owner = at[hit], owner[hit]
            order = np.lexsort((-np.abs(at - middle[owner]), owner))
            cut[owner[order]] = at[order]
        found = cut >= 0
        cuts.append(cut[found])
        low, high = np.concatenate([low[found], cut[found] + 1]), np.concatenate([cut[found], high[found]])
    return np.sort(np.concatenate(cuts))


def align(texts: list[str], rank_file: str, model_file: str) -> Iterator[tuple[np.ndarray, ...]]:
    """For each text the ids of both tokenizers and the group, from 0, that each token belongs to."""
    encoding, sizes, pieces = byte_encoding(rank_file), _byte_sizes(rank_file), piece_vocabulary(model_file)
    none = np.zeros(0, np.int64)
    sides: list[tuple[np.ndarray, np.ndarray]] = []
    for text, other in zip(texts, pieces.model.encode(texts, num_threads=1)):
        same = text and b"".join(map(pieces.bytes.__getitem__, other)) == b" " + text.encode()
        sides.append((token_ids(encoding, " " + text, special=False).astype(np.int64), np.array(other, np.int64)) if same else (none, none))
    a, b = (np.concatenate([s[k] for s in sides]) for k in (0, 1))
    text_a, text_b = (np.cumsum([len(s[k]) for s in sides]) for k in (0, 1))
    ends_a, ends_b = np.cumsum(sizes[a]), np.cumsum(pieces.sizes[b])
    cuts = common_ends(ends_a, ends_b, np.unique(text_a[text_a > 0]) - 1) if len(a) else none
    group_a = np.searchsorted(cuts, np.arange(len(a)))
    group_b = np.searchsorted(ends_a[cuts], ends_b)
    start_a = start_b = 0
    for end_a, end_b in zip(text_a.tolist(), text_b.tolist()):
        first = group_a[start_a] if end_a > start_a else 0
        yield a[start_a:end_a], b[start_b:end_b], group_a[start_a:end_a] - first, group_b[start_b:end_b] - first
        start_a, start_b = end_a, end_b


def links(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> np.ndarray:
    """Every link of a text as one number, the first tokenizer's id in the upper 32 bits."""
    size = np.bincount(group_b)
    first = np.cumsum(size) - size
    return np.repeat(a, size[group_a]) << 32 | b[_ranges(first[group_a], size[group_a])]


@lru_cache(maxsize=2)
def _marked_ids(count: int) -> list[str]:
    """Every id below ``count`` with each of the marks that can follow it."""
    return [f"{i}{mark}" for i in range(count) for mark in ",|;"]


def group_text(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> str:
    """The groups of a text as ``a1,a2|b1;a3|b2,b3``."""
    if not len(a):
        return ""
    side = np.empty(len(a) + len(b) + 1, np.int64)  # twice the group, and one more on the second side
    ids = np.empty(len(a) + len(b), np.int64)
    at_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
    at_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
    ids[at_a], ids[at_b], side[at_a], side[at_b], side[-1] = a, b, 2 * group_a, 2 * group_b + 1, 2 * group_a[-1] + 2
    mark = np.where(side[1:] == side[:-1], 0, 1 + (side[:-1] & 1))
    names = _marked_ids(1 << max(16, int(ids.max()).bit_length()))
    return "".join(map(names.__getitem__, (3 * ids + mark).tolist()))[:-1]


_ALIGNED = ("id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
            "block string, pairs array<bigint>, documents array<int>, held array<int>, times array<int>")


def _aligned(texts: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """One row per document, and one per block of documents with its distinct ``pairs`` and in how many ``documents`` each is.

    A document's pairs are places in those of its block (``held``), with their number of links (``times``).
    """
    names = [part.split()[0] for part in _ALIGNED.split(", ")]
    kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.list_(pa.int64())] + [pa.list_(pa.int32())] * 3

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            block, rows, held, times = uuid.uuid4().hex, [], [], []
            for first, last in in_parts(texts, 1_000_000):
                for aligned in align(texts[first:last], rank_file, model_file):
                    pairs, count = np.unique(links(*aligned), return_counts=True)
                    held.append(pairs)
                    times.append(count.astype(np.int32))
                    groups = group_text(*aligned)
                    rows.append((len(aligned[0]), len(aligned[1]), int(aligned[2][-1]) + 1 if len(aligned[2]) else 0, int(count.sum()),
                                 hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
            distinct, place, documents = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
            held = np.split(place.astype(np.int32), np.cumsum([len(h) for h in held])[:-1])
            columns = [batch["id"], *zip(*rows), [block] * len(rows), [None] * len(rows), [None] * len(rows), held, times]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) if not isinstance(c, pa.Array) else c for c, k in zip(columns, kinds)], names=names)
            own = {"block": block, "pairs": distinct, "documents": documents.astype(np.int32)}
            yield pa.RecordBatch.from_arrays([pa.array([own.get(n)], k) for n, k in zip(names, kinds)], names=names)

    return texts.mapInArrow(run, _ALIGNED)


def align_documents(documents: DataFrame, rank_file: str, model_file: str) -> tuple[DataFrame, DataFrame]:
    """The alignment of every document (doc_id, text), and the table of linked pairs.

    Documents: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` links whose pair is
    the most frequent one of its first token, ``count_sum`` over all links, and ``groups_sha256``.
    Pairs: ``a``, ``b``, ``n`` documents that link them, and whether that is the ``best`` of ``a``.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    table = stored(_aligned(texts, rank_file, model_file), "aligned-texts")
    entries = table.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("at", "p"))
    counts = entries.groupBy("p.pairs").agg(F.sum("p.documents").alias("n")).withColumn("a", F.shiftright("pairs", 32))
    counts = stored(counts, "pair-counts")
    # One row per id of the first vocabulary, so its size is bounded.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("n").alias("highest")))
    pairs = stored(counts.join(highest, "a").select("pairs", "a", F.col("pairs").bitwiseAND(0xFFFFFFFF).alias("b"), "n",
                                                     (F.col("n") == F.col("highest")).alias("best")), "pairs")
    known = entries.select(F.col("block").alias("of"), "at", "p.pairs").join(pairs, "pairs").groupBy("of").agg(
        F.array_sort(F.collect_list(F.struct("at", "n", "best"))).alias("pairs"))

    def summed(key, left: pa.Table, right: pa.Table) -> pa.Table:
        found = right["pairs"].combine_chunks().flatten()
        n, best = found.field("n").to_numpy(), found.field("best").to_numpy(zero_copy_only=False)
        held, times = (left[c].combine_chunks() for c in ("held", "times"))
        place, links_ = held.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        ends = np.cumsum(held.value_lengths().to_numpy())
        total = lambda x: pa.array(np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], ends])]), pa.int64())
        return left.drop_columns(["block", "held", "times"]).append_column("n_best", total(links_ * best[place])).append_column(
            "count_sum", total(links_ * n[place]))

    kept = table.where("pairs IS NULL").drop("pairs", "documents")
    results = stored(kept.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(
        summed, "id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint"),
        "alignments")
    discard(table, counts)
    return results.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"), \
        pairs.select("a", "b", "n", "best")


def aligned_tokens(spark: SparkSession, root: str, rank_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document.

    The files default to the 50k byte-level and the 32k piece vocabulary in the folder TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_documents(read_table(spark, root, "documents"), rank_file or default_ranks(), model_file)[0]
