"""Ranks all documents for a set of queries by an integer form of BM25.

One pass over the texts keeps, for each document, only the query terms in it and their counts;
document frequencies and lengths follow from that table.  A second pass scores it:

1. Sketches.  The impacts of a document's terms fold into a short row of cells, each holding the
   largest impact of the terms hashed to it.  Looking up a query's terms there and adding up
   gives an upper bound of the score, for all queries and a batch of documents at once.
2. Rescoring.  Documents are scored exactly in order of falling bounds, until no bound reaches
   the score of the last place.

Each task passes on its best documents for every query; the best of those are the result.
Queries are read in blocks of bounded size, each with its own passes over the documents.

NULL texts and texts without a term match nothing, nor do documents without an id.  Equal scores
are ranked by document id, and repeated rows of a document are ranked one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrow_text import TERMS, as_bytes, hashed_words, in_parts
from quarry.session import discard, stored
from quarry.sources.tables import read_table

#: Queries that one pass answers, and cells of a document's sketch.
BLOCK, CELLS = 1000, 1024
#: Documents whose bounds are computed at once, and rescored at once.
BATCH, STRIDE = 4096, 64
#: Room for rounding in the 32-bit bounds.
SLACK = np.float32(1.0001)


def term_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """Hashes of each text's terms in order: runs of ASCII letters and digits and all other characters beyond ASCII."""
    hashes, ends = hashed_words(texts, TERMS)
    return np.split(hashes, ends[:-1])


def _known_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(id, n, terms, counts): length of each document and how often it holds each term of the sorted ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = np.zeros(1 << 16, bool)
        maybe[vocabulary >> np.uint64(48)] = True
        for batch in batches:
            texts = as_bytes(batch["text"])
            for a, b in in_parts(texts):
                hashes, ends = hashed_words(texts[a:b], TERMS)
                at = np.flatnonzero(maybe[hashes >> np.uint64(48)])
                term = np.searchsorted(vocabulary, hashes[at])
                found = vocabulary[np.minimum(term, len(vocabulary) - 1)] == hashes[at]
                owner = np.searchsorted(ends, at[found], side="right")
                keys, counts = np.unique(owner * len(vocabulary) + term[found], return_counts=True)
                owner, term = np.divmod(keys, len(vocabulary))
                offsets = pa.array(np.searchsorted(owner, np.arange(b - a + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][a:b], pa.array(np.diff(ends, prepend=0), pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(term, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], names=["id", "n", "terms", "counts"])

    return documents.mapInArrow(run, "id bigint, n bigint, terms array<int>, counts array<int>")


class BlockRanker:
    """The best documents of one task for a block of queries, each a list of (term, times)."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, terms: int, top: int):
        self.queries, self.weights, self.documents, self.terms, self.top = queries, weights, documents, terms, top
        self.lookup = np.zeros((CELLS, len(queries)), np.float32)
        for q, (term, times) in enumerate(queries):
            np.add.at(self.lookup[:, q], term % CELLS, times)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def add(self, ids: np.ndarray, lengths: np.ndarray, owner: np.ndarray, term: np.ndarray, times: np.ndarray) -> None:
        """Rank more documents; entry i says that document ``owner[i]`` holds ``term[i]`` so often."""
        norm = 100 - 75 + (75 * lengths * self.documents) // self.terms
        impacts = self.weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * norm[owner]))
        sketches = np.zeros((len(ids), CELLS), np.float32)
        np.maximum.at(sketches, (owner, term % CELLS), impacts.astype(np.float32))
        bounds = (sketches @ self.lookup * SLACK).T
        first = np.searchsorted(owner, np.arange(len(ids) + 1))
        for q, (wanted, repeats) in enumerate(self.queries):
            bound = bounds[q]
            value = np.zeros(len(self.weights), np.int64)
            value[wanted] = repeats
            least = self.best[q][0][-1] if len(self.best[q][0]) == self.top else 1
            order = np.flatnonzero(bound >= least)
            order = order[np.argsort(-bound[order])]
            for at in range(0, len(order), STRIDE):
                some = order[at: at + STRIDE]
                if len(self.best[q][0]) == self.top and bound[some[0]] < self.best[q][0][-1]:
                    break
                size = first[some + 1] - first[some]
                entry = np.repeat(first[some] - np.cumsum(size) + size, size) + np.arange(size.sum())
                scores = np.zeros(len(some), np.int64)
                np.add.at(scores, np.repeat(np.arange(len(some)), size), impacts[entry] * value[term[entry]])
                scores, names = (np.concatenate(x) for x in zip(self.best[q], (scores, ids[some])))
                keep = np.lexsort((names, -scores))[:self.top]
                keep = keep[scores[keep] > 0]
                self.best[q] = scores[keep], names[keep]


def _ranked_block(documents: DataFrame, items: list[tuple[str, bytes]], top: int) -> DataFrame:
    """(item_id, doc_id, score) of the best documents for each of the items, and more that are not."""
    hashed = term_hashes([text for _, text in items])
    vocabulary = np.unique(np.concatenate(hashed))
    if not len(vocabulary):
        return documents.sparkSession.createDataFrame([], "item_id string, doc_id bigint, score bigint")
    queries = [tuple(np.unique(np.searchsorted(vocabulary, h), return_counts=True)) for h in hashed]
    table = stored(_known_terms(documents, vocabulary), "query-terms")
    total = table.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in table.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator():
        frequency[row["t"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranker = BlockRanker(queries, weights, *total, top)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                size = part["terms"].value_lengths().to_numpy()
                ranker.add(part["id"].to_numpy(), part["n"].to_numpy(), np.repeat(np.arange(len(part)), size),
                           part["terms"].flatten().to_numpy().astype(np.int64), part["counts"].flatten().to_numpy().astype(np.int64))
        names = [name for (name, _), (scores, _) in zip(items, ranker.best) for _ in scores]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([i for _, i in ranker.best]), pa.int64()),
             pa.array(np.concatenate([s for s, _ in ranker.best]), pa.int64())], names=["item_id", "doc_id", "score"])

    best = stored(table.where("id IS NOT NULL AND size(terms) > 0").mapInArrow(run, "item_id string, doc_id bigint, score bigint"), "best-of-tasks")
    discard(table)
    return best


def rank_documents(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``top`` documents (doc_id, text) for each item (item_id, text)."""
    docs = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    found, block = [], []

    def answer() -> None:
        found.append(_ranked_block(docs, list(block), top))
        block.clear()

    for row in items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).toLocalIterator():
        block.append((row[0], row[1].encode()))
        if len(block) == BLOCK:
            answer()
    answer()
    candidates = found[0]
    for more in found[1:]:
        candidates = candidates.union(more)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = candidates.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.select(F.col("item_id").cast(items.schema["item_id"].dataType), "rank", "doc_id", "score")


def benchmark_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
