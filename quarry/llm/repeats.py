"""Removal of long word spans that already occur in an earlier document.

The windows of 50 words are the edges of a de Bruijn graph.  Listing them all would take
a row per word, so consecutive windows of a document are first compacted into paths: all
those that share their smallest 16-word sequence (the anchor) make one row, and equal
windows always have equal anchors.

* An anchor seen in one document only belongs to no repeat; its paths go.
* Where all paths of an anchor are equal, the graph does not branch there: one look at
  the smallest document id settles the whole path.
* Where they differ, one source of each distinct path is read again at its coordinates,
  and its windows are compared one by one.

Joins are keyed by anchor, so adaptive execution can split a frequent one, and the
aggregates before them combine within each task.

A repeated window counts as removed only if it starts in a document with a smaller id;
repeated rows of one document do not remove each other.  Documents without an id keep
all words.  NULL, empty and short texts have no windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import as_bytes, mix, window_hashes, word_hashes
from quarry.llm.columns import sha256_hex
from quarry.session import stored
from quarry.sources.tables import read_table

WINDOW_WORDS = 50
ANCHOR_WORDS = 16

PATHS = "id bigint, body bigint, anchor bigint, path bigint, start int, windows int"


def _anchor_positions(keys: np.ndarray, width: int) -> np.ndarray:
    """For each stretch of ``width`` keys, the position of its smallest (the first of equals)."""
    low, at, reach = keys, np.arange(len(keys)), 1
    while reach < width:
        step = min(reach, width - reach)
        later = low[step:] < low[:-step]
        low, at = np.where(later, low[step:], low[:-step]), np.where(later, at[step:], at[:-step])
        reach += step
    return at


def window_paths(words: list[bytes], window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Paths of windows with a common anchor: anchor hash, content hash, first window, windows."""
    hashes = word_hashes(words)
    windows = window_hashes(hashes, window)
    if not len(windows):
        return (np.zeros(0, np.int64),) * 4
    keys = window_hashes(hashes, anchor)
    at = _anchor_positions(keys, window - anchor + 1)
    starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    with np.errstate(over="ignore"):
        placed = mix(windows + (np.arange(len(at)) - at).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        content = np.add.reduceat(placed, starts)
    return keys[at[starts]].view(np.int64), content.view(np.int64), starts, np.diff(np.append(starts, len(at)))


def _all_paths(documents: DataFrame, window: int, anchor: int) -> DataFrame:
    names = ["id", "body", "anchor", "path", "start", "windows"]
    kinds = [pa.int64()] * 4 + [pa.int32()] * 2

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [window_paths(t.split(), window, anchor) for t in as_bytes(batch["text"])]
            sizes = [len(f[0]) for f in found]
            if not sum(sizes):
                continue
            rows = pa.array(np.repeat(np.arange(len(found)), sizes))
            columns = [np.concatenate(c) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(rows), batch["body"].take(rows),
                 *[pa.array(c).cast(k) for c, k in zip(columns, kinds[2:])]], names=names)

    return documents.where(F.col("id").isNotNull()).mapInArrow(paths, PATHS)


def _windows_at(documents: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """(id, anchor, path, step, window): the windows of each path, read at its coordinates."""
    wanted = paths.groupBy("id", "body").agg(F.collect_list(F.struct("anchor", "path", "start", "windows")).alias("at"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text, places in zip(batch["id"].to_pylist(), as_bytes(batch["text"]), batch["at"].to_pylist()):
                hashes = window_hashes(word_hashes(text.split()), window).view(np.int64)
                counts = [p["windows"] for p in places]
                step = np.concatenate([np.arange(n) for n in counts])
                start = np.repeat([p["start"] for p in places], counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(step), i)), *[pa.array(np.repeat([p[c] for p in places], counts))
                                                        for c in ("anchor", "path")],
                     pa.array(step, pa.int32()), pa.array(hashes[start + step])],
                    names=["id", "anchor", "path", "step", "window"])

    return (documents.dropDuplicates(["id", "body"]).join(wanted, ["id", "body"]).select("id", "text", "at")
            .mapInArrow(windows, "id bigint, anchor bigint, path bigint, step int, window bigint"))


def repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """(id, body, spans): the word spans of each document that occur under a smaller id.

    ``documents`` has ``id``, ``text`` and ``body``, a hash of the text that tells apart
    different texts with one id.
    """
    paths = stored(_all_paths(documents, window, anchor), "window-paths")
    anchors = paths.groupBy("anchor").agg(
        F.min("id").alias("first"), F.max("id").alias("last"),
        (F.min("path") < F.max("path")).alias("branches")).where(F.col("first") < F.col("last"))
    shared = stored(paths.join(anchors.drop("last"), "anchor"), "shared-paths")
    span = lambda start, windows: F.struct(start.alias("start"), (start + windows + (window - 1)).alias("end"))
    straight = shared.where(~F.col("branches") & (F.col("id") > F.col("first"))).select(
        "id", "body", span(F.col("start"), F.col("windows")).alias("span"))

    forked = shared.where("branches")
    sources = forked.groupBy("anchor", "path").agg(
        F.min(F.struct("id", "body", "start", "windows")).alias("s")).select("anchor", "path", "s.*")
    windows = stored(_windows_at(documents, sources, window), "forked-windows")
    firsts = windows.groupBy("anchor", "window").agg(F.min("id").alias("first"))
    steps = windows.join(firsts, ["anchor", "window"]).groupBy("anchor", "path").agg(
        F.collect_list(F.struct("step", "first")).alias("steps"))
    split = forked.join(steps, ["anchor", "path"]).select(
        "id", "body", F.explode(F.transform(
            F.filter("steps", lambda s: s["first"] < F.col("id")),
            lambda s: span(F.col("start") + s["step"], F.lit(1)))).alias("span"))
    return straight.union(split).groupBy("id", "body").agg(F.collect_set("span").alias("spans"))


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                   column: str = "deduplicated") -> DataFrame:
    """Add ``column``: ``n_words``, ``n_removed`` and ``kept``, the other words joined by spaces."""
    rows = documents.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("id"),
                            F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    spans = repeated_spans(rows.select("id", "body", "text"), window)

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for t, spans in zip(as_bytes(texts), removed.to_pylist()):
            words = t.split()
            n = len(words)
            if spans:
                keep = np.ones(n, bool)
                for s in spans:
                    keep[s["start"]:s["end"]] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            out.append((n, n - len(words), b" ".join(words)))
        n, removed, kept = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["n_words", "n_removed", "kept"])

    return rows.join(spans, ["id", "body"], "left").select("row.*", cut("text", "spans").alias("__cut")).withColumn(
        column, F.col("__cut")).drop("__cut")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed as repeats, and a digest of the kept words."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "deduplicated.n_words", "deduplicated.n_removed",
        sha256_hex(F.col("deduplicated.kept")).alias("kept_sha256"))
