"""Word vectors from the words that stand near each other, without the vocabulary in one place.

The table of co-occurrences has a row and a column per word: how often the two stand within
``WINDOW`` words of each other, less what their frequencies lead to expect, over the root of both
frequencies.  A randomised singular value decomposition reduces it: tasks add up the table's
product with a random matrix while they read the texts, so the table itself is never written, and
the product's principal axes give the vectors.  Only the axes and one number per hash bucket of
words pass through the driver, and neither grows with the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

#: Words to either side, buckets of word frequencies, spare random columns, and words handled at once.
WINDOW, BUCKETS, SPARE, STEP, BLOCK = 5, 1 << 21, 28, 1 << 14, 1 << 22


def _signs(keys: np.ndarray, width: int, seed: int) -> np.ndarray:
    """A row of ``width`` random signs for each key, always the same for one key and seed."""
    words = np.arange(1, -(-width // 64) + 1, dtype=np.uint64) + np.uint64(seed * 1000)
    x = keys.view(np.uint64)[:, None] + words * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    bits = np.unpackbits((x ^ (x >> np.uint64(31))).view(np.uint8), axis=1)[:, :width]
    return bits.astype(np.int8) * 2 - 1


def _near_sums(keys: np.ndarray, first: np.ndarray, last: np.ndarray, scale: np.ndarray, width: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and for each the sum of its neighbours' scaled signs and, last, their number.

    ``first`` and ``last`` bound the text of each word, ``scale`` is that of each word.
    """
    names, name = np.unique(keys, return_inverse=True)
    signs, sums = _signs(names, width, seed), np.zeros((len(names), width + 1), np.float32)
    for start in range(0, len(keys), STEP):
        stop = min(start + STEP, len(keys))
        low, high = max(start - WINDOW, 0), min(stop + WINDOW, len(keys))
        rows = np.ones((high - low, width + 1), np.float32)
        np.multiply(signs[name[low:high]], scale[low:high, None], out=rows[:, :-1])
        total = np.zeros((high - low + 1, width + 1), np.float32)
        np.cumsum(rows, axis=0, out=total[1:])
        at = np.arange(start, stop)
        near = total[np.minimum(at + WINDOW + 1, last[start:stop]) - low] - total[np.maximum(at - WINDOW, first[start:stop]) - low] - rows[start - low:stop - low]
        order = np.argsort(name[start:stop], kind="stable")
        here, begin = np.unique(name[start:stop][order], return_index=True)
        sums[here] += np.add.reduceat(near[order], begin, axis=0)
    return names, sums


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def train_word_vectors(df: DataFrame, tokens: str, size: int, min_count: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """(word, count) of every word seen ``min_count`` times, and (word, vector) with ``size`` numbers each."""
    spark, width = df.sparkSession, size + SPARE
    counts = df.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count)
    vocabulary = stored(counts.withColumn("key", F.xxhash64("word")), "vocabulary")
    buckets = vocabulary.groupBy(F.col("key").bitwiseAND(BUCKETS - 1).alias("bucket")).agg(F.sum("count").alias("n")).toArrow()
    scales = np.zeros(BUCKETS, np.float32)
    scales[buckets["bucket"].to_numpy()] = 1 / np.sqrt(buckets["n"].to_numpy())
    shared = spark.sparkContext.broadcast(scales)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, text = batch["keys"].flatten().to_numpy(), np.repeat(np.arange(len(batch)), batch["keys"].value_lengths().to_numpy())
            scale = shared.value[keys & (BUCKETS - 1)]
            known = scale > 0  # words in no bucket of the vocabulary are rare ones
            keys, text, scale = keys[known], text[known], scale[known]
            start = 0
            while start < len(keys):
                stop = int(np.searchsorted(text, text[min(start + BLOCK, len(keys)) - 1], "right"))
                own = text[start:stop]
                names, sums = _near_sums(keys[start:stop], np.searchsorted(own, own), np.searchsorted(own, own, "right"), scale[start:stop], width, seed)
                start = stop
                for at in range(0, len(names), STEP):
                    part = sums[at:at + STEP]
                    most = np.maximum(np.abs(part).max(axis=1), np.float32(1e-30))
                    yield pa.RecordBatch.from_arrays([pa.array(names[at:at + STEP]), pa.array(most), _binary((part / most[:, None]).astype(np.float16))],
                                                     names=["key", "most", "near"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rest = np.empty(0, np.int64), np.empty((0, width + 1), np.float32)
        for batch in batches:
            if not len(batch):
                continue
            keys = np.concatenate([key, batch["key"].to_numpy()])
            rows = np.vstack([rest, _matrix(batch["near"], np.float16, width + 1) * batch["most"].to_numpy()[:, None]])
            begin = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            keys, rows = keys[begin], np.add.reduceat(rows, begin, axis=0)
            key, rest = keys[-1:], rows[-1:]  # the next batch may go on with this word
            yield pa.RecordBatch.from_arrays([pa.array(keys[:-1]), _binary(rows[:-1].astype(np.float32))], names=["key", "near"])
        yield pa.RecordBatch.from_arrays([pa.array(key), _binary(rest.astype(np.float32))], names=["key", "near"])

    keys = df.where(F.col(tokens).isNotNull()).select(F.transform(tokens, lambda word: F.xxhash64(word)).alias("keys"))
    parts = keys.mapInArrow(add_up, "key bigint, most float, near binary")
    sums = stored(parts.repartition("key").sortWithinPartitions("key").mapInArrow(merge, "key bigint, near binary"), "co-occurrences")

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 2, width + 1))
        for batch in batches:
            rows = _matrix(batch["near"], np.float32, width + 1).astype(float)
            scaled = rows * shared.value[batch["key"].to_numpy() & (BUCKETS - 1)][:, None]
            total[:-1] += scaled.T @ scaled
            total[-1] += rows.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = sums.mapInArrow(products, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((width + 2) * (width + 1))
    total[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    total = total.reshape(width + 2, width + 1)
    # takes from each row what the word's number of neighbours leads to expect
    centre = np.vstack([np.eye(width), -total[-1, :-1] / max(total[-1, -1], 1.0)])
    axes = centre @ np.linalg.eigh(centre.T @ total[:-1] @ centre)[1][:, ::-1][:, :size]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scale = shared.value[batch["key"].to_numpy() & (BUCKETS - 1)]
            rows = (_matrix(batch["near"], np.float32, width + 1) * scale[:, None]) @ axes
            vectors = pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, size), pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch["word"], vectors], names=["word", "vector"])

    named = vocabulary.select("key", "word").join(sums, "key")
    return vocabulary.select("word", "count"), named.mapInArrow(project, "word string, vector array<double>")
