"""Packs documents into as few token sequences of a fixed length as possible.

Only how many pieces of each length there are matters for that, so the problem is solved on
the histogram of lengths, which never has more rows than a sequence has tokens:

1. Configuration program.  A configuration is a choice of lengths that fit one sequence
   together.  The linear program asks how often to use each so that all pieces are placed.
   Multiplicative weights solve it: each round prices the lengths by how far they lag behind,
   a knapsack table finds the dearest configuration, and that is used for a share of what is left.
2. Rounding.  Each configuration is used a whole number of times; the pieces that remain are
   packed largest first, as many equal sequences at once as there are pieces for.
3. Placement.  Pieces of one length are numbered in Spark, in chunks of bounded size, and the
   number leads to the sequence and the place in it.

NULL and empty texts are documents of one token, the end mark.  Repeated rows are packed one by
one.  A document longer than a sequence is cut into full pieces, of which the first may be shorter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrow_text import in_parts
from quarry.llm.byte_tokens import byte_encoding, default_ranks, token_ids
from quarry.session import stored
from quarry.sources.tables import read_table

CAPACITY = 2048
#: The id that ends every document.
END_ID = 0
#: Rounds of one pass of the linear program, passes at most, and the share of the pieces left that a round places.
ROUNDS, PASSES, SHARE = 200, 6, 0.3
#: How fast a length that lags behind gets dearer, and how far from the lower bound a plan may end.
STEP, GAP = 0.1, 0.001
#: Pieces of one length that are numbered in one task.
CHUNK = 1_000_000


def token_pieces(text: Column, rank_file: str, capacity: int = CAPACITY) -> Column:
    """Array of the pieces of each text: ``piece``, ``start``, ``length`` and ``ids``, 32 bits each."""
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids:binary>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = byte_encoding(rank_file)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            for a, b in in_parts(texts):
                ends, rows = [0], ([], [], [], [])
                for t in texts[a:b]:
                    ids = np.append(token_ids(encoding, t, special=True), np.uint32(END_ID)).astype("<u4")
                    bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
                        for row, value in zip(rows, (i, start, end - start, ids[start:end].tobytes())):
                            row.append(value)
                    ends.append(len(rows[0]))
                pieces = pa.StructArray.from_arrays([pa.array(r, k) for r, (_, k) in zip(rows, fields)], names=[n for n, _ in fields])
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)

    return cut(text)


def _dearest(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> dict[int, int]:
    """The most valuable multiset of lengths that fits: {index of length: times}.  ``lengths`` ascend."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        values = best[room - lengths[:fitting[room]]] + prices[:fitting[room]]
        top = int(values.argmax())
        best[room], last[room] = values[top], top
    chosen: dict[int, int] = {}
    while last[capacity] >= 0:
        top = int(last[capacity])
        chosen[top] = chosen.get(top, 0) + 1
        capacity -= int(lengths[top])
    return chosen


def _rounded(plan: list[tuple[float, dict[int, int]]], lengths: np.ndarray, counts: np.ndarray, capacity: int):
    """A fractional plan with whole uses, and the pieces that remain packed largest first."""
    rest, packed, total = counts.copy(), [], {}
    for used, chosen in plan:
        key = tuple(sorted(chosen.items()))
        total[key] = total.get(key, 0) + used
    for key, used in total.items():
        if used := int(used + 1e-6):
            chosen = dict(key)
            packed.append((used, chosen))
            for i, n in chosen.items():
                rest[i] -= used * n
    while rest.any():
        room, chosen = capacity, {}
        for i in np.flatnonzero(rest)[::-1].tolist():
            if n := min(room // int(lengths[i]), int(rest[i])):
                chosen[i] = n
                room -= n * int(lengths[i])
        used = min(int(rest[i]) // n for i, n in chosen.items())
        for i, n in chosen.items():
            rest[i] -= used * n
        packed.append((used, chosen))
    return packed


def pack_lengths(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Configurations that place every piece: how many sequences use each, and {length: times}.

    Lengths that are left over late in one pass start the next pass dearer.  Passes end when the
    plan is within ``GAP`` of a lower bound: the tokens by themselves, or the value of all pieces
    at the prices of some round, of which no sequence can hold more than the dearest configuration.
    """
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[n] for n in lengths.tolist()])
    bound, best, weights = float(lengths @ counts) / capacity, None, np.zeros(len(lengths))
    for _ in range(PASSES):
        left, plan = counts.astype(float), []
        for turn in range(ROUNDS):
            open_ = np.flatnonzero(left >= 1)
            if not len(open_):
                break
            weights[open_] += STEP * (left[open_] / counts[open_] - left.sum() / counts.sum())
            prices = lengths[open_] * np.exp(weights[open_])
            chosen = _dearest(lengths[open_], prices, capacity)
            if len(open_) == len(lengths):
                bound = max(bound, float(prices @ counts) / sum(prices[i] * n for i, n in chosen.items()))
            chosen = {int(open_[i]): n for i, n in chosen.items()}
            used = SHARE * min(left[i] / n for i, n in chosen.items())
            plan.append((used, chosen))
            for i, n in chosen.items():
                left[i] -= used * n
        packed = _rounded(plan, lengths, counts, capacity)
        if best is None or sum(n for n, _ in packed) < sum(n for n, _ in best):
            best = packed
        if sum(n for n, _ in best) <= math.ceil(bound * (1 + GAP) - 1e-6):
            break
    return [(used, {int(lengths[i]): n for i, n in chosen.items()}) for used, chosen in best]


def _places(packed: list[tuple[int, dict[int, int]]]):
    """Maps the n-th piece of a length to its sequence and offset."""
    numbered: dict[int, int] = {}
    rows, sequence = [], 0
    for used, chosen in packed:
        offset = 0
        for length, times in chosen.items():
            first = numbered.get(length, 0)
            rows.append((length, first, times, sequence, offset))
            numbered[length] = first + used * times
            offset += length * times
        sequence += used
    length, first, times, sequences, offsets = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    starts = length << 48 | first

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        size, number = lengths.to_numpy(), numbers.to_numpy()
        row = np.searchsorted(starts, size << 48 | number, side="right") - 1
        copy, slot = np.divmod(number - first[row], times[row])
        return pa.StructArray.from_arrays([pa.array(sequences[row] + copy), pa.array(offsets[row] + slot * size)],
                                          names=["sequence_id", "offset"])

    return place


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with a column ``length``, at most ``capacity``) with ``sequence_id`` and ``offset``.

    The pieces are stored once; equal lengths are spread over chunks by their place in the files.
    """
    table = stored(pieces.select(F.struct(*pieces.columns).alias("row"), F.col("length").cast("long").alias("size")), "pieces")
    counted = table.groupBy("size").agg(F.count("*").alias("n"))
    histogram = {r["size"]: r["n"] for r in counted.collect()}
    if not histogram:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    chunks = F.create_map(*[F.lit(x).cast("long") for size, n in histogram.items() if n > CHUNK for x in (size, -(-n // CHUNK))]
                          or [F.lit(0).cast("long"), F.lit(1).cast("long")])
    spread = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.coalesce(F.try_element_at(chunks, F.col("size")), F.lit(1)))
    in_chunks = table.select("row", "size", spread.alias("chunk"))
    before = Window.partitionBy("size").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = in_chunks.groupBy("size", "chunk").agg(F.count("*").alias("n")).select(
        "size", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("size", "chunk").orderBy("size")) - 1
    placed = in_chunks.withColumn("number", number).join(offsets, ["size", "chunk"]).select(
        "row", _places(pack_lengths(histogram, capacity))("size", F.col("number") + F.col("before")).alias("place"))
    return placed.select("row.*", "place.*")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids) of every sequence: the tokens of its pieces in order, as an array of ints."""

    @F.arrow_udf("array<int>")
    def joined(parts: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(b"".join(p), "<i4") for p in parts.to_pylist()], pa.list_(pa.int32()))

    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined("parts").alias("ids"))


def packed_documents(spark: SparkSession, root: str, rank_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Per piece of every document: the sequence it is packed into, its offset there and a checksum of its ids."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    pieces = documents.select("doc_id", F.explode(token_pieces(F.col("text"), rank_file or default_ranks(), capacity)).alias("p"))
    summed = pieces.select("doc_id", "p.piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32"))
    return place_pieces(summed, capacity)
