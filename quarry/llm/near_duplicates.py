"""Near-duplicate groups: a Jaccard join on word n-grams by parity sketches.

A text counts as the set of its n-grams.  Two sets of similarity s or more differ in few
elements, and how few follows from their sizes.  The join uses that three times:

1. Sketches.  Every n-gram is hashed into one of many cells and XORed into it.  One n-gram
   changes one cell, so the number of unequal cells never exceeds the symmetric difference.
2. Pigeonhole.  A sketch has more filled cells than a linked pair may have differences, so
   linked sets share a few filled cells.  Cells are joined within bands of set sizes.
   If chance leaves too few cells filled, the set is sketched again with another seed;
   both partners of a pair that one seed could miss do so, hence no link is lost.
3. Verification.  Candidate pairs are compared exactly, on their n-grams.

Equal sets are one node from the start.  In each cell the most central set is compared with
all others first, which ties a large group together in linearly many comparisons.  Only
pairs that are still in different groups are then compared directly.

A text shorter than the n-gram is one n-gram.  NULL and empty texts have none and link with
nothing, nor do documents without an id.  Repeated rows are equal sets and share a group.
Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrow_text import as_bytes, hashed_words, in_parts, mix, window_hashes
from quarry.session import discard, stored
from quarry.sources.tables import read_table

#: Similarity in percent and words per n-gram of the pipeline's near-duplicate stage.
STAGE_WORDS, STAGE_PERCENT = 5, 80
#: Sets remembered by a task, so that it sketches the copies among its texts once.
SKETCHED_SETS = 500_000
#: Sets of one cell that are compared in one block.
BLOCK_SETS = 1024


def ngram_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct n-grams, A to Z in lower case."""
    for first, last in in_parts(texts):
        hashes, ends = hashed_words(texts[first:last])
        runs, start = window_hashes(hashes, words), 0
        for end in ends.tolist():
            found = runs[start: end - words + 1] if end - start >= words else window_hashes(hashes[start:end], max(end - start, 1))
            found, start = np.sort(found), end
            yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def ngram_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of one text."""
    return next(ngram_sets([text], words))


def set_hash(ngrams: np.ndarray) -> int:
    """A signed 64-bit name of a set, the same for equal sets."""
    with np.errstate(over="ignore"):
        return int(mix(mix(ngrams).sum(keepdims=True) + np.uint64(len(ngrams)))[0].view(np.int64))


def most_differences(size: int, percent: int) -> int:
    """The largest symmetric difference between a set of ``size`` and any set linked with it."""
    return size * (100 - percent) // percent


def spare_cells(band: int) -> int:
    """How many more cells than one any linked pair in a band of sizes shares, so that each may skip as many."""
    return max(min(6, (1 << band) // 16), (1 << band) // 32)


def band_cells(band: int, percent: int) -> int:
    """The number of cells of a sketch for sets of 2^band n-grams up to twice as many."""
    return (most_differences(2 << band, percent) + spare_cells(band)) * 13 // 10 + 4


def _cells_used(size: int, band: int, percent: int) -> int:
    """How many of a band's cells a set of ``size`` is joined on; never falls as the size grows.

    Enough that, on average, more of them are filled than differences are allowed and cells
    are spare, also for the smallest partner.  All sizes with the same allowed differences use as many as the
    smallest of them, as a larger one that used fewer could miss its smaller partners.
    """
    allowed, cells = most_differences(size, percent), band_cells(band, percent)
    smallest = -(-allowed * percent // (100 - percent))
    filled = 1 - math.exp(-smallest / cells)
    return min(cells, math.ceil((allowed * 100 / percent + math.sqrt(allowed) / 2 + spare_cells(band) + 1) / filled) + 1)


def sketch_keys(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the filled cells of a set's parity sketches, with the band in the last six bits.

    Linked unequal sets share more than ``spare_cells`` of them in one band.
    A set whose differences to any partner are none has no unequal partner and no key.
    Sets close to the lower end of their band of sizes are sketched for the band below too.
    """
    size = len(ngrams)
    allowed = most_differences(size, percent)
    if not allowed:
        return np.zeros(0, np.uint64)
    keys, top = [], size.bit_length() - 1
    smallest_partner = -(-size * percent // 100)
    for band in range(smallest_partner.bit_length() - 1, top + 1):
        cells, spare = band_cells(band, percent), spare_cells(band)
        use, shared = (_cells_used(n, band, percent) for n in (size, smallest_partner))
        filled, seed = 0, 0
        while filled <= allowed + spare:
            salt = np.uint64((seed * 64 + band + 1) * 0x9E3779B97F4A7C15 % 2**64)
            scattered = np.sort(mix(ngrams ^ salt))
            cell = ((scattered >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
            parity, cell = np.bitwise_xor.reduceat(scattered, starts), cell[starts]
            keys.append(mix(mix(parity[cell < use] ^ salt) + cell[cell < use]) & ~np.uint64(63) | np.uint64(band))
            filled, seed = int((cell < shared).sum()), seed + 1
    return np.concatenate(keys)


def parity_bits(ngrams: np.ndarray) -> bytes:
    """The parities of the n-grams hashed to each of 1024 bits, or of half as many as n-grams if that is more.

    Bits are few enough to travel with every cell and enough to tell unrelated sets apart.
    """
    count = max(1024, 1 << (len(ngrams) // 2 - 1).bit_length())
    at = (mix(ngrams) >> np.uint64(32)).astype(np.int64) & (count - 1)
    return np.packbits(np.bincount(at, minlength=count) & 1, bitorder="little").tobytes()


def _folded(bits: np.ndarray, count: int) -> np.ndarray:
    """Rows of parity bits (uint64) as they would be with ``count`` words of 64 bits each."""
    return np.bitwise_xor.reduce(bits.reshape(len(bits), -1, count), axis=1)


def bits_apart(one: bytes, other: bytes) -> int:
    """How many parity bits of two sets differ, at most the size of their symmetric difference."""
    x, y = (np.frombuffer(b, np.uint64)[None] for b in (one, other))
    count = min(x.shape[1], y.shape[1])
    return int(np.bitwise_count(_folded(x, count) ^ _folded(y, count)).sum())


def _described(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, body, set, size, bits, keys) of every text.

    A task gives the parity bits and the sketch keys of a set once, with the first text that has it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            names, sizes, bits, keys = [], [], [], []
            known = batch["id"].is_valid().to_pylist()
            for has_id, ngrams in zip(known, ngram_sets(as_bytes(batch["text"]), words)):
                names.append(name := set_hash(ngrams))
                sizes.append(len(ngrams))
                new = has_id and name not in seen and len(ngrams) > 0
                if new:
                    if len(seen) >= SKETCHED_SETS:
                        seen.clear()
                    seen.add(name)
                bits.append(parity_bits(ngrams) if new else None)
                keys.append(np.unique(sketch_keys(ngrams, percent)).view(np.int64) if new else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["body"], pa.array(names, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(bits, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "body", "set", "size", "bits", "keys"])

    return texts.mapInArrow(run, "id bigint, body bigint, set bigint, size bigint, bits binary, keys array<bigint>")


def _shared_cells(described: DataFrame) -> DataFrame:
    """(key, set) of the cells that unequal sets share.

    Which keys are shared is known from sums made before the shuffle, and the join that picks
    their rows can be split, so a cell of very many sets never passes through one task.

    A linked pair shares more cells than are spare.  Each set therefore skips as many of its
    most crowded cells, such as those that hold nothing but a common passage: the least crowded
    cell of the pair is skipped by neither.
    """
    cells = described.select(F.explode("keys").alias("key"), "set")
    shared = stored(cells.groupBy("key").agg(F.min("set").alias("low"), F.max("set").alias("high"))
                    .where("low < high").select("key"), "shared-keys")
    rows = stored(cells.join(shared, "key"), "shared-rows")
    distinct = stored(rows.distinct(), "distinct-rows")
    band = F.col("key").bitwiseAND(63)
    spare = F.array(*[F.lit(spare_cells(b)) for b in range(64)])[band.cast("int")]
    crowded = Window.partitionBy("set", band).orderBy(F.desc("n"), "key")
    crowds = distinct.groupBy("key").agg(F.count("*").alias("n"))
    kept = stored(distinct.join(crowds, "key").withColumn("place", F.row_number().over(crowded))
                  .where(F.col("place") > spare).select("key", "set"), "shared-cells")
    discard(shared, rows, distinct)
    return kept


def _linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets whose similarity reaches ``percent``, as (a, b).

    Only pairs whose parity bits are close enough are compared on their texts, and only the
    texts of such pairs are read.
    """

    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(ngram_sets(as_bytes(one), words), ngram_sets(as_bytes(other), words)):
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    @F.arrow_udf("bigint")
    def apart(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array(map(bits_apart, one.to_pylist(), other.to_pylist()), pa.int64())

    def side(table: DataFrame, name: str, *columns: str) -> DataFrame:
        return table.select(F.col("set").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    near = stored(pairs.join(side(nodes, "a", "size", "bits"), "a").join(side(nodes, "b", "size", "bits"), "b").where(
        apart("bits_a", "bits_b") * (100 + percent) <= (100 - percent) * (F.col("size_a") + F.col("size_b"))).select("a", "b"),
        "near-pairs")
    named = near.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = stored(nodes.join(named, "set").select("set", "id", "body"), "wanted-texts")
    bodies = stored(texts.join(wanted.hint("merge"), ["id", "body"]).dropDuplicates(["set"]).select("set", "text"), "compared-texts")
    links = stored(near.join(side(bodies, "a", "text"), "a").join(side(bodies, "b", "text"), "b")
                   .where(similar("text_a", "text_b")).select("a", "b"), "verified-links")
    discard(near, wanted, bodies)
    return links


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots, the smallest of their component.

    Alternates two local rewirings: each node hands its larger neighbours, then its smaller
    ones, to the smallest node that it knows.  The list of links never grows, and ends as stars.
    """
    pairs = lambda e: e.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, edges = None, stored(pairs(links), "links")
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = pairs(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        now = stored(pairs(small), "links")
        discard(edges)
        edges = now


def _stars(cells: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set with the most central set of each of its cells.

    Central is what shares the most cells with others: the text that copies were made from
    rather than one of the copies, which may be too far from each other.
    """
    crowd = cells.groupBy("key").agg(F.count("*").alias("n"))
    shared = cells.join(crowd, "key").groupBy("set").agg(F.sum("n").alias("shared"))
    centers = cells.join(shared, "set").groupBy("key").agg(F.max(F.struct("shared", "set"))["set"].alias("center"))
    return cells.join(centers, "key").where("set != center").select(
        F.least("center", "set").alias("a"), F.greatest("center", "set").alias("b")).distinct()


def _close_pairs(percent: int, within: bool):
    """Compares two lists of sets, or one within itself, by their parity bits: the pairs that may still be linked."""
    pair = pa.struct([("a", pa.int64()), ("b", pa.int64())])

    def columns(block: pa.Array, count: int) -> tuple[np.ndarray, ...]:
        bits = block.field("bits").to_pylist()
        lengths, folded = np.array([len(b) // 8 for b in bits]), np.empty((len(bits), count), np.uint64)
        for length in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == length)
            folded[at] = _folded(np.frombuffer(b"".join([bits[i] for i in at]), np.uint64).reshape(len(at), length), count)
        return *[block.field(c).to_numpy() for c in ("set", "size", "root")], folded

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def close(one: pa.Array, other: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(one, other):
            fewest = min(pc.min(pc.binary_length(v.values.field("bits"))).as_py() for v in (x, y)) // 8
            (set_x, size_x, root_x, bits_x), (set_y, size_y, root_y, bits_y) = (columns(v.values, fewest) for v in (x, y))
            found = []
            for i in range(len(set_x)):
                rest = slice(i + 1 if within else 0, None)
                sizes = size_y[rest]
                near = np.flatnonzero((root_y[rest] != root_x[i]) & (
                    100 * np.minimum(sizes, size_x[i]) >= percent * np.maximum(sizes, size_x[i]))) + rest.start
                apart = np.bitwise_count(bits_y[near] ^ bits_x[i]).sum(axis=1, dtype=np.int64)
                near = near[apart * (100 + percent) <= (100 - percent) * (size_y[near] + size_x[i])]
                found += [{"a": min(s, int(set_x[i])), "b": max(s, int(set_x[i]))} for s in set_y[near].tolist()]
            out.append(found)
        return pa.array(out, pa.list_(pair))

    return close


def _open_pairs(cells: DataFrame, nodes: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that share a cell, are not yet connected and have close parity bits.

    Linked sets of sizes m and n differ in at most (1 - s) / (1 + s) * (m + n) n-grams, and
    their parity bits in no more.  A cell of many sets is compared in blocks of bounded size,
    and only pairs within that distance become rows.  The largest connected group of a cell
    is never compared with itself.
    """
    placed = stored(cells.join(roots.withColumnRenamed("node", "set"), "set", "left").select(
        "key", "set", F.coalesce("root", "set").alias("root")), "placed-cells")
    groups = placed.groupBy("key", "root").agg(F.count("*").alias("n"))
    mixed = groups.groupBy("key").agg(F.max(F.struct("n", "root"))["root"].alias("main"),
                                      F.count("*").alias("roots"), F.sum("n").alias("n")).where("roots > 1")
    rows = stored(placed.join(mixed.drop("roots"), "key"), "open-cells")
    discard(placed)
    members = rows.join(nodes.select("set", "size", "bits"), "set")
    sets = F.collect_list(F.struct("set", "size", "root", "bits")).alias("sets")

    single = members.where(F.col("n") <= BLOCK_SETS).groupBy("key").agg(sets)
    block = F.pmod(F.xxhash64("set"), F.ceil(F.col("n") / BLOCK_SETS))
    blocks = stored(members.where(F.col("n") > BLOCK_SETS)
                    .groupBy("key", (F.col("root") == F.col("main")).alias("is_main"), block.alias("block")).agg(sets), "cell-blocks")
    side = lambda n: blocks.select("key", *[F.col(c).alias(f"{c}_{n}") for c in ("is_main", "block", "sets")])
    compared = side("a").where("NOT is_main_a").join(side("b"), "key").where("is_main_b OR block_a <= block_b")
    found = single.select(F.explode(_close_pairs(percent, True)("sets", "sets")).alias("p")).union(
        compared.select(F.explode(_close_pairs(percent, False)("sets_a", "sets_b")).alias("p")))
    pairs = stored(found.select("p.*").distinct(), "open-pairs")
    discard(rows, blocks)
    return pairs


def near_duplicate_groups(documents: DataFrame, words: int, percent: int, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """(id, body, size, group) of every document row.

    ``body`` is the hash of the text, ``size`` its number of n-grams and ``group`` the smallest
    id that links of similarity ``percent`` or more lead to.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    described = stored(_described(texts, words, percent), "ngram-sets")
    profiles = stored(described.select("id", "body", "set", "size"), "set-names")
    cells = _shared_cells(described)
    nodes = stored(described.where("bits IS NOT NULL").join(cells.select("set").distinct(), "set")
                   .groupBy("set", "size").agg(F.min(F.struct("id", "body", "bits")).alias("n")).select("set", "size", "n.*"), "cell-sets")
    discard(described)

    stars = _linked(_stars(cells), nodes, texts, words, percent)
    roots = connected_components(stars)
    open_pairs = _open_pairs(cells, nodes, roots, percent)
    more = _linked(open_pairs, nodes, texts, words, percent)
    if not more.isEmpty():
        roots = connected_components(more.union(roots))
    discard(cells, nodes, stars, open_pairs, more)

    members = profiles.where("id IS NOT NULL AND size > 0").groupBy("set").agg(F.min("id").alias("first")).join(
        roots.withColumnRenamed("node", "set"), "set", "left").select("set", "first", F.coalesce("root", "set").alias("root"))
    groups = members.join(members.groupBy("root").agg(F.min("first").alias("group")), "root").select("set", "group")
    found = stored(profiles.join(groups, "set", "left").select(
        "id", "body", "size", F.when(F.col("id").isNotNull(), F.coalesce("group", "id")).alias("group")), "document-groups")
    discard(profiles)
    return found


def duplicate_report(spark: SparkSession, root: str, words: int = 4, percent: int = 85) -> DataFrame:
    """Per document: how many word n-grams it has, and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, root, "documents").select("doc_id", "text"), words, percent)
    return groups.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                         F.col("group").alias("component_id"))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: of every near-duplicate group the document with the smallest id.

    Rows that repeat a document with its id and text go as well.
    """
    groups = near_duplicate_groups(documents, STAGE_WORDS, STAGE_PERCENT)
    others = groups.where(F.col("id") != F.col("group")).select("id", "body")
    packed = documents.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("body"), F.struct(*documents.columns).alias("row"))
    return packed.join(others, ["id", "body"], "left_anti").dropDuplicates(["id", "body"]).select("row.*")
