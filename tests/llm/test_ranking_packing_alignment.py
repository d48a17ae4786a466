"""Lexical search, packing and token alignment against brute-force versions, on small invented rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import alignment, lexical_search, packing

ODD = [None, "", " \n ", "a", "É ß x\x1cy z", "one two one two", "x " * 3000, "a<|endoftext|>b </s>", "日本語 naïve — ▁ok", "\x00\t\r\n", "ab" * 4000]


def documents(spark, texts, ids=None):
    """Documents with columns whose names an operator might use itself."""
    rows = [(i, t, 1, "r", 2) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id int, row string, size int")


def test_ranking_equals_scoring_every_document(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "日本"]
    texts = [*ODD, *[" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(300)]]
    texts += texts[-20:]
    items = {"7": "w1 W2 w2, w3-É", "8": None, "9": "none here", "10": "w5", "11": " ".join(words), "12": "A a x"}
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
    held = [Counter(terms(t)) for t in texts]
    n_docs, total = sum(bool(h) for h in held), sum(h.total() for h in held)
    expected = []
    for item, text in items.items():
        scores = []
        for i, h in enumerate(held):
            score = 0
            for t in terms(text):
                if h[t]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in x for x in held) + 1)))
                    score += w * (1_000_000_000 * h[t] // (1000 * h[t] + 8 * (25 + 75 * h.total() * n_docs // total)))
            if score > 0:
                scores.append((-score, i))
        expected += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:10], 1)]
    queries = spark.createDataFrame(list(items.items()), "item_id string, text string")
    table = documents(spark, texts).repartition(3)
    assert sorted(map(tuple, lexical_search.rank_documents(table, queries).collect())) == sorted(expected)
    assert lexical_search.rank_documents(table.limit(0), queries).count() == 0
    assert lexical_search.rank_documents(table, queries.limit(0)).count() == 0


def test_several_blocks_of_queries_rank_alike(spark, monkeypatch):
    table = documents(spark, ["a b c", "a b", "c d", "a"])
    queries = spark.createDataFrame([(i, t) for i, t in enumerate(["a", "b c", "d", "c a"])], "item_id int, text string")
    whole = sorted(map(tuple, lexical_search.rank_documents(table, queries).collect()))
    monkeypatch.setattr(lexical_search, "BLOCK", 2)
    assert sorted(map(tuple, lexical_search.rank_documents(table, queries).collect())) == whole and len(whole) > 6


@pytest.mark.parametrize("lengths,most", [
    ([5], 1), ([10] * 7, 7), ([6, 4] * 50, 50), ([5] * 9 + [10], 6), ([3, 3, 4] * 40, 40), ([7, 2, 1] * 30 + [10] * 3, 33),
    ([6] * 30 + [5] * 10 + [4] * 30, 35)])
def test_lengths_are_packed_into_the_fewest_sequences(lengths, most):
    packed = packing.pack_lengths(Counter(lengths), 10)
    placed = Counter()
    for used, chosen in packed:
        assert sum(size * n for size, n in chosen.items()) <= 10
        placed.update({size: used * n for size, n in chosen.items()})
    assert placed == Counter(lengths) and sum(used for used, _ in packed) == most


def test_packed_sequences_hold_all_tokens_without_gaps(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "CHUNK", 3)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(5)
    texts = [*ODD, *[" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(1, 60))) for _ in range(80)], *["same"] * 20]
    pieces = documents(spark, texts).select("doc_id", "row", F.explode(packing.token_pieces(
        F.col("text"), packing.default_ranks(), 100)).alias("p")).select("doc_id", "row", "p.*", F.crc32("p.ids").alias("crc"))
    placed = packing.place_pieces(pieces, 100)
    rows = placed.collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        parts = sorted(by_document[i], key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts))) and len(parts) == -(-len(ids) // 100)
        assert np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist() == ids
        assert all(r.length == 100 for r in parts[1:]) and [r.start for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
        assert all(r.crc == zlib.crc32(r.ids) for r in parts)
    for members in by_sequence.values():
        end = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 100
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= 1.02 * total / 100 + 1
    sequences = {r.sequence_id: r.ids for r in packing.packed_sequences(placed).collect()}
    assert sum(map(len, sequences.values())) == total
    first = rows[0]
    assert sequences[first.sequence_id][first.offset:first.offset + first.length] == np.frombuffer(first.ids, "<i4").tolist()
    assert packing.place_pieces(pieces.limit(0), 100).count() == 0


def test_common_ends_of_random_cuts():
    rng = np.random.default_rng(7)
    for share in (0.02, 0.3, 0.9):
        for n in (1, 2, 5, 40, 3000):
            a, b = (np.unique(np.append(rng.choice(n, int(n * share) + 1), n)) for _ in range(2))
            found = alignment.common_ends(a, b, np.array([len(a) - 1]))
            assert a[found].tolist() == np.intersect1d(a, b).tolist()


def test_alignment_equals_plain_grouping(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    vocabulary = alignment.piece_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    rank_of = {i: t for t, i in alignment.byte_ranks(alignment.default_ranks()).items()}
    rng = random.Random(9)
    texts = [*ODD, *["".join(rng.choices(["the ", "token", "izer", " naïve", "\n", "  ", "ß", "qx", "zz", "日"], k=rng.randrange(1, 60))) for _ in range(60)], "the the the"]
    expected, seen, all_links = {}, Counter(), {}
    for i, text in enumerate(texts):
        groups, a, b = [], [], []
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, other.encode(text)
            sides = [[rank_of[t] for t in a], [vocabulary.bytes[t] for t in b]]
            if any(b"".join(s) != (" " + text).encode() for s in sides):
                a, b = [], []
            else:
                ends = [np.cumsum([len(t) for t in s]) for s in sides]
                start = [0, 0]
                for end in np.intersect1d(*ends):
                    stop = [int(np.searchsorted(e, end)) + 1 for e in ends]
                    groups.append((a[start[0]:stop[0]], b[start[1]:stop[1]]))
                    start = stop
        links = [(x, y) for g, h in groups for x in g for y in h]
        seen.update(set(links))
        all_links[i] = links
        text = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        expected[i] = (len(a), len(b), len(groups), len(links), hashlib.sha256(text.encode()).hexdigest() if text else "")
    highest = {}
    for (x, _), n in seen.items():
        highest[x] = max(highest.get(x, 0), n)
    aligned, pairs = alignment.align_documents(documents(spark, texts).repartition(3), alignment.default_ranks(),
                                               os.path.join(folder, "piece_bpe_32k.model"))
    rows = aligned.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == expected[r.doc_id], texts[r.doc_id]
        assert r.n_best == sum(seen[p] == highest[p[0]] for p in all_links[r.doc_id])
        assert r.count_sum == sum(seen[p] for p in all_links[r.doc_id])
    assert {(r.a, r.b): r.n for r in pairs.collect()} == dict(seen)
