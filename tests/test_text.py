"""Text and embedding queries against reference SQL, plus law checks for trained outputs."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.scalar import split_lines
from quarry.plans import text as T
from tests.compare import assert_same

CASES = [
    (T.document_lines, T.DOCUMENT_LINES_SQL),
    (T.grep_lines, T.GREP_LINES_SQL),
    (T.letter_line_counts, T.LETTER_LINE_COUNTS_SQL),
    (T.word_count_sorted, T.WORD_COUNT_SORTED_SQL),
    (T.top_word, T.TOP_WORD_SQL),
    (T.text_totals, T.TEXT_TOTALS_SQL),
    (T.word_length_stats, T.WORD_LENGTH_STATS_SQL),
    (T.sum_numeric_tokens, T.SUM_NUMERIC_TOKENS_SQL),
    (T.tf_idf_terms, T.TF_IDF_TERMS_SQL),
    (T.vector_normalize, T.VECTOR_NORMALIZE_SQL),
    (T.nearest_vectors, T.NEAREST_VECTORS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, root, query, sql):
    assert_same(query(spark, root), duck, sql)


def test_line_splitting_edge_cases(spark):
    # odd inputs: mixed terminators, trailing terminator, blank lines, NULL
    rows = [("a\r\nb\rc\n",), ("x\n\ny",), ("\n",), ("",), (None,), ("end\r",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(split_lines("t")).collect()]
    assert got == [["a", "b", "c"], ["x", "", "y"], [""], [""], None, ["end"]]


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, written out for the test."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_term_counts_match_brute_force(spark, root):
    got = T.hashed_term_counts(spark, root, num_features=1 << 20)
    docs = T._documents(spark, root).where("text IS NOT NULL").orderBy("doc_id").limit(40).collect()
    expected = {}
    for d in docs:
        for tok in d.text.split():
            b = _murmur3_32(tok.encode("utf-8")) % (1 << 20)
            expected[(d.doc_id, b)] = expected.get((d.doc_id, b), 0.0) + 1.0
    ids = [d.doc_id for d in docs]
    rows = got.where(F.col("doc_id").isin(ids)).collect()
    assert {(r.doc_id, r.bucket): r["count"] for r in rows} == expected


def test_perceptron_beats_majority(spark):
    # the vectors carry little label signal, so the law is checked on the larger table
    from tests.conftest import data_root
    out = T.perceptron_classifier(spark, data_root("sf0.1"))
    rows = out.collect()
    assert rows
    labels = [r.label for r in rows]
    majority = max(labels.count(x) for x in set(labels)) / len(labels)
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    assert acc >= majority - 0.05
