"""Text corpus and embedding jobs: lines, word counts, term weights, embeddings, nearest
neighbours and a small neural classifier.

Documents are split into lines and tokens with native string functions.
Word counts are partial aggregates, so a very frequent word costs one row per
task before the shuffle.  Outputs that repeat a word once per occurrence are
generated from the counts in bounded chunks spread over many tasks instead of
joining every occurrence back to its count (``aggregates.word_stats``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import split_lines, split_spaces, split_whitespace
from quarry.models import classifiers as M
from quarry.models.metrics import accuracy
from quarry.operators import aggregates as A
from quarry.operators import features as E
from quarry.operators import ordered as O
from quarry.operators import relational as R
from quarry.session import scratch_path, stored
from quarry.sources.files import read_libsvm
from quarry.sources.tables import read_table

GREP_NEEDLE = "Spark"
MIN_WORD_LENGTH = 3
NUM_FEATURES = 1 << 20
QUERY_VECTOR = 0
NEIGHBOURS = 40


def _documents(spark, root):
    return R.spread(read_table(spark, root, "documents").select("doc_id", "text"))


def document_lines_of(documents: DataFrame) -> DataFrame:
    """One row per line: doc_id, 0-based line_no, line (terminators removed)."""
    return documents.select("doc_id", F.posexplode(split_lines("text")).alias("line_no", "line"))


def tokens_of(lines: DataFrame) -> DataFrame:
    """One row per single-space token of every line (empty tokens kept)."""
    return lines.select(F.explode(split_spaces("line")).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every single-space token of the lines."""
    return tokens_of(lines).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


# ------------------------------------------------------------------ queries

def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every document with its 0-based number."""
    return document_lines_of(_documents(spark, root))


def grep_lines(spark: SparkSession, root: str, needle: str = GREP_NEEDLE,
               invert: bool = False) -> DataFrame:
    """Lines containing ``needle`` literally (or, with ``invert``, lines without it)."""
    return R.grep_lines(document_lines_of(_documents(spark, root)), "line", needle, invert)


def letter_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines containing a lower-case 'a' and lines containing a lower-case 'b'."""
    lines = document_lines_of(_documents(spark, root))
    return A.count_where(lines, {"lines_with_a": F.col("line").contains("a"),
                                 "lines_with_b": F.col("line").contains("b")})


def word_count_sorted(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Whole word-count job: read lines, count words, write (count, word) sorted by count.

    Positions come from the distributed index over (occurrences, word).  The
    ranked table is written once as parquet; the sorted '(count,word)' text
    lines are derived from that stored copy, which is also what is returned.
    """
    counts = word_counts(document_lines_of(_documents(spark, root)))
    ranked = O.with_index(counts, ["occurrences", "word"], "position").select(
        (F.col("position") + 1).alias("position"), "word", "occurrences")
    output = output or scratch_path(spark, "word_counts")
    ranked.write.mode("overwrite").parquet(f"{output}/ranked")
    stored = spark.read.parquet(f"{output}/ranked")
    (stored.orderBy("position")
     .select(F.format_string("(%d,%s)", F.col("occurrences"), F.col("word")).alias("value"))
     .write.mode("overwrite").text(f"{output}/lines"))
    return stored


def top_word(spark: SparkSession, root: str) -> DataFrame:
    """The largest (occurrences, word) pair."""
    counts = word_counts(document_lines_of(_documents(spark, root)))
    return A.max_record(counts, ["occurrences", "word"])


def text_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total lines, words, comma-separated fields and characters."""
    return A.text_totals(document_lines_of(_documents(spark, root)), "line")


def word_length_stats(spark: SparkSession, root: str, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Each occurrence of a word of at least ``min_length`` characters, with its total count."""
    return A.word_stats(document_lines_of(_documents(spark, root)), "line", min_length)


def sum_numeric_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Count and exact sum of the integer tokens of all documents."""
    return A.sum_numeric_tokens(_documents(spark, root), "text")


def terms_by_document(documents: DataFrame) -> DataFrame:
    """(doc_id, term) per occurrence, all terms of a document in one partition.

    Terms can then be counted where they are split: only the texts, not one row per term,
    pass through a shuffle.  The number of partitions is given, as Spark merges others by the
    size of their texts, and the many counts of a merged one spill to disk.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return documents.repartition(partitions, "doc_id").select("doc_id", F.explode(split_whitespace("text")).alias("term"))


def tf_idf_terms(spark: SparkSession, root: str) -> DataFrame:
    """Term frequency times inverse document frequency of every term of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text").where(F.col("text").isNotNull())
    return E.tf_idf(terms_by_document(docs), "doc_id", "term", docs, store_counts=True)


def hashed_term_counts(spark: SparkSession, root: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Term counts per document in hashed buckets of a fixed-size feature space."""
    docs = _documents(spark, root).where(F.col("text").isNotNull()).select(
        "doc_id", split_whitespace("text").alias("tokens"))
    return E.hashed_counts(docs, "doc_id", "tokens", num_features, "bucket", "count")


def word_vectors(spark: SparkSession, root: str, size: int = 100, min_count: int = 5,
                 seed: int = 0) -> DataFrame:
    """Vectors, learned from neighbouring words, of every word seen at least ``min_count`` times."""
    docs = _documents(spark, root).where(F.col("text").isNotNull()).select(
        split_whitespace("text").alias("tokens"))
    _, vectors = E.word_vectors(docs, "tokens", size, min_count, seed)
    return vectors


def _vectors(spark, root) -> DataFrame:
    emb = read_table(spark, root, "embeddings")
    ok = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull())
    return emb.where(ok).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"),
                                "label")


def vector_normalize(spark: SparkSession, root: str, p: float = 2.0) -> DataFrame:
    """Every embedding scaled to unit p-norm."""
    return _vectors(spark, root).select("vec_id", E.normalize("vector", p).alias("normalized"))


def nearest_vectors(spark: SparkSession, root: str, query: int = QUERY_VECTOR,
                    k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` embeddings most similar by cosine to one query embedding."""
    return E.nearest(_vectors(spark, root), "vec_id", "vector", query, k)


def read_labelled_vectors(spark: SparkSession, path: str) -> DataFrame:
    """(vec_id, vector, label) from text lines ``label index:value ...``; vectors stay sparse, ids are numbered."""
    rows = read_libsvm(spark, path).select(F.monotonically_increasing_id().alias("vec_id"), F.col("features").alias("vector"),
                                           F.col("label").cast("int").alias("label"))
    return stored(rows, "labelled-vectors")


def perceptron_classifier(spark: SparkSession, root: str, hidden=(5, 4), seed: int = 1234,
                          max_iter: int = 100, block: int = 128, source: str | None = None, output: str | None = None) -> DataFrame:
    """Two-hidden-layer network on labelled vectors, fitted on 60% and scored on 40%.

    ``source`` names a sparse labelled text file to use instead of the table of embeddings.
    The accuracy on the scored rows is written to ``output``.
    """
    rows = (read_labelled_vectors(spark, source) if source else _vectors(spark, root)).where(F.col("label").isNotNull())
    split = E.random_split(rows, [0.6, 0.4], seed, ["vec_id"])
    scored = M.perceptron(split.where("split = 'train'"), split.where("split = 'test'"),
                          "vector", "label", hidden=hidden, seed=seed, max_iter=max_iter,
                          block=block)
    scored = stored(scored.select("vec_id", F.col("label").cast("int"), F.col("prediction").cast("int")), "scored-vectors")
    accuracy(scored).write.json(output or scratch_path(spark, "perceptron-accuracy"))
    return scored


# ------------------------------------------------------------ reference SQL

_LINES_SQL = r"""
    SELECT doc_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS line_no, unnest(parts) AS line
    FROM (SELECT doc_id, CASE WHEN regexp_matches(text, '[\r\n]$') THEN parts0[1:len(parts0) - 1]
                              ELSE parts0 END AS parts
          FROM (SELECT doc_id, text, regexp_split_to_array(text, '\r\n|\r|\n') AS parts0
                FROM documents WHERE text IS NOT NULL))
"""

_WORDS_SQL = f"""
    SELECT unnest(string_split(line, ' ')) AS word FROM ({_LINES_SQL})
"""

DOCUMENT_LINES_SQL = _LINES_SQL

GREP_LINES_SQL = f"""
    SELECT * FROM ({_LINES_SQL}) WHERE contains(line, '{GREP_NEEDLE}')
"""

LETTER_LINE_COUNTS_SQL = f"""
    SELECT CAST(count(*) FILTER (WHERE contains(line, 'a')) AS BIGINT) AS lines_with_a,
           CAST(count(*) FILTER (WHERE contains(line, 'b')) AS BIGINT) AS lines_with_b
    FROM ({_LINES_SQL})
"""

WORD_COUNT_SORTED_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY occurrences, word) AS BIGINT) AS position, word, occurrences
    FROM (SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM ({_WORDS_SQL}) GROUP BY word)
"""

TOP_WORD_SQL = f"""
    SELECT CAST(count(*) AS BIGINT) AS occurrences, word FROM ({_WORDS_SQL})
    GROUP BY word ORDER BY occurrences DESC, word DESC LIMIT 1
"""

TEXT_TOTALS_SQL = f"""
    SELECT CAST(count(*) AS BIGINT) AS lines,
           CAST(coalesce(sum(len(string_split(line, ' '))), 0) AS BIGINT) AS words,
           CAST(coalesce(sum(len(string_split(line, ','))), 0) AS BIGINT) AS fields,
           CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS characters
    FROM ({_LINES_SQL})
"""

WORD_LENGTH_STATS_SQL = f"""
    WITH c AS (SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM ({_WORDS_SQL}) GROUP BY word)
    SELECT w.word, CAST(length(w.word) AS INTEGER) AS length, c.occurrences
    FROM ({_WORDS_SQL}) w JOIN c ON c.word = w.word WHERE length(w.word) >= {MIN_WORD_LENGTH}
"""

_WS_TERMS_SQL = r"""
    SELECT doc_id, term FROM (SELECT doc_id, unnest(regexp_split_to_array(text, '\s+')) AS term
                              FROM documents WHERE text IS NOT NULL) WHERE term <> ''
"""

SUM_NUMERIC_TOKENS_SQL = f"""
    SELECT CAST(count(v) AS BIGINT) AS numeric_tokens,
           CAST(coalesce(sum(CAST(v AS DECIMAL(38, 0))), 0) AS DECIMAL(38, 0)) AS total
    FROM (SELECT TRY_CAST(term AS BIGINT) AS v FROM ({_WS_TERMS_SQL})
          WHERE regexp_full_match(term, '[+-]?[0-9]+'))
    WHERE v IS NOT NULL
"""

TF_IDF_TERMS_SQL = f"""
    WITH tf AS (SELECT doc_id, term, count(*) AS tf FROM ({_WS_TERMS_SQL}) GROUP BY 1, 2),
    dfq AS (SELECT term, count(*) AS dfreq FROM tf GROUP BY term),
    n AS (SELECT count(*) AS n FROM documents WHERE text IS NOT NULL)
    SELECT tf.doc_id, tf.term, CAST(tf.tf AS BIGINT) AS tf, ln((n.n + 1.0) / (dfq.dfreq + 1.0)) AS idf,
           tf.tf * ln((n.n + 1.0) / (dfq.dfreq + 1.0)) AS tf_idf
    FROM tf JOIN dfq USING (term) CROSS JOIN n
"""

VECTOR_NORMALIZE_SQL = """
    WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
               WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding)),
    n AS (SELECT vec_id, e, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS norm FROM v)
    SELECT vec_id, list_transform(e, lambda x: CASE WHEN norm = 0 THEN 0.0 ELSE x / norm END) AS normalized FROM n
"""

NEAREST_VECTORS_SQL = f"""
    WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
               WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding)),
    q AS (SELECT e AS qe, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS qn FROM v
          WHERE vec_id = {QUERY_VECTOR}),
    c AS (SELECT v.vec_id, list_dot_product(v.e, q.qe) / (q.qn * sqrt(list_dot_product(v.e, v.e))) AS cosine
          FROM v, q WHERE v.vec_id <> {QUERY_VECTOR} AND len(v.e) = len(q.qe) AND q.qn > 0
            AND list_dot_product(v.e, v.e) > 0)
    SELECT CAST(row_number() OVER (ORDER BY cosine DESC, vec_id) AS INTEGER) AS rank, vec_id, cosine
    FROM c ORDER BY cosine DESC, vec_id LIMIT {NEIGHBOURS}
"""
