"""Bounded samples of labelled documents to fit classifiers on, and the held-out share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import as_bytes
from quarry.llm.near_duplicates import ngram_set
from quarry.session import stored

#: Labelled rows that a classifier is fitted on at most.  Scoring covers every document.
FIT_ROWS = 30_000


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def training_texts(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                   rows: int = FIT_ROWS, distinct: bool = False) -> DataFrame:
    """(doc_id, text, label) of up to ``rows`` labelled documents outside the held-out fold.

    The rows are those with the smallest hash of their id, whatever the order of the table.
    They are few enough to be sent to the documents instead of the other way round.  With
    ``distinct``, near copies count once, so that the words of a copied text have no more say.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (
        fold_of(F.col("doc_id"), folds) != held_out)).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "training-texts")
    if not distinct:
        return texts

    @F.arrow_udf("bigint")
    def family(bodies: pa.Array) -> pa.Array:
        """The smallest n-gram of a text, which copies with few changes mostly share."""
        sets = [ngram_set(t, 5) for t in as_bytes(bodies)]
        return pa.array([int(s[0].view("int64")) if len(s) else None for s in sets], pa.int64())

    first = F.min_by(F.struct("doc_id", "text", "label"), F.struct("doc_id", "text"))
    return stored(texts.groupBy(family("text").alias("family")).agg(first.alias("t")).select("t.*"), "distinct-texts")
