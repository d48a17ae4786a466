"""Exact token counts of every prefix of a text, from one pass over it.

In the tokenizers handled here no token runs on from a letter into white space or over
a line break.  The tokens of a text are therefore those of its units (a word with the
spaces before it, or a line break), and the count at the end of unit j is the count at
the end of unit j - 1 plus the tokens of unit j.  This recurrence fills a table of exact
counts at all unit ends; how many tokens a text has, whether it fits a limit and where
it has to be cut are then look-ups in the table, and the text is never encoded again.

NULL and empty texts have no tokens.  Each text is counted on its own, so repeated rows
and very long texts need nothing special.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import Remembered
from quarry.sources.tables import read_table

SPACE_MARK = "▁"
TOKEN_LIMIT = 4096

PREFIXES = "struct<n_tokens:bigint,ends:array<int>,counts:array<int>>"


class PrefixCounter:
    """Fills the table of prefix counts for the texts of one SentencePiece model."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("\n" in p or SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
            raise ValueError("pieces of this model cross white space, so units are not independent")
        self.start_tokens = len(self.model.encode("\n"))
        self.unit = Remembered(self._unit)
        self.spaced_word = Remembered(lambda word: self._unit(" " + word))

    def _unit(self, unit: str) -> int:
        """Tokens of a unit inside a text; the line break put before it keeps it from starting one."""
        return len(self.model.encode("\n" + unit)) - self.start_tokens

    def units(self, text: str) -> tuple[list[int], list[int]]:
        """Length and tokens of each unit of ``text``, in order.

        The model reads a text as if one space stood before it.
        """
        sizes, tokens = [], []
        for k, line in enumerate(text.split("\n")):
            if k:
                sizes.append(1)
                tokens.append(1 if k > 1 or text[0] != "\n" else self.start_tokens)
            if not line:
                continue
            words = line.split(" ")
            if "" in words or SPACE_MARK in line:
                units = re.findall(" *[^ ]+| +", ("" if k else " ") + line.replace(SPACE_MARK, " "))
                sizes += map(len, units)
                tokens += map(self.unit.__getitem__, units)
            else:
                sizes += [len(word) + 1 for word in words]
                tokens.append((self.unit if k else self.spaced_word)[words[0]])
                tokens += map(self.spaced_word.__getitem__, words[1:])
                if k:
                    sizes[-len(words)] -= 1
            if not k:
                sizes[0] -= 1
        return sizes, tokens

    def table(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Offsets of all unit ends in ``text``, and the tokens of the prefixes that end there."""
        sizes, tokens = self.units(text)
        return np.cumsum(sizes, dtype=np.int32), np.cumsum(tokens, dtype=np.int32)


@lru_cache(maxsize=2)
def prefix_counter(model_file: str) -> PrefixCounter:
    return PrefixCounter(model_file)


def prefix_counts(text: Column, model_file: str, keep_table: bool = True) -> Column:
    """Struct of ``n_tokens`` and the prefix table of each text: unit ``ends`` and ``counts``.

    Without ``keep_table`` the two arrays are left empty, for jobs that only need totals.
    """

    @F.arrow_udf(PREFIXES)
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = prefix_counter(model_file)
        for texts in batches:
            totals, ends, counts = [], [], []
            for t in texts.to_pylist():
                end, count = counter.table(t or "")
                totals.append(int(count[-1]) if len(count) else 0)
                ends.append(end if keep_table else ())
                counts.append(count if keep_table else ())
            kind = pa.list_(pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.array(totals, pa.int64()), pa.array(ends, kind), pa.array(counts, kind)],
                names=["n_tokens", "ends", "counts"])

    return counted(text)


def fitting_prefix(prefixes: Column, budget: int) -> Column:
    """Length of the longest prefix, cut at a unit end, that has at most ``budget`` tokens."""
    fits = F.size(F.filter(prefixes["counts"], lambda n: n <= budget))
    return F.coalesce(F.get(prefixes["ends"], fits - 1), F.lit(0))


def tokens_before(prefixes: Column, offset: Column) -> Column:
    """Tokens of the longest prefix that ends at a unit end no later than ``offset``."""
    return F.coalesce(F.get(prefixes["counts"], F.size(F.filter(prefixes["ends"], lambda e: e <= offset)) - 1),
                      F.lit(0))


def document_token_counts(spark: SparkSession, root: str, model_file: str | None = None,
                          limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds ``limit`` tokens, and how much of it fits.

    ``fitting_characters`` is where the text has to be cut for that, the whole length if it fits.
    ``model_file`` defaults to the 32k piece model in the folder TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                               prefix_counts(F.col("text"), model_file).alias("prefixes"))
    return counted.select("doc_id", "n_bytes", "prefixes.n_tokens", (F.col("prefixes.n_tokens") > limit).alias("over_limit"),
                          fitting_prefix(F.col("prefixes"), limit).alias("fitting_characters"))
