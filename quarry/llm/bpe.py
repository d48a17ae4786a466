"""Byte-pair encoding and decoding, with texts split where no merge can ever reach.

Two neighbouring bytes that stand together in no token of the vocabulary can never be
merged.  Such pairs are certain cuts: the fragments between them are encoded one by one
and their tokens are concatenated, with the same result as for the whole word.  Frequent
words and fragments are remembered within a bound, so most of a corpus is look-ups.

NULL and empty texts have no tokens and decode to the empty text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from quarry.llm.arrow_text import Remembered, as_bytes, in_parts
from quarry.llm.columns import sha256_hex
from quarry.sources.tables import read_table


#: Words and fragments that one Python worker remembers.
CHUNKS, FRAGMENTS = 200_000, 20_000
#: Characters below the first combining mark, which Unicode normalises one by one.
_SIMPLE = [chr(c) for c in range(0x300) if chr(c).isprintable() and not chr(c).isspace()]


def _byte_names() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {b: 0x100 + i for i, b in enumerate(sorted(set(range(256)) - shown))}


_BYTE_NAMES = _byte_names()


class FragmentEncoder:
    """Encodes texts with a tokenizers file whose model is BPE with a mark for word ends.

    Words of Latin letters are normalised by a table of characters and split by the file's own
    expression; the library's normalizer and splitter, slower for one word, take the rest.
    """

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.inner = BPE(vocab=model["vocab"], merges=merges, cache_capacity=0)
        self.final = BPE(vocab=model["vocab"], merges=merges, cache_capacity=0, end_of_word_suffix=self.suffix or None)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        bodies = [token.removesuffix(self.suffix) for token in model["vocab"] if token not in special]
        self.joined = {pair for body in bodies for pair in zip(body, body[1:])}
        self.simple = frozenset(_SIMPLE)
        self.normal_table = str.maketrans({c: self._normal(c) for c in _SIMPLE})
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split_words = regex.compile(split["pattern"]["Regex"]).findall
        self.fragment = Remembered(lambda f: [t.id for t in self.inner.tokenize(f)], FRAGMENTS)
        self.chunk = Remembered(self._chunk, CHUNKS)

    def fragments(self, word: str) -> list[str]:
        """``word`` cut between all neighbours that no token holds side by side."""
        if self.joined.issuperset(zip(word, word[1:])):
            return [word]
        out, start = [], 0
        for i, pair in enumerate(zip(word, word[1:]), 1):
            if pair not in self.joined:
                out.append(word[start:i])
                start = i
        return [*out, word[start:]]

    def _normal(self, text: str) -> str:
        return self.normalizer.normalize_str(text) if self.normalizer else text

    def _words(self, text: str) -> list[str]:
        if self.simple.issuperset(text):
            words = self.split_words(text.translate(self.normal_table))
            return words if text.isascii() else [w.encode().decode("latin-1").translate(_BYTE_NAMES) for w in words]
        return [word for word, _ in self.pre_tokenizer.pre_tokenize_str(self._normal(text))]

    def _plain(self, text: str) -> list[int]:
        ids = []
        for word in self._words(text):
            *inner, last = self.fragments(word)
            for f in inner:
                ids += self.fragment[f]
            ids += [t.id for t in self.final.tokenize(last)]
        return ids

    def _chunk(self, chunk: bytes) -> bytes:
        """Tokens of a run of characters other than ASCII white space, as 32-bit integers."""
        chunk = chunk.decode()
        if self.special_pattern is None or not self.special_pattern.search(chunk):
            ids = self._plain(chunk)
        else:
            ids = [i for part in self.special_pattern.split(chunk) if part
                   for i in ([self.special[part]] if part in self.special else self._plain(part))]
        return array("i", ids).tobytes()

    def encode(self, text: bytes) -> np.ndarray:
        """Tokens of a text in UTF-8; no token holds white space, so it is a cut as well."""
        return np.frombuffer(b"".join(map(self.chunk.__getitem__, text.split())), np.int32)


@lru_cache(maxsize=2)
def fragment_encoder(tokenizer_file: str) -> FragmentEncoder:
    return FragmentEncoder(tokenizer_file)


@lru_cache(maxsize=2)
def token_names(tokenizer_file: str) -> np.ndarray:
    """The text of every token, by id."""
    known = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True)
    names = np.empty(max(known.values()) + 1, object)
    names[list(known.values())] = list(known)
    return names


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids of each text as an array of ints."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = fragment_encoder(tokenizer_file)
        for batch in batches:
            texts = as_bytes(batch)
            for a, b in in_parts(texts):
                yield pa.array([encoder.encode(t) for t in texts[a:b]], pa.list_(pa.int32()))

    return encoded(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The tokens' own texts joined by spaces, as for any tokenizer without a decoder."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = token_names(tokenizer_file)
        for rows in batches:
            ids, ends = rows.values.to_numpy(), rows.offsets.to_numpy()
            texts = [ids[a:b] for a, b in zip(ends, ends[1:])]
            for a, b in in_parts(texts, 1_000_000):
                yield pa.array([" ".join(names[t].tolist()) for t in texts[a:b]], pa.string())

    return decoded(ids)


def _default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoding_round_trip(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document, and digests of its ids and of their decoded text.

    ``tokenizer_file`` defaults to the 49k word-end vocabulary in the folder TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or _default_tokenizer()
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = documents.select("doc_id", encode(F.col("text"), tokenizer_file).alias("ids"))
    return encoded.select("doc_id", "ids", decode(F.col("ids"), tokenizer_file).alias("decoded")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        sha256_hex(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256_hex(F.col("decoded")).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: every document with its token ids in the column ``token_ids``."""
    return documents.withColumn("token_ids", encode(F.col("text"), _default_tokenizer()))
