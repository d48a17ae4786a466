"""A byte-level BPE vocabulary read from its rank file."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

END_OF_TEXT = "<|endoftext|>"
#: How texts are split before merging: contractions, letters, digits, other signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks() -> str:
    """The 50k byte-level vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def byte_ranks(rank_file: str) -> dict[bytes, int]:
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def byte_encoding(rank_file: str) -> tiktoken.Encoding:
    """The vocabulary with one special token, the end of a text, after all others."""
    ranks = byte_ranks(rank_file)
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str, special: bool) -> np.ndarray:
    """Ids of a text; with ``special``, the end-of-text mark inside it is one token."""
    return encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
