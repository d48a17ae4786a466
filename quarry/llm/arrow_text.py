"""Helpers for functions that read texts in Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sized

import numpy as np
import pyarrow as pa
import xxhash

#: Distinct words remembered by one Python worker.
REMEMBERED = 400_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The texts in UTF-8; NULL counts as empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def lower_ascii(text: bytes) -> bytes:
    """A to Z in lower case, all else unchanged."""
    return text.translate(_LOWER)


class Remembered(dict):
    """A function of one argument that keeps its latest results within a bound.

    Results are held in two halves.  When the newer one is full it becomes the older one, and
    what is asked for again moves back, so frequent arguments are never forgotten.
    """

    def __init__(self, function: Callable, limit: int = REMEMBERED):
        super().__init__()
        self.function, self.half, self.older = function, limit // 2, {}

    def __missing__(self, key):
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        self[key] = value
        return value


_HASHES = Remembered(xxhash.xxh3_64_intdigest)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that sums and products of hashes stay well spread."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, by doubling shorter runs."""
    if len(hashes) < size:
        return hashes[:0]
    out, at, run, width = None, 0, hashes, 1
    with np.errstate(over="ignore"):
        while True:
            if size & width:
                part = run[at: at + len(hashes) - size + 1]
                out = part if out is None else mix(out * np.uint64(0x9E3779B97F4A7C15) + part)
                at += width
            if at == size:
                return out
            run = mix(run[:-width] * np.uint64(0xD6E8FEB86659FD93) + run[width:])
            width *= 2


def in_parts(texts: list[Sized], limit: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``limit`` bytes or tokens, one longer text at least."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


#: A to Z in lower case and every ASCII white space as a space.
WORDS = bytes(32 if c in b" \t\n\x0b\x0c\r" else c for c in _LOWER)
#: The same with every ASCII character but letters and digits as a space.
TERMS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in _LOWER)
#: Bytes of text whose words are hashed at once, and the odd base of the hash.
_PIECE, _BASE = 1 << 17, 0xD6E8FEB86659FD95
_SPREAD = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * _PIECE), _powers(pow(_BASE, -1, 2**64), 2 * _PIECE)


def hashed_words(texts: list[bytes], table: bytes = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, A to Z in lower case, and where each text's words end.

    ``table`` says what each byte counts as; words stand between spaces.
    A word's hash is a polynomial of its bytes.  Differences of one running sum give those of
    all words, so no word becomes an object of its own.
    """
    joined = b" ".join([*texts, b""]).translate(table)
    hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(joined):
        end = joined.find(b" ", at + _PIECE) + 1 or len(joined)
        data = np.frombuffer(joined, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(data == 32, prepend=True, append=True))
        first, last = edges[::2], edges[1::2]
        up, down = (_UP, _DOWN) if len(data) < len(_UP) else (_powers(b, len(data)) for b in (_BASE, pow(_BASE, -1, 2**64)))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SPREAD[data] * up[:len(data)], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * down[first]))
        starts.append(first + at)
        at = end
    text_ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_ends)
