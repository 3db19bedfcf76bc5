"""Words of whole texts as numpy arrays, many documents at a time.

A word is hashed from its bytes with prefix sums, so that no Python code runs
per word. Documents are handled in groups of bounded bytes; only a single
longer text makes a larger group.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Odd multipliers of the polynomial hashes, invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Bytes of text handled at once.
GROUP_BYTES = 1 << 20
#: Returns freed memory to the system; only some C libraries have it.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)

#: Folds A-Z to a-z; every other ASCII byte but digits and letters separates words.
LETTERS_AND_DIGITS = np.array(
    [b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)],
    dtype=np.uint8,
)
#: The same, but digits separate words too.
LETTERS = np.where(np.isin(np.arange(256), np.arange(48, 58)), 0, LETTERS_AND_DIGITS).astype(np.uint8)
#: Folds A-Z to a-z; only blanks, tabs and line ends separate words. Zero bytes become 255, which UTF-8 never has.
NON_BLANKS = np.array(
    [b + 32 if 65 <= b <= 90 else 0 if b == 32 or 9 <= b <= 13 else b or 255 for b in range(256)], dtype=np.uint8
)


@dataclass
class Words:
    """Words of the documents ``first`` to ``last`` of a column, in text order.

    ``doc`` counts from ``first``. ``start`` and ``end`` are places in ``data``,
    the folded bytes of all texts, where document ``d`` begins at ``origin[d]``.
    """

    first: int
    last: int
    data: np.ndarray
    origin: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def per_doc(self) -> np.ndarray:
        """Number of words of each document."""
        return np.bincount(self.doc, minlength=self.last - self.first)

    def text(self, start: int, end: int) -> bytes:
        """Words ``start`` to ``end``, joined by single blanks."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.start[start:end], self.end[start:end]))


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column in UTF-8; null is an empty text."""
    texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    release_memory()
    return texts


def release_memory() -> None:
    """Give back what Arrow and the C library keep of earlier batches, as Spark's Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def word_groups(texts: list[bytes], fold: np.ndarray = LETTERS_AND_DIGITS) -> Iterator[Words]:
    """The words of all texts, in groups of about :data:`GROUP_BYTES`."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > GROUP_BYTES:
            yield _words(texts, first, i, fold)
            first, size = i, 0
        size += len(text) + 1
    if texts:
        yield _words(texts, first, len(texts), fold)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def window_hashes(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where ``k`` words of one document begin, and a hash of each such run."""
    n = len(words.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = words.hash[:n].copy()
    for j in range(1, k):
        value *= _STEP
        value += words.hash[j : n + j]
    at = np.flatnonzero(words.doc[:n] == words.doc[k - 1 :])
    return at, mix(value[at])


def _words(texts: list[bytes], first: int, last: int, fold: np.ndarray) -> Words:
    sizes = np.fromiter((len(texts[i]) + 1 for i in range(first, last)), np.int64, last - first)
    origin = np.concatenate(([0], np.cumsum(sizes)))
    data = fold[np.frombuffer(b"\0".join(texts[first:last]) + b"\0", np.uint8)]
    data[origin[1:] - 1] = 0
    inside = (data != 0).view(np.int8)
    edge = np.diff(inside, prepend=np.int8(0))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    doc = np.searchsorted(origin, start, side="right") - 1
    return Words(first, last, data, origin, doc, start, end, _hash_spans(data, start, end))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, GROUP_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), GROUP_BYTES + 1)


def _hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``sum(byte[i] * BASE**(i - start))`` of each span, modulo 2**64.

    Long data is cut between words; a single word beyond a cut's size is hashed alone.
    """
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        low = start[i]
        j = int(np.searchsorted(end, low + GROUP_BYTES, side="right"))
        up, down = _UP, _DOWN
        if j <= i:
            j = i + 1
            up, down = _powers(_BASE, int(end[i] - low) + 1), _DOWN
        piece = data[low : end[j - 1]].astype(np.uint64)
        piece *= up[: len(piece)]
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(piece, dtype=np.uint64)))
        out[i:j] = mix((total[end[i:j] - low] - total[start[i:j] - low]) * down[start[i:j] - low])
        i = j
    return out
