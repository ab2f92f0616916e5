"""Words of whole texts, found and hashed for a batch of texts at once.

A word is a longest run of characters other than space and the control characters
tab to carriage return. Texts are handled as UTF-8 bytes: all separators are single
bytes, so cutting bytes cuts the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words as a regular expression of their separators.
SEPARATORS = r"[\x20\x09-\x0D]+"

#: Bytes of text that one call of `word_batches` hashes at a time.
CHUNK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UPPER_TO_LOWER = np.arange(256, dtype=np.uint8)
_UPPER_TO_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_IS_MARK = _IS_SPACE | np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_kept_powers: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; the longest table so far is kept."""
    out = _kept_powers.get(int(base))
    if out is None or len(out) < n:
        out = np.full(max(n, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        out[0] = 1
        out = _kept_powers[int(base)] = np.multiply.accumulate(out)
    return out[:n]


class ByteHashes:
    """64-bit hashes of any stretches of some bytes.

    Prefix sums of byte values times powers of an odd base give a stretch's hash as one
    difference, moved back to power 0 by the inverse of the base.
    """

    def __init__(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of the bytes start to end, for each pair."""
        return mix((self._sums[end] - self._sums[start]) * _powers(_INVERSE, len(self._sums))[start] + (end - start).astype(np.uint64))

    def of_all(self, size: int) -> np.ndarray:
        """The hash of every stretch of `size` bytes."""
        n = max(0, len(self._sums) - size)
        return mix((self._sums[size : size + n] - self._sums[:n]) * _powers(_INVERSE, len(self._sums))[:n])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and the last ends; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    lo, hi = int(offsets[0]), int(offsets[-1])
    return np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[lo:hi], offsets - lo


@dataclass
class Words:
    """Words of consecutive texts. Text i has the words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def place(self) -> np.ndarray:
        """Position of each word within its text."""
        return np.arange(len(self.hashes)) - np.repeat(self.first[:-1], np.diff(self.first))


def hash_words(texts: pa.Array, lower: bool = False, marks: bool = True) -> Words:
    """Words of the texts with a 64-bit hash each; a null text has none.

    `lower` turns A-Z into lower case. Without `marks`, ASCII punctuation separates words too.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = _UPPER_TO_LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~(_IS_SPACE if marks else _IS_MARK)[data]
    # A word also ends where its text does.
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    ends = inside[:-1] & ~inside[1:]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = ByteHashes(data).of(start, end)
    return Words(hashes, np.searchsorted(start, offsets), start, end, data, offsets)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive words; runs that cross texts included."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out = out * _BASE + hashes[i : i + n]
    return mix(out)


def text_chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts take about CHUNK_BYTES, or a single longer text."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    part = np.cumsum(sizes) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def sliding(best: np.ufunc, x: np.ndarray, window: int) -> np.ndarray:
    """The best of each `window` neighbours, by doubling."""
    reach = 1
    while reach < window:
        step = min(reach, window - reach)
        x = best(x[: len(x) - step], x[step:])
        reach += step
    return x


def winnow(values: np.ndarray, window: int) -> np.ndarray:
    """Which values are the least of some `window` neighbours.

    Two texts that share `window` values in a row therefore share a chosen one.
    """
    if len(values) < window:
        return np.zeros(len(values), dtype=bool)
    least = sliding(np.minimum, values, window)
    none = np.zeros(window - 1, dtype=values.dtype)
    return sliding(np.maximum, np.concatenate([none, least, none]), window) == values


def shingle_sets(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and where each text's begin.

    A text of fewer words than `size` has one shingle, the whole of it.
    """
    text, n = w.text_of_word(), np.diff(w.first)
    whole = text[: max(0, len(text) - size + 1)] == text[size - 1 :]
    values, owner = [grams(w.hashes, size)[whole]], [text[: len(whole)][whole]]
    for short in range(1, size):
        texts = np.flatnonzero(n == short)
        values.append(grams(w.hashes, short)[w.first[texts]])
        owner.append(texts)
    v, t = np.concatenate(values), np.concatenate(owner)
    order = np.lexsort((v, t))
    v, t = v[order], t[order]
    new = np.ones(len(v), dtype=bool)
    new[1:] = (v[1:] != v[:-1]) | (t[1:] != t[:-1])
    return v[new], np.searchsorted(t[new], np.arange(len(n) + 1))
