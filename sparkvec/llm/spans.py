"""Splitting and hashing whole batches of text with NumPy.

Words, shingles and tokenizer pieces are all spans of one long array: the texts
of a batch laid end to end. A span's hash is a polynomial in its elements, read
off a running sum, so a batch costs a fixed number of array passes however many
spans it holds. Batches are cut into slices of about ``SLICE`` elements to stay
in cache and bound memory; a text longer than that is a slice of its own and is
never cut.

Hashes have 64 bits and pass through a mixing step. Two different spans among
``n`` collide with a chance near ``n * n / 2 ** 65``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64


class _Powers:
    """Powers of an odd number modulo 2**64, extended when a longer slice needs them."""

    def __init__(self, base: int) -> None:
        self.base = base
        self.values = np.ones(1, _U)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = _U(pow(self.base, len(self.values), 1 << 64))
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:n]


_FORWARD, _BACK = _Powers(_BASE), _Powers(_BASE_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = h ^ (h >> _U(30))
    h = h * _U(0xBF58476D1CE4E5B9)
    h ^= h >> _U(27)
    h = h * _U(0x94D049BB133111EB)
    h ^= h >> _U(31)
    return h


def span_hashes(elements: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``elements[s:e]`` for every span; elements must not be zero."""
    if not len(starts):
        return np.zeros(0, _U)
    total = np.zeros(len(elements) + 1, _U)
    np.cumsum(elements.astype(_U, copy=False) * _FORWARD.upto(len(elements)), out=total[1:])
    return mix((total[ends] - total[starts]) * _BACK.upto(len(elements))[starts])


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Order-dependent hashes of every ``k`` consecutive word hashes."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, _U)
    out = np.zeros(n, _U)
    for j in range(k):
        out = out * _U(0xD6E8FEB86659FD93) + words[j : j + n]
    return mix(out)


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, row bounds in them) of consecutive rows; nulls are empty."""
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.large_string())
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """The words of consecutive rows: hashes, byte spans, each row's bounds among them, and the rows' bytes."""

    first_row: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    row_bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash, row) of every ``k`` consecutive words that lie in one row."""
        h, rows = run_hashes(self.hashes, k), self.row_of_word()
        inside = rows[: len(h)] == rows[k - 1 : k - 1 + len(h)]
        return h[inside], rows[: len(h)][inside]


def _folded(word_bytes: np.ndarray) -> np.ndarray:
    """Byte values with A-Z as a-z; zero where the byte belongs to no word."""
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    return np.where(word_bytes[fold], fold, 0).astype(np.uint8)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, bool)
    for lo, hi in ranges:
        out[lo : hi + 1] = True
    return out


#: Digits, letters and everything outside ASCII; all else separates words.
ALPHANUMERIC = _folded(_byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)))
#: Everything but the ASCII blanks.
NON_BLANK = _folded(~_byte_set((0x09, 0x0D), (0x20, 0x20)))


def split_words(texts: pa.Array, alphabet: np.ndarray) -> Iterator[Words]:
    """Words in ASCII lower case, as runs of the bytes that ``alphabet`` keeps."""
    for first, data, bounds in slices(texts):
        folded = alphabet[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = folded != 0
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        yield Words(first, span_hashes(folded, starts, ends), starts, ends, np.searchsorted(starts, bounds), data, bounds)


@dataclass
class Shingles:
    """The distinct shingles of consecutive rows, ascending within each row."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def shingle_sets(texts: pa.Array, k: int, alphabet: np.ndarray) -> Iterator[Shingles]:
    """Each row's set of ``k``-word shingles; a shorter row's only shingle is all its words."""
    for words in split_words(texts, alphabet):
        hashes, rows = words.runs(k)
        short = np.flatnonzero((words.counts > 0) & (words.counts < k))
        whole = [run_hashes(words.hashes[words.bounds[r] : words.bounds[r + 1]], int(words.counts[r])) for r in short]
        hashes, rows = np.concatenate([hashes, *whole]), np.concatenate([rows, short])
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        hashes, rows = hashes[new], rows[new]
        yield Shingles(words.first_row, hashes, np.searchsorted(rows, np.arange(len(words.counts) + 1)))
