"""The pre-tokenizer of byte-level BPE vocabularies, for whole batches.

These vocabularies first split a text by the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and encode every match, a piece, on its own. Its matches begin where the kind
of character changes, so `piece_starts` finds all of them with array
operations. `PieceCodec` then encodes each distinct piece once and keeps the
result for later batches of the same worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from sparkvec.llm.spans import span_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])  # surrogates are no characters
    everything = points.astype("<u4").tobytes().decode("utf-32-le")
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, everything):
            kinds[points[found.start() : found.end()]] = kind
    return kinds


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces begin, in code points of texts laid end to end; text_starts are ascending."""
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = character_kinds()[points]
    first = np.zeros(n + 3, bool)
    first[text_starts[text_starts < n]] = True
    first[n:] = True
    change = np.ones(n + 1, bool)
    change[1:n] = kind[1:] != kind[:-1]
    change |= first[: n + 1]
    after_blank = np.zeros(n, bool)
    after_blank[1:] = (points[:-1] == 32) & ~first[1:n]
    space = kind == SPACE
    start = change[:n] & (space | ~after_blank)
    # The last blank before a word is a piece, or the word's first character.
    start |= space & change[1:] & ~first[1 : n + 1]
    quotes = np.flatnonzero((points == 39) & start & change[1:] & ~first[1 : n + 1])
    if len(quotes):
        ahead = np.concatenate([points, np.zeros(3, points.dtype)])
        one, two = ahead[quotes + 1], ahead[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        long &= ~first[quotes + 2]
        start[quotes[short | long] + 1] = False
        ends = np.concatenate([quotes[short] + 2, quotes[long] + 3])
        start[ends[ends < n]] = True
    return np.flatnonzero(start)


class PieceCodec:
    """Token ids of texts, from an encoder of distinct pieces.

    At most ``MOST_KEPT`` pieces are remembered; then memory starts afresh.
    """

    MOST_KEPT = 1_500_000

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint16)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, each text's bounds among them)."""
        joined = "".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        starts = piece_starts(points, bounds[:-1])
        ends = np.append(starts[1:], len(points))[: len(starts)]
        codes, distinct = pd.factorize(span_hashes(points + np.uint32(1), starts, ends))
        at = self._known(distinct)
        if (at < 0).any():
            if len(self.keys) > self.MOST_KEPT:
                self.forget()
                at = self._known(distinct)
            new = np.flatnonzero(at < 0)
            example = np.zeros(len(distinct), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            a, b = starts[example[new]].tolist(), ends[example[new]].tolist()
            self._learn(distinct[new], *self.encode([joined[x:y] for x, y in zip(a, b)]))
            at = self._known(distinct)
        at = at[codes]
        lengths = self.lengths[at].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[at] - total[:-1], lengths) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, bounds)]

    def _known(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def _learn(self, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        if len(ids) and int(ids.max()) > 0xFFFF:
            raise ValueError("vocabularies of more than 65,536 tokens are not supported")
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, ids.astype(np.uint16)])
        keys, starts, lengths = (np.concatenate(x) for x in ((self.keys, keys), (self.starts, starts), (self.lengths, lengths.astype(np.int32))))
        order = np.argsort(keys)
        self.keys, self.starts, self.lengths = keys[order], starts[order], lengths[order]


#: Bytes of text that one call of a codec takes, unless a single text has more.
GROUP_BYTES = 1_000_000


def text_groups(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) of consecutive rows; nulls are empty."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        done = sizes[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(sizes, done + GROUP_BYTES, side="right")))
        yield row, [t or "" for t in texts.slice(row, end - row).to_pylist()]
        row = end
