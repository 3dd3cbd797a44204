"""Directly addressable codes: integers in chunks, with access to any one of them.

The lowest byte of every integer goes to level 0. A bitmap marks the integers
that have more bytes; their next bytes form level 1, in order, and so on. The
place of an integer's next byte is the number of marks before it, which a rank
directory gives for every 512 marks, so reading one integer touches a few bytes
of each level and decodes no block.

Bytes: ``DAC1``, the count as 8 bytes, the number of levels as 8 bytes; for each
level its length as 8 bytes, its chunks, its bitmap (lowest bit first) and its
rank directory (4 bytes for every 512 marks). All numbers are little-endian.
"""

from __future__ import annotations

import numpy as np

MAGIC = b"DAC1"
BLOCK = 512


class DirectCodes:
    """Non-negative integers below 2**32."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        self.levels = levels

    @classmethod
    def encode(cls, values: np.ndarray) -> DirectCodes:
        rest, levels = values.astype(np.uint32), []
        while True:
            more = rest > 255
            bitmap = np.packbits(more, bitorder="little")
            per_block = np.add.reduceat(more.astype(np.uint32), np.arange(0, len(more), BLOCK)) if len(more) else np.zeros(0, np.uint32)
            levels.append((rest.astype(np.uint8), bitmap, (np.cumsum(per_block) - per_block).astype("<u4")))
            rest = rest[more] >> np.uint32(8)
            if not len(rest):
                return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < len(self):
            raise IndexError(at)
        value = 0
        for depth, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[at]) << 8 * depth
            if not bitmap[at >> 3] >> (at & 7) & 1:
                break
            block = at // BLOCK
            before = bitmap[block * BLOCK // 8 : at >> 3]
            at = int(ranks[block]) + int(np.bitwise_count(before).sum()) + int(bitmap[at >> 3] & (1 << (at & 7)) - 1).bit_count()
        return value

    def decode(self) -> np.ndarray:
        """All integers, as unsigned 32-bit numbers."""
        out = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            level = chunks.astype(np.uint32)
            if len(out):
                level[np.flatnonzero(np.unpackbits(bitmap, count=len(chunks), bitorder="little"))] |= out << np.uint32(8)
            out = level
        return out

    def to_bytes(self) -> bytes:
        parts = [MAGIC, len(self).to_bytes(8, "little"), len(self.levels).to_bytes(8, "little")]
        for chunks, bitmap, ranks in self.levels:
            parts += [len(chunks).to_bytes(8, "little"), chunks.tobytes(), bitmap.tobytes(), ranks.tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> DirectCodes:
        if data[:4] != MAGIC:
            raise ValueError("not directly addressable codes")
        levels, at = [], 20
        for _ in range(int.from_bytes(data[12:20], "little")):
            n = int.from_bytes(data[at : at + 8], "little")
            at += 8
            parts = []
            for size, kind in ((n, np.uint8), (-(-n // 8), np.uint8), (-(-n // BLOCK), "<u4")):
                parts.append(np.frombuffer(data, kind, size, at))
                at += parts[-1].nbytes
            levels.append(tuple(parts))
        return cls(levels)
