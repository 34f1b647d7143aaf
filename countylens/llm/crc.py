"""CRC-32 of joined words from the CRCs of the words.

A CRC is linear: that of A followed by B is that of A, moved on by the length
of B, xor that of B. So millions of phrases get theirs from a table of distinct
words by array lookups, without being put together as text.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa


@lru_cache(maxsize=40)
def _moves(power: int) -> np.ndarray:
    """What 2^power zero bytes make of each value of each of the four bytes of a CRC (4 x 256)."""
    if power == 0:
        places = np.arange(4, dtype=np.uint32)[:, None] * np.uint32(8)
        values = np.arange(256, dtype=np.uint32)[None, :] << places
        byte = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)
        return byte[values & np.uint32(255)] ^ (values >> np.uint32(8))
    half = _moves(power - 1)
    return _apply(half, half)


def _apply(moves: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    out = moves[0][crcs & np.uint32(255)]
    for i in (1, 2, 3):
        out ^= moves[i][(crcs >> np.uint32(8 * i)) & np.uint32(255)]
    return out


class WordCrcs:
    """CRCs of distinct words, and of phrases made of them with single spaces between."""

    def __init__(self, words: pa.Array):
        data = [word.encode() for word in words.to_pylist()]
        self.single = np.array([zlib.crc32(word) for word in data], dtype=np.uint32)
        self._spaced = np.array([zlib.crc32(b" " + word) for word in data], dtype=np.uint32)
        self._lengths = np.array([len(word) + 1 for word in data], dtype=np.int64)

    def extend(self, crcs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """CRCs of phrases after one more word each."""
        out, lengths = crcs.copy(), self._lengths[words]
        for power in range(int(lengths.max(initial=0)).bit_length()):
            moved = np.flatnonzero((lengths >> power) & 1)
            out[moved] = _apply(_moves(power), out[moved])
        return out ^ self._spaced[words]
