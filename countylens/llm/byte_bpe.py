"""Byte-level BPE encoding of whole texts with a rank file."""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import tiktoken

#: How the vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its id a line."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class ByteEncoder:
    """Encodes texts to 16-bit ids; built once in each Python worker."""

    def __init__(self, ranks: dict[bytes, int]):
        if max(ranks.values()) >= 1 << 16:
            raise ValueError("the vocabulary has ids that do not fit 16 bits")
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; none for a null or empty one."""
        return np.array(self._encoding.encode_ordinary(text or ""), dtype=np.uint16)
