"""Vectorised words and hashes over the UTF-8 bytes of an Arrow string column.

Task-side helpers: a column's bytes are viewed as one NumPy array, in slices of
a few hundred kilobytes, so that memory stays flat however long the texts are. A null
text counts as an empty one.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 15

#: Spans of so many bytes are hashed by a digest.
LONG_BYTES = 512

#: Tables of powers grow by so many entries.
POWERS_STEP = 1 << 18
_longest = POWERS_STEP

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back_memory() -> None:
    """Return freed memory to the system. A worker is used again by later tasks, beside others on its machine."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all bits of the result depend on all bits given."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_class(accept) -> bytes:
    """Translation table over the 256 byte values: 1 where ``accept(byte)`` holds, else 0."""
    return bytes(bool(accept(b)) for b in range(256))


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Replace each byte by its entry in a table."""
    return np.frombuffer(data.tobytes().translate(table), dtype=np.uint8)


#: A-Z to a-z, every other byte as it is.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Digits, lower-case ASCII letters and all bytes of non-ASCII characters.
WORD_BYTES = byte_class(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
#: Everything but space and the control characters tab to carriage return.
VISIBLE_BYTES = byte_class(lambda b: b != 32 and not 9 <= b <= 13)

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its rows."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows of about ``limit`` bytes: (first row, bytes, row offsets)."""
    if not len(column):
        return
    data, offsets = column_bytes(column)
    first = 0
    while first < len(column):
        last = min(int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1, first + SLICE_ROWS)
        last = max(last, first + 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of accepted bytes that stay within a row: starts, ends, and each row's first word (n + 1)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    mask = translate(data, inside).view(bool)
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    opens = mask[edges]
    cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    cuts = cuts[mask[cuts] & mask[cuts - 1]]
    starts = np.sort(np.concatenate([[0] if mask[0] else [], edges[opens], cuts]).astype(np.int64))
    ends = np.sort(np.concatenate([edges[~opens], cuts, [len(data)] if mask[-1] else []]).astype(np.int64))
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, base, dtype=np.uint64) for base in (_BASE, _INVERSE))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to at least ``count`` of the hash base, and of its inverse, modulo 2^64.

    A worker keeps one table, the longest it needed so far.
    """
    global _longest
    _longest = max(_longest, -(-int(count + 1) // POWERS_STEP) * POWERS_STEP)
    return _powers(_longest)


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix of a sequence of 64-bit values (n + 1)."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values))[0][: len(values)], dtype=np.uint64, out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end): equal spans have equal hashes wherever they stand."""
    return mix((prefixes[ends] - prefixes[starts]) * powers(len(prefixes))[1][starts])


def byte_prefixes(data: np.ndarray) -> np.ndarray:
    """Prefix hashes of a run of bytes."""
    return prefix_hashes(_BYTE_VALUES[data])


def text_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes; long ones get a digest, as polynomials modulo 2^64 agree on some long regular strings."""
    hashes = span_hashes(byte_prefixes(data), starts, ends)
    for i in np.flatnonzero(ends - starts >= LONG_BYTES):
        digest = hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def hashed_words(data: np.ndarray, offsets: np.ndarray, inside: bytes = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all rows in order, and each row's first word (n + 1)."""
    lowered = translate(data, LOWER)
    starts, ends, first = word_spans(lowered, offsets, inside)
    return text_hashes(lowered, starts, ends), first


def rows_of(first: np.ndarray) -> np.ndarray:
    """The row of each item, given each row's first item (n + 1)."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def expand(counts: np.ndarray) -> np.ndarray:
    """0 to c - 1 for each count c, one after the other."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
