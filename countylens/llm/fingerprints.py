"""Document fingerprints of content-defined chunks.

A gear hash rolls over a text's bytes, and a chunk ends where its low bits are
zero. Normalised chunking asks for more zero bits before the usual size than
after it, which keeps sizes close together. As a boundary depends only on the
bytes before it, an insertion changes the chunks around it and no others. The
fingerprint lists a digest and the length of every chunk; two of them tell how
much text their documents share without reading either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from countylens.llm import bytetext as bt

#: Chunk sizes in bytes: least, usual and most.
LEAST, USUAL, MOST = 16, 48, 192
#: Zero bits asked for before and after the usual size.
STRICT_BITS, LOOSE_BITS = 7, 4
#: Hexadecimal digits of a chunk's digest and of its length in a fingerprint.
DIGEST_DIGITS, LENGTH_DIGITS = 10, 2

_GEAR = (bt.mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_ROW = np.dtype([("digest", ">u4"), ("more", "u1"), ("length", "u1")])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash of the 32 bytes that end at each place."""
    out = _GEAR[data]
    for shift in (1, 2, 4, 8, 16):
        out[shift:] += out[:-shift] << np.uint32(shift)
    return out


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and end of each chunk, in order; every row is cut on its own."""
    hashes = gear_hashes(data)
    loose = np.flatnonzero(hashes & np.uint32((1 << LOOSE_BITS) - 1) == 0)
    strict = loose[hashes[loose] & np.uint32((1 << STRICT_BITS) - 1) == 0]
    loose, strict = (np.append(places + 1, len(data) + MOST) for places in (loose, strict))
    going = np.flatnonzero(np.diff(offsets))
    at = offsets[:-1].copy()
    rows, ends = [], []
    while len(going):
        start, stop = at[going], offsets[going + 1]
        end = strict[np.searchsorted(strict, start + LEAST)]
        late = end > start + USUAL
        end[late] = loose[np.searchsorted(loose, start[late] + USUAL)]
        end = np.minimum(np.minimum(end, start + MOST), stop)
        rows.append(going)
        ends.append(end)
        at[going] = end
        going = going[end < stop]
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows, ends = np.concatenate(rows), np.concatenate(ends)
    order = np.argsort(ends)
    return rows[order], ends[order]


def _fingerprints(texts: pa.Array) -> pa.Array:
    out = []
    for _, data, offsets in bt.slices(texts):
        rows, ends = chunk_ends(data, offsets)
        if not len(ends):
            out += [""] * (len(offsets) - 1)
            continue
        first = np.searchsorted(rows, np.arange(len(offsets)))
        starts = np.concatenate([[0], ends[:-1]])
        digests = bt.span_hashes(bt.byte_prefixes(data), starts, ends)
        chunks = np.zeros(len(ends), dtype=_ROW)
        chunks["digest"] = digests >> np.uint64(32)
        chunks["more"] = digests & np.uint64(255)
        chunks["length"] = ends - starts
        packed = chunks.tobytes().hex()
        size = 2 * _ROW.itemsize
        out += [packed[size * a : size * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    return pa.array(out, pa.string())


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of each whole text: 10 digits of a digest and 2 of a length for every chunk.

    Equal texts have equal fingerprints. That of a null or empty text is empty.
    """
    return F.arrow_udf(_fingerprints, "string")(text)


def _shared(one: str | None, other: str | None) -> float:
    if one == other or not one and not other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x or ""), dtype=_ROW) for x in (one, other))
    total = max(int(a["length"].sum()), int(b["length"].sum()))
    keys, counts = [], []
    for x in (a, b):
        key = x["digest"].astype(np.uint64) << np.uint64(16) | x["more"].astype(np.uint64) << np.uint64(8) | x["length"]
        found, count = np.unique(key, return_counts=True)
        keys.append(found)
        counts.append(count)
    both, in_a, in_b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    return float((np.minimum(counts[0][in_a], counts[1][in_b]) * (both & np.uint64(255)).astype(np.int64)).sum() / total)


def _likenesses(ones: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array(map(_shared, ones.to_pylist(), others.to_pylist()), pa.float64())


def likeness(one: Column | str, other: Column | str) -> Column:
    """Share of the longer text, by bytes, that lies in chunks of both: 0 to 1, and 1 for equal texts.

    Repeated chunks count as often as both texts have them. Null and empty fingerprints are equal.
    """
    return F.arrow_udf(_likenesses, "double")(one, other)
