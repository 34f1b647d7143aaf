"""Byte-exact removal of passages that an earlier document already has.

Every string of 50 bytes that also starts in a document with a smaller id is
found, wherever it stands, and the bytes it covers are removed.

Of the strings of 24 bytes within each window of 50, the one with the least
hash is the window's anchor. Equal windows have equal anchors, so a window can
only repeat where its anchor does. First the blocks of text learn which of
their anchors other documents have; most text drops out there. For the rest,
the 26 bytes on both sides of an anchor go to the partition of that anchor.
There the windows around it are sorted by the polynomial hash of their bytes,
taken from prefix hashes, so that equal ones stand together, and each is
compared byte by byte with the one of the smallest id before it counts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.llm import bytetext as bt
from countylens.llm.blocks import Block, ask, over_blocks, partitions, write_blocks

PASSAGE_BYTES = 50
ANCHOR_BYTES = 24
_MARGIN = PASSAGE_BYTES - ANCHOR_BYTES
_AROUND = PASSAGE_BYTES + _MARGIN
_LAST = np.iinfo(np.int64).max


def _ids(block: Block) -> np.ndarray:
    """Ids of the block's rows; a row without one comes after all others."""
    return block.column("id").fill_null(_LAST).to_numpy(zero_copy_only=False).astype(np.int64)


def _text_hashes(block: Block) -> np.ndarray:
    digests = (hashlib.blake2b(block.data[a:b], digest_size=8).digest() for a, b in zip(block.offsets[:-1], block.offsets[1:]))
    return np.frombuffer(b"".join(digests), dtype=np.uint64)


def _distinct_texts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct text hashes, the smallest id of each in the block, and each row's text."""
    keys, row = np.unique(_text_hashes(block), return_inverse=True)
    least = np.full(len(keys), _LAST)
    np.minimum.at(least, row, _ids(block))
    return keys, least, row


def _ask_first_id(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
    keys, least, _ = _distinct_texts(block)
    return keys, [keys, least]


def _first_id(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, ids = values
    _, group = np.unique(keys, return_inverse=True)
    least = np.full(group.max() + 1, _LAST)
    np.minimum.at(least, group, ids)
    return least[group], np.zeros(0)


def _copies(block: Block, parts: int) -> np.ndarray:
    """Rows whose whole text an earlier document has; of rows with one id, the later ones in a block."""
    keys, _, row = _distinct_texts(block)
    ids = _ids(block)
    return block.answer("first_ids", keys, parts, np.int64)[row] < ids


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of every run of ``width`` values."""
    reached = 1
    while reached * 2 <= width:
        values = pick(values[:-reached], values[reached:])
        reached *= 2
    rest = width - reached
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def _anchors(block: Block, skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where anchors start, and their hashes, in the rows that are not skipped."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    span, offsets = _MARGIN + 1, block.offsets
    used = ~skipped & (np.diff(offsets) >= PASSAGE_BYTES)
    first = 0
    while first < len(skipped):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + bt.SLICE_BYTES, side="right")) - 1)
        start, rows = int(offsets[first]), first + np.flatnonzero(used[first:last])
        if len(rows):
            data = block.data[start : offsets[last]]
            begins = np.arange(len(data) - ANCHOR_BYTES + 1)
            hashed = bt.span_hashes(bt.byte_prefixes(data), begins, begins + ANCHOR_BYTES)
            least = _sliding(hashed, span, np.minimum)
            # Windows must lie within one row.
            inside = np.zeros(len(least) + 1, dtype=np.int64)
            np.add.at(inside, offsets[rows] - start, 1)
            np.add.at(inside, offsets[rows + 1] - start - PASSAGE_BYTES + 1, -1)
            least = np.where(np.cumsum(inside)[:-1] > 0, least, np.uint64(0))
            # A string is an anchor if it has the least hash of some window that holds it.
            edge = np.zeros(span - 1, dtype=np.uint64)
            found = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), span, np.maximum) == hashed)
            places.append(found + start)
            hashes.append(hashed[found])
        first = last
    return np.concatenate(places), np.concatenate(hashes)


def _distinct_anchors(block: Block, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places, distinct hashes, each place's hash, and whether several rows of the block have it."""
    places, hashes = _anchors(block, _copies(block, parts))
    keys, which = np.unique(hashes, return_inverse=True)
    rows = np.searchsorted(block.offsets, places, side="right") - 1
    low, high = np.full(len(keys), len(block.rows)), np.full(len(keys), -1)
    np.minimum.at(low, which, rows)
    np.maximum.at(high, which, rows)
    return places, keys, which, low != high


def _in_several(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Whether more than one block asks about a key."""
    _, group, count = np.unique(values[0], return_inverse=True, return_counts=True)
    return count[group] > 1, np.zeros(0)


def _shared_anchors(block: Block, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors that other documents have too."""
    places, keys, which, here = _distinct_anchors(block, parts)
    shared = (here | block.answer("shared", keys, parts, bool))[which]
    return places[shared], keys[which[shared]]


def _surroundings(block: Block, parts: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each shared anchor: the bytes around it, how many of them are the row's own, and the row's id."""
    places, keys = _shared_anchors(block, parts)
    edge = np.zeros(_MARGIN, dtype=np.uint8)
    padded = np.concatenate([edge, block.data, edge])
    around = np.zeros((0, _AROUND), dtype=np.uint8)
    if len(places):
        around = np.lib.stride_tricks.sliding_window_view(padded, _AROUND)[places]
    row = np.searchsorted(block.offsets, places, side="right") - 1
    left = np.minimum(places - block.offsets[row], _MARGIN).astype(np.uint8)
    right = np.minimum(block.offsets[row + 1] - places - ANCHOR_BYTES, _MARGIN).astype(np.uint8)
    return keys, [around.view(f"S{_AROUND}").ravel().view(f"V{_AROUND}"), left, right, _ids(block)[row]]


def _held_earlier(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor a bit for every window around it that a smaller id has too: bit i starts i bytes before it."""
    by_id = np.argsort(values[3], kind="stable")
    around, left, right, ids = (value[by_id] for value in values)
    around = around.view(np.uint8).reshape(len(ids), _AROUND)
    hashes = np.zeros((_MARGIN + 1, len(ids)), dtype=np.uint64)
    for first in range(0, len(ids), 4096):
        some = around[first : first + 4096]
        prefixes = bt.byte_prefixes(some.ravel())
        for before in range(_MARGIN + 1):
            starts = np.arange(len(some)) * _AROUND + _MARGIN - before
            hashes[before, first : first + 4096] = bt.span_hashes(prefixes, starts, starts + PASSAGE_BYTES)
    found = np.zeros(len(ids), dtype=np.uint32)
    for before in range(_MARGIN + 1):
        whole = np.flatnonzero((left >= before) & (right >= _MARGIN - before))
        if not len(whole):
            continue
        windows = around[:, _MARGIN - before : _MARGIN - before + PASSAGE_BYTES]
        keys = hashes[before, whole]
        for _ in range(2):
            order = np.argsort(keys, kind="stable")
            fresh = np.append(True, keys[order[1:]] != keys[order[:-1]])
            rows, firsts = whole[order], whole[order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]]
            if (windows[rows] == windows[firsts]).all():
                break
            # Different bytes with one hash: number the windows by their bytes instead.
            exact = np.ascontiguousarray(windows[whole]).view(f"V{PASSAGE_BYTES}").ravel()
            keys = np.unique(exact, return_inverse=True)[1]
        found[rows[ids[firsts] < ids[rows]]] |= np.uint32(1 << before)
    out = np.zeros(len(ids), dtype=np.uint32)
    out[by_id] = found
    return out, np.zeros(0)


def _removed(block: Block, parts: int) -> np.ndarray:
    """Whether each byte of a block is covered by a string that a smaller id has."""
    change = np.zeros(len(block.data) + 1, dtype=np.int32)
    copies = np.flatnonzero(_copies(block, parts) & (np.diff(block.offsets) >= PASSAGE_BYTES))
    np.add.at(change, block.offsets[copies], 1)
    np.add.at(change, block.offsets[copies + 1], -1)
    places, keys = _shared_anchors(block, parts)
    found = block.answer("earlier", keys, parts, np.uint32)
    for before in range(_MARGIN + 1):
        starts = places[found >> np.uint32(before) & np.uint32(1) == 1] - before
        np.add.at(change, starts, 1)
        np.add.at(change, starts + PASSAGE_BYTES, -1)
    return np.cumsum(change)[:-1] > 0


def _strip(texts: DataFrame) -> DataFrame:
    """The columns ``id`` and ``row`` with what is left of ``text``, as bytes, and how much went."""
    blocks = write_blocks(texts)
    parts = partitions(blocks)
    blocks, _ = ask(blocks, _ask_first_id, _first_id, "first_ids")
    blocks, _ = ask(blocks, lambda block: (keys := _distinct_anchors(block, parts)[1], [keys]), _in_several, "shared")
    blocks, _ = ask(blocks, lambda block: _surroundings(block, parts), _held_earlier, "earlier")

    def strip(block: Block) -> pa.RecordBatch:
        gone = _removed(block, parts)
        kept, removed, spans = [], [], []
        for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
            own = gone[a:b]
            kept.append(block.data[a:b][~own].tobytes())
            removed.append(int(own.sum()))
            spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
        columns = [block.column("id"), block.column("row"), pa.array(np.diff(block.offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["id", "row", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = texts.schema["row"].dataType.simpleString()
    return over_blocks(blocks, strip, f"id long, row {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def strip_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of each document without the passages that one with a smaller id has.

    Ids are whole numbers. Returns one row per row given: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal runs of removed bytes) and ``kept``, the other bytes. Strings are judged on
    the texts as given, not on what is left of them, and never reach over the end of a text. A null
    text is an empty one. Rows with one id do not count as earlier than each other; a row without
    an id comes after all others.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.struct(F.lit(0)).alias("row"), F.col(text_column).alias("text"))
    return _strip(texts).select(F.col("id").alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")


def drop_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with all their columns, and without repeated passages in their texts.

    A character that a removed passage cuts goes with it. A null text becomes an empty one.
    """
    row = F.struct(*(F.lit(None).cast("string").alias(name) if name == text_column else F.col(name) for name in documents.columns))
    texts = documents.select(F.col(id_column).cast("long").alias("id"), row.alias("row"), F.col(text_column).alias("text"))
    decode = F.arrow_udf(lambda kept: pa.array([value.as_py().decode(errors="ignore") for value in kept], pa.string()), "string")
    left = _strip(texts).withColumn("left", decode("kept"))
    return left.select(*(F.col("left").alias(name) if name == text_column else F.col("row")[name].alias(name) for name in documents.columns))
