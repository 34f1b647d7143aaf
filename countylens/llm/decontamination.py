"""Passages of benchmark items in documents, found by a prefix-filtered set join.

An item is cut into windows of consecutive words; a shorter item is one window.
To contain a window, a document must hold each of its words, so its rarest word
is a sufficient prefix: only places of that word are looked at. Its position in
the window gives the place where the window would begin, which must lie within
the document. The words there are then compared one by one.

Windows are handled in blocks of bounded size, each sent to all tasks; the
documents themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens.llm import bytetext as bt
from countylens.session import materialise

WINDOW_WORDS = 10
#: Windows sent to the tasks at once; more make more passes over the documents.
BLOCK_WINDOWS = 500_000
#: Places compared at once in a task.
COMPARED_PLACES = 1 << 20

_FOUND = "struct<n_words: long, n_hit: long, items: array<string>, hits: binary>"


def _item_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows as the packed hashes of their words, with the items that hold them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, windows = [], []
            names = batch.column(0).to_pylist()
            for row, data, offsets in bt.slices(batch.column(1)):
                words, first = bt.hashed_words(data, offsets)
                for i in range(len(offsets) - 1):
                    own = words[first[i] : first[i + 1]]
                    length = min(size, len(own))
                    found = {own[j : j + length].tobytes() for j in range(len(own) - length + 1)} if length else set()
                    windows += found
                    ids += [names[row + i]] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(windows, pa.binary())], names=["item", "words"])

    return items.mapInArrow(cut, "item string, words binary").groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items"))


class _Patterns:
    """A block of windows, keyed by the rarest word of each."""

    def __init__(self, windows: list[np.ndarray], frequencies: dict[int, int]):
        self.lengths = np.array([len(w) for w in windows])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.words = np.concatenate(windows)
        rarest = [min(range(len(w)), key=lambda i, w=w: (frequencies.get(int(w[i]), 0), int(w[i]))) for w in windows]
        keys = np.array([int(w[i]) for w, i in zip(windows, rarest)], dtype=np.uint64)
        order = np.argsort(keys, kind="stable")
        self.order, self.place = order, np.array(rarest)[order]
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.keys >> np.uint64(44)] = True

    def find(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(place of the first word, length, window) of every window that occurs within a row."""
        places = np.flatnonzero(self.seen[words >> np.uint64(44)])
        key = np.minimum(np.searchsorted(self.keys, words[places]), len(self.keys) - 1)
        held = self.keys[key] == words[places]
        places, key = places[held], key[held]
        row = np.searchsorted(first, places, side="right") - 1
        runs = np.cumsum(self.count[key]) // COMPARED_PLACES
        for run in np.unique(runs):
            mine = runs == run
            counts = self.count[key[mine]]
            entry = np.repeat(self.first[key[mine]], counts) + bt.expand(counts)
            window = self.order[entry]
            start = np.repeat(places[mine], counts) - self.place[entry]
            own = np.repeat(row[mine], counts)
            fits = (start >= first[own]) & (start + self.lengths[window] <= first[own + 1])
            start, window = start[fits], window[fits]
            for i in range(int(self.lengths.max())):
                longer = self.lengths[window] > i
                at, pattern = start + np.where(longer, i, 0), self.starts[window] + np.where(longer, i, 0)
                same = words[at] == self.words[pattern]
                start, window = start[same], window[same]
            yield start, self.lengths[window], window


def _word_frequencies(texts: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each word of a block of windows occurs in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), dtype=np.int64)
        seen = np.zeros(1 << 20, dtype=bool)
        seen[vocabulary >> np.uint64(44)] = True
        for batch in batches:
            for _, data, offsets in bt.slices(batch.column(0)):
                words, _ = bt.hashed_words(data, offsets)
                words = words[seen[words >> np.uint64(44)]]
                place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                totals += np.bincount(place[vocabulary[place] == words], minlength=len(vocabulary))
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["word", "n"])

    totals = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(vocabulary[row["word"]]): row["n"] for row in totals.collect()}


def _find_block(rows: list, frequencies: dict[int, int]):
    """Function of (texts, what earlier blocks found) that adds what one block of windows finds."""
    windows = [np.frombuffer(row["words"], dtype=np.uint64) for row in rows]
    owners = [row["items"] for row in rows]

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        patterns = _Patterns(windows, frequencies) if windows else None
        totals, hit_counts, items, hits = [], [], [], []
        for row, data, offsets in bt.slices(texts):
            words, first = bt.hashed_words(data, offsets)
            change = np.zeros(len(words) + 1, dtype=np.int64)
            held: dict[int, set[str]] = {}
            for start, length, window in patterns.find(words, first) if patterns and len(words) else ():
                np.add.at(change, start, 1)
                np.add.at(change, start + length, -1)
                pairs = np.unique(np.stack([np.searchsorted(first, start, side="right") - 1, window]), axis=1)
                for i, found in pairs.T.tolist():
                    held.setdefault(i, set()).update(owners[found])
            hit = np.cumsum(change)[:-1] > 0
            for i in range(len(offsets) - 1):
                own, earlier = hit[first[i] : first[i + 1]], before[row + i].as_py()
                if earlier["hits"]:
                    own = own | np.unpackbits(np.frombuffer(earlier["hits"], np.uint8), count=len(own)).view(bool)
                totals.append(len(own))
                hit_counts.append(int(own.sum()))
                items.append(sorted(held.get(i, set()).union(earlier["items"])))
                hits.append(np.packbits(own).tobytes() if hit_counts[-1] else b"")
        columns = [pa.array(totals, pa.int64()), pa.array(hit_counts, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(hits, pa.binary())]
        return pa.StructArray.from_arrays(columns, names=["n_words", "n_hit", "items", "hits"])

    return find


def _mark(documents: DataFrame, text: Column, benchmark: DataFrame, window: int, into: str) -> DataFrame:
    """Add a column with what is found in each text."""
    windows = materialise(_item_windows(benchmark, window))
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    nothing = F.struct(F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"), F.lit(b"").alias("hits"))
    marked = documents.withColumn(into, nothing)
    for block in range(blocks):
        rows = windows.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        vocabulary = np.unique(np.frombuffer(b"".join(row["words"] for row in rows), dtype=np.uint64))
        frequencies = _word_frequencies(documents.select(text), vocabulary) if rows else {}
        marked = marked.withColumn(into, _find_block(rows, frequencies)(text, F.col(into)))
        if block < blocks - 1:
            marked = materialise(marked)
    return marked


def _items(benchmark: DataFrame, item_column: str, item_text_column: str) -> DataFrame:
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    return items.filter("item is not null")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Words of each document that stand in a passage of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z read as a-z. Returns one row
    per row given: the id, ``n_words``, ``n_hit`` (words within an occurrence of a window) and
    ``items`` (ids, as text, of the items with a window that occurs, sorted as text). Null and empty
    texts have no words; items without words or with a null id match nothing.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = _mark(texts, F.col("text"), _items(benchmark, item_column, item_text_column), window, "found")
    return found.select(F.col("id").alias(id_column), "found.n_words", "found.n_hit", "found.items")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text_column: str = "text") -> DataFrame:
    """The documents without any window of a benchmark item, with all their columns."""
    into = "__found"
    while into in documents.columns:
        into += "_"
    marked = _mark(documents, F.col(text_column), _items(benchmark, "item_id", "text"), window, into)
    return marked.filter(F.col(f"{into}.n_hit") == 0).drop(into)
