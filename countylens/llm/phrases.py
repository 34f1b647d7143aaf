"""Phrases whose words stand together more often than chance, by language.

Counts are kept in stripes: a prefix with a counter of the words that follow it.
A task counts the stripes of a run of text at once; stripes of one prefix are
then merged word by word, so one that most of the text feeds is split over all
tasks. The merged stripes hold everything that phrases are judged by: a prefix
and a following word make a phrase with its count, the prefix is a phrase of the
level before, and the largest count in a stripe tells how much of the prefix one
longer phrase covers.

Longer phrases are counted after shorter ones. A phrase cannot be frequent
unless its parts are, so tasks leave out what a filter of fixed size, made from
the frequent phrases of the level before, does not know. The filter lets some
rare phrases through, never a frequent one go; counts are exact at any fill.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countylens.llm import bytetext as bt
from countylens.llm.blocks import stored
from countylens.llm.crc import WordCrcs

MAX_WORDS = 3
MIN_COUNT = 10
#: Phrases returned for each language.
KEPT = 2_000
#: A phrase is dropped if a longer one accounts for this many percent of its occurrences.
COVERED_PERCENT = 50

#: Text counted at once in a task; a longer text is counted by itself.
RUN_BYTES = 2 << 20
#: Bits of the filter sent to all tasks (8 MB), and bits in one row of Spark's bitmap functions.
FILTER_BITS = 1 << 26
_BITMAP_BITS = 1 << 15

_ENDS_PIECE = bt.byte_class(lambda b: b in b".,;:!?" or 10 <= b <= 13)
_IN_WORD = bt.byte_class(lambda b: b not in b" \t.,;:!?" and not 10 <= b <= 13)


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lower-cased words in order, the row of each, and a number that changes with row and piece."""
    lowered = bt.translate(data, bt.LOWER)
    starts, ends, first = bt.word_spans(lowered, offsets, _IN_WORD)
    inside = bt.translate(lowered, _IN_WORD).view(bool)
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(lowered[inside].tobytes()))
    rows = bt.rows_of(first)
    stops = np.cumsum(bt.translate(lowered, _ENDS_PIECE), dtype=np.int32)
    return words, rows, stops[starts] + rows if len(starts) else rows


class _Grams:
    """Runs of consecutive words within a piece: the number of the run that begins at each word, or -1."""

    def __init__(self, words: pa.Array, pieces: np.ndarray):
        encoded = words.dictionary_encode()
        self.words, self.codes = encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
        self._crcs, self._pieces = WordCrcs(self.words), pieces
        self.size, self.ids, self.crcs = 1, self.codes, self._crcs.single
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []

    def keep(self, known: np.ndarray) -> None:
        """Forget runs that the filter does not know."""
        if len(self.crcs):
            bits = self.crcs & np.uint32(FILTER_BITS - 1)
            held = (known[bits >> np.uint32(3)] >> (bits & np.uint32(7)).astype(np.uint8)) & np.uint8(1)
            self.ids = np.where((self.ids >= 0) & held.view(bool)[self.ids], self.ids, -1)

    def followed(self) -> np.ndarray:
        """Words at which a known run begins whose next word stands in the same piece and ends a known run."""
        ids, size = self.ids, self.size
        if len(ids) <= size:
            return np.zeros(0, np.int64)
        return np.flatnonzero((ids[:-size] >= 0) & (ids[1 : len(ids) - size + 1] >= 0) & (self._pieces[:-size] == self._pieces[size:]))

    def lengthen(self) -> None:
        """Runs of one more word."""
        at = self.followed()
        pairs = pa.array(self.ids[at] * len(self.words) + self.codes[at + self.size]).dictionary_encode()
        left, right = np.divmod(pairs.dictionary.to_numpy(), max(1, len(self.words)))
        self._parts.append((left, right))
        self.crcs = self._crcs.extend(self.crcs[left], right)
        self.ids = np.full(len(self.codes), -1)
        self.ids[at] = pairs.indices.to_numpy()
        self.size += 1

    def text(self, ids: np.ndarray, level: int | None = None) -> pa.Array:
        """The runs of these numbers as text."""
        level = len(self._parts) if level is None else level
        if not level:
            return self.words.take(pa.array(ids))
        left, right = self._parts[level - 1]
        return pc.binary_join_element_wise(self.text(left[ids], level - 1), self.words.take(pa.array(right[ids])), pa.scalar(" ", pa.large_string()))


def _stripes(texts: DataFrame, size: int, filters: list[np.ndarray]) -> DataFrame:
    """Stripes of the phrases of ``size`` words: (lang, prefix, counts of following words), several for each prefix."""

    def count(langs: pa.Array, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        words, rows, pieces = _pieces(data, offsets)
        grams = _Grams(words, pieces)
        lang = langs.dictionary_encode()
        if size == 1:
            at, prefixes, step = np.arange(len(words)), np.zeros(len(words), np.int64), 1
        else:
            grams.keep(filters[0])
            while grams.size < size - 1:
                grams.lengthen()
                grams.keep(filters[grams.size - 1])
            at = grams.followed()
            prefixes, step = grams.ids[at], len(grams.crcs)
        following = grams.codes[at + size - 1]
        tongue = lang.indices.to_numpy().astype(np.int64)[rows[at]]
        cells, counts = np.unique((tongue * step + prefixes) * len(grams.words) + following, return_counts=True)
        stripes, following = np.divmod(cells, max(1, len(grams.words)))
        first = np.flatnonzero(np.diff(stripes, prepend=-1))
        tongue, prefixes = np.divmod(stripes[first], max(1, step))
        entries = pa.StructArray.from_arrays([grams.words.take(pa.array(following)).cast(pa.string()), pa.array(counts)], names=["word", "n"])
        bounds = pa.array(np.append(first, len(cells)).astype(np.int32))
        names = grams.text(prefixes).cast(pa.string()) if size > 1 else pa.array([""] * len(first), pa.string())
        return pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(tongue)), names, pa.ListArray.from_arrays(bounds, entries)], names=["lang", "prefix", "stripe"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in bt.slices(batch.column("text"), RUN_BYTES):
                yield count(batch.column("lang").slice(first, len(offsets) - 1), data, offsets)

    return texts.mapInArrow(run, "lang string, prefix string, stripe array<struct<word: string, n: long>>")


def _merged(stripes: DataFrame) -> DataFrame:
    """Stripes added up word by word: (lang, prefix, word, a)."""
    return stripes.select("lang", "prefix", F.inline("stripe")).groupBy("lang", "prefix", "word").agg(F.sum("n").alias("a"))


def _filter_of(phrases: DataFrame) -> np.ndarray:
    """The filter that knows these phrases, 8 bits a byte."""
    bit = F.crc32(F.col("phrase").cast("binary")).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    maps = phrases.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    known = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in maps.collect():
        start = (row["part"] - 1) * _BITMAP_BITS // 8
        known[start : start + _BITMAP_BITS // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return known


def _score(a: Column, left: Column, right: Column) -> Column:
    """A million times a² / (l·r), rounded down, in whole numbers of up to 38 digits."""
    a, left, right = (c.cast("decimal(19,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right)


def mine_phrases(
    documents: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    kept: int = KEPT,
    covered_percent: int = COVERED_PERCENT,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """The strongest phrases of 2 to ``max_words`` words of each language.

    Texts are cut at ``.,;:!?`` and line breaks, and the pieces into words at spaces and tabs; A-Z counts
    as a-z. A phrase that occurs ``min_count`` times or more is scored by the weakest way to cut it in two:
    a million times a² / (l·r), where ``a`` counts the phrase and ``l`` and ``r`` the two parts; of equally
    weak cuts the first counts. Phrases are left out if ``covered_percent`` of their occurrences lie in one
    longer phrase. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``, the first ``kept`` by score, count and phrase. A null language counts as
    ``und``; null and empty texts have no words, and repeated rows count each time.
    """
    texts = documents.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    words = stored(_merged(_stripes(texts, 1, [])).select("lang", F.col("word").alias("phrase"), "a"), "phrase-words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    levels, filters = [words.filter(F.col("a") >= min_count)], []
    for size in range(2, max_words + 1):
        filters.append(_filter_of(levels[-1]))
        merged = _merged(_stripes(texts, size, filters)).filter(F.col("a") >= min_count)
        levels.append(stored(merged.select("lang", F.concat_ws(" ", "prefix", "word").alias("phrase"), "a", "prefix"), "phrase-stripes"))

    longer = _union(levels[1:])
    counts = levels[0].unionByName(longer.drop("prefix"))
    # The longer phrase holds its prefix, and all but its first word.
    inner = F.explode(F.array("prefix", F.expr("substring(phrase, instr(phrase, ' ') + 1)")))
    covered = longer.select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    size = F.size(F.split("phrase", " "))
    cuts = longer.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    weakest = F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.*")
    alone = scored.join(covered, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("most") < covered_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= kept)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _union(levels: list[DataFrame]) -> DataFrame:
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out
