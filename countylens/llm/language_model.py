"""Bigram language model with deleted interpolation, fitted and applied to whole corpora.

The probability of a word mixes its maximum-likelihood estimate after the word
before it with a smoothed unigram estimate. How much each counts depends on how
often the word before it was seen: contexts are put in buckets by their
frequency, and expectation-maximisation learns a weight for each bucket. It does
so on counts held out by deletion: a tenth of the training documents are read
again, each against the counts of all others.

Counts of all words and pairs stay distributed. Blocks of text ask for those
they contain. The driver sees a table of fixed size (bucket by ratio of the two
estimates) and the weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens.llm import bytetext as bt
from countylens.llm.blocks import Block, ask, over_blocks, partitions, write_blocks

#: Buckets of context frequency, by powers of two; the last takes all above.
BUCKETS = 24
#: Ratios of the bigram to the unigram estimate are counted in steps of a sixteenth of a power of two.
RATIO_STEPS, RATIOS = 16, 1024
#: One in so many training documents is held out to learn the weights.
HELD_OUT = 10
ROUNDS = 100

#: Stand for the end of a text and for what comes before its first word. Word hashes are odd, pair hashes even.
_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


@dataclass
class Tokens:
    """Tokens of some rows, each row's words and then one end: their hashes and those of the pairs they end."""

    words: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    first: np.ndarray


def _tokens(block: Block) -> Tokens:
    words, counts = [], []
    first = 0
    while first < len(block.offsets) - 1:
        last = max(first + 1, int(np.searchsorted(block.offsets, block.offsets[first] + bt.SLICE_BYTES, side="right")) - 1)
        offsets = block.offsets[first : last + 1]
        hashes, starts = bt.hashed_words(block.data[offsets[0] : offsets[-1]], offsets - offsets[0], bt.VISIBLE_BYTES)
        words.append(np.insert(hashes | np.uint64(1), starts[1:], _END))
        counts.append(np.diff(starts) + 1)
        first = last
    words = np.concatenate(words)
    starts = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    before = np.append(_START, words[:-1])
    before[starts[:-1]] = _START
    pairs = bt.mix(before * np.uint64(0x9E3779B97F4A7C15) + words) & ~np.uint64(1)
    return Tokens(words, before, pairs, starts)


def _training(block: Block) -> np.ndarray:
    return block.column("training").to_numpy(zero_copy_only=False).astype(bool)


def _keys(block: Block) -> tuple[Tokens, np.ndarray, list[np.ndarray]]:
    """Tokens of a block, its distinct keys (start, words, pairs), and the place of each token and pair among them."""
    tokens = _tokens(block)
    keys, places, size = [np.array([_START])], [], 1
    for values in (tokens.words, tokens.pairs):
        found, which = np.unique(values, return_inverse=True)
        keys.append(found)
        places.append(which + size)
        size += len(found)
    return tokens, np.concatenate(keys), places


def _question(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct words and pairs of a block, with how often its training rows have them."""
    tokens, keys, places = _keys(block)
    training = _training(block)
    trained = np.repeat(training, np.diff(tokens.first))
    counts = sum(np.bincount(place, trained, len(keys)) for place in places).astype(np.uint32)
    counts[0] = training.sum()
    # Keys are sorted, so their upper bytes hardly change: apart from the others they take next to no room.
    return keys, [(keys >> np.uint64(56)).astype(np.uint8), (keys >> np.uint64(48)).astype(np.uint8), (keys >> np.uint64(32)).astype(np.uint16), keys.astype(np.uint32), counts]


def _totals(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Count of each key over all blocks; and how many words there are, distinct and in all."""
    *parts, counts = values
    keys = sum(part.astype(np.uint64) << np.uint64(shift) for part, shift in zip(parts, (56, 48, 32, 0)))
    found, group = np.unique(keys, return_inverse=True)
    totals = np.bincount(group, counts, len(found)).astype(np.int64)
    words = (found & np.uint64(1) == 1) & (found != _START)
    return totals[group], np.array([(totals[words] > 0).sum(), totals[words].sum()], dtype=np.int64)


class _Counts:
    """Counts of a block's tokens, of the words before them and of the pairs, in the training rows."""

    def __init__(self, block: Block, parts: int):
        self.tokens, keys, (words, pairs) = _keys(block)
        totals = block.answer("counts", keys, parts, np.int64)
        self.word, self.pair = totals[words], totals[pairs]
        self.context = np.append(totals[0], self.word[:-1])
        self.context[self.tokens.first[:-1]] = totals[0]

    def without_own(self, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of one row's tokens, less what the row itself adds."""
        own = slice(self.tokens.first[row], self.tokens.first[row + 1])
        left = []
        for values, totals in ((self.tokens.words, self.word), (self.tokens.before, self.context), (self.tokens.pairs, self.pair)):
            _, which, count = np.unique(values[own], return_inverse=True, return_counts=True)
            left.append(totals[own] - count[which])
        return tuple(left)


def _estimates(word: np.ndarray, context: np.ndarray, pair: np.ndarray, distinct: int, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the context, smoothed unigram estimate, and bigram estimate (0 for an unseen context)."""
    bucket = np.minimum(np.ceil(np.log2(context + 1.0)).astype(np.int64), BUCKETS - 1)
    return bucket, (word + 1.0) / (total + distinct + 1.0), pair / np.maximum(context, 1)


def learn_weights(counts: np.ndarray) -> np.ndarray:
    """Weight of the bigram estimate in each bucket, by expectation-maximisation.

    ``counts`` has the held-out tokens by bucket and by step of the ratio of both estimates, the
    first step being a ratio of 0. Each bucket starts with one token of either kind.
    """
    ratios = np.append(0.0, 2.0 ** ((np.arange(1, RATIOS) - 0.5) / RATIO_STEPS - 16))
    weights = np.full(len(counts), 0.5)
    for _ in range(ROUNDS):
        share = weights[:, None] * ratios
        share = share / (share + 1 - weights[:, None])
        weights = ((counts * share).sum(axis=1) + 1) / (counts.sum(axis=1) + 2)
    weights[0] = 0.0
    return weights


def score_texts(documents: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of each whole text under a model learned from some of the documents.

    ``training`` is a condition on the documents. Tokens are runs of characters other than white
    space, with A-Z read as a-z, and one end for each text. Returns one row per row given: the id,
    ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (all
    tokens of training), ``base_score`` (add-one unigram model) and ``score``. A null or empty text
    is its end alone. A null condition is false.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_column).alias("text"))
    blocks = write_blocks(texts)
    parts = partitions(blocks)
    blocks, summaries = ask(blocks, _question, _totals, "counts")
    distinct, total = (int(x) for x in sum((np.frombuffer(x, dtype=np.int64) for x in summaries), np.zeros(2, np.int64)))

    def held_out(block: Block) -> pa.RecordBatch:
        counts = _Counts(block, parts)
        lengths = np.diff(counts.tokens.first)
        picked = bt.mix(np.bitwise_xor.reduceat(counts.tokens.pairs, counts.tokens.first[:-1]) + lengths.astype(np.uint64)) % np.uint64(HELD_OUT) == 0
        table = np.zeros(BUCKETS * RATIOS, dtype=np.int64)
        for row in np.flatnonzero(picked & _training(block)):
            bucket, unigram, bigram = _estimates(*counts.without_own(row), distinct, total)
            step = np.zeros(len(bucket), dtype=np.int64)
            seen = bigram > 0
            step[seen] = np.clip((np.log2(bigram[seen] / unigram[seen]) + 16) * RATIO_STEPS + 1, 1, RATIOS - 1)
            table += np.bincount(bucket * RATIOS + step, minlength=len(table))
        held = np.flatnonzero(table)
        return pa.RecordBatch.from_arrays([pa.array(held), pa.array(table[held])], names=["cell", "n"])

    table = np.zeros(BUCKETS * RATIOS)
    for row in over_blocks(blocks, held_out, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        table[row["cell"]] = row["n"]
    weights = learn_weights(table.reshape(BUCKETS, RATIOS))

    def score(block: Block) -> pa.RecordBatch:
        counts = _Counts(block, parts)
        bucket, unigram, bigram = _estimates(counts.word, counts.context, counts.pair, distinct, total)
        mixed = weights[bucket] * bigram + (1 - weights[bucket]) * unigram
        starts = counts.tokens.first[:-1]
        columns = [block.column("id"), block.column("training"), pa.array(np.diff(counts.tokens.first))]
        columns += [pa.array(np.add.reduceat(x, starts)) for x in ((counts.word > 0).astype(np.int64), np.log10(unigram), np.log10(mixed))]
        return pa.RecordBatch.from_arrays(columns, names=["id", "training", "n_tokens", "n_known", "base_score", "score"])

    kind = texts.schema["id"].dataType.simpleString()
    scored = over_blocks(blocks, score, f"id {kind}, training boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_column), "training", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
