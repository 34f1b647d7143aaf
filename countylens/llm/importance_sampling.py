"""Draw documents so that their words are distributed like those of a target.

Every run of one to three words falls into one of a fixed number of buckets. A
bucket's gain says how much more often the target uses it than the documents
do; a document's weight is the sum over its features. Adding noise of the
Gumbel distribution to the weights and taking the highest draws documents
without replacement in proportion to their likelihood under the target.

Tasks work on whole Arrow columns: words are split and numbered by a
dictionary, n-grams are shifted runs of these numbers, and their hashes come
from the hashes of distinct words and pairs. Two passes read the texts: one
counts buckets, one adds up gains. No text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.llm.crc import WordCrcs
from countylens.operators.ranking import with_global_rank

BUCKETS = 10_000
MIN_WORDS = 20
#: Share of the eligible documents that is drawn, in percent.
PERCENT = 5
#: Text handled at once in a task; a longer text is handled by itself.
RUN_BYTES = 2 << 20

#: What stands between words: ASCII without digits and letters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _runs(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive rows of about ``RUN_BYTES`` of text, with the number of the first."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        start = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + RUN_BYTES, side="right")))
        yield first, texts.slice(first, last - first)
        first = last


def _hashed_features(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words per text, and for runs of one, two and three words the text and the hash of each."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _BETWEEN_WORDS)
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    # Splitting leaves an empty word where a text starts or ends between words.
    held = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(held).dictionary_encode()
    rows = rows.filter(held).to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    crcs = WordCrcs(encoded.dictionary)
    features = [(rows, crcs.single[codes])]
    counts = np.bincount(rows, minlength=len(texts))
    if len(codes) > 1:
        # A pair of neighbours over the end of a text gets a hash too, but is not a feature.
        pairs = pa.array(codes[:-1] * len(crcs.single) + codes[1:]).dictionary_encode()
        left, right = np.divmod(pairs.dictionary.to_numpy(), len(crcs.single))
        hashes = crcs.extend(crcs.single[left], right)[pairs.indices.to_numpy()]
        inside = rows[1:] == rows[:-1]
        features.append((rows[1:][inside], hashes[inside]))
        inside = np.flatnonzero(rows[2:] == rows[:-2])
        features.append((rows[inside], crcs.extend(hashes[inside], codes[inside + 2])))
    return counts, features


def count_buckets(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the texts (the first column) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, run in _runs(batch.column(0)):
                for _, hashes in _hashed_features(run)[1]:
                    totals += np.bincount(hashes % np.uint32(buckets), minlength=buckets)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["bucket", "n"])

    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for row in found.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much likelier each bucket is in the target, rounded down."""
    size, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    gains = [
        math.floor(1000 * math.log((t + 1) * (all_documents + size) / ((s + 1) * (all_target + size))))
        for s, t in zip(documents.tolist(), target.tolist())
    ]
    return np.array(gains, dtype=np.int64)


def _weigh(gains: np.ndarray):
    """Function of a text column: its words, features and the sum of their gains."""

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        totals = np.zeros((3, len(texts)), dtype=np.int64)
        for first, run in _runs(texts):
            counts, features = _hashed_features(run)
            here = totals[:, first : first + len(run)]
            here[0] = counts
            for rows, hashes in features:
                here[1] += np.bincount(rows, minlength=len(run))
                sums = np.concatenate([[0], np.cumsum(gains[hashes % np.uint32(len(gains))])])
                ends = np.searchsorted(rows, np.arange(len(run) + 1))
                here[2] += sums[ends[1:]] - sums[ends[:-1]]
        return pa.StructArray.from_arrays([pa.array(total) for total in totals], names=["n_words", "n_features", "weight"])

    return weigh


def rank_for_target(
    documents: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = 42,
    buckets: int = BUCKETS,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_text_column: str = "text",
) -> DataFrame:
    """Weight and noisy score of each document, and the rank of those drawn.

    Words are runs of digits, letters and non-ASCII characters, with A-Z read as a-z. Returns one row
    per row given: the id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``. Of the
    documents with at least ``min_words`` words, ``percent`` of a hundred (rounded down) are drawn, those
    with the highest scores; ties go to the smaller id, and the others have a null rank. The noise
    depends on seed and id alone. Null and empty texts have no features and the weight 0; a row with a
    null id has no score and is never drawn.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(count_buckets(texts.select("text"), buckets), count_buckets(target.select(target_text_column), buckets))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    share = (noise.cast("double") + F.lit(0.5)) / F.lit(2.0**32)
    weighed = texts.select("id", _weigh(gains)("text").alias("found")).select("id", "found.*")
    scored = weighed.withColumn("score", F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(share))))
    scored = scored.withColumn("eligible", F.col("score").isNotNull() & (F.col("n_words") >= min_words))
    ranked = with_global_rank(scored, [F.desc("eligible"), F.desc("score"), F.asc("id")])
    drawn = (ranked.agg(F.count_if("eligible").alias("n")).first()["n"] * percent) // 100
    return ranked.select(
        F.col("id").alias(id_column), "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )


def draw_for_target(documents: DataFrame, target: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The drawn documents with all their columns; takes the options of ``rank_for_target``.

    Rows that share a drawn id are all returned.
    """
    drawn = rank_for_target(documents, target, id_column=id_column, **options).filter("rank is not null")
    return documents.join(drawn.select(id_column).distinct(), id_column, "left_semi").select(documents.columns)
