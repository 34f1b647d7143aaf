"""One job per operator over a folder of tables: (spark, folder) to a DataFrame.

The folder holds ``documents``, ``labels`` and ``benchmark`` as ``<table>.parquet``.
Tokenizer files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.byte_bpe import load_ranks
from countylens.llm.decontamination import find_contamination
from countylens.llm.importance_sampling import rank_for_target
from countylens.llm.language_model import score_texts
from countylens.llm.near_duplicates import group_near_duplicates
from countylens.llm.personal_data import KINDS, personal_data
from countylens.llm.phrases import mine_phrases
from countylens.llm.repeated_passages import strip_repeats
from countylens.llm.sentencepiece_codec import encode_texts, read_model
from countylens.llm.token_counts import count_line_tokens
from countylens.llm.toxicity import fit_toxicity, toxicity_score
from countylens.llm.training_order import write_training_order
from countylens.session import new_run_dir

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Key of the training order; another one gives another order.
ORDER_KEY = 20_240


def vocabulary(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(count: int) -> Column:
    """A fixed fold from 0 to ``count`` - 1 for each document."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(count))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token sequences in training order; where each sequence went."""
    ranks = load_ranks(vocabulary(BYTE_VOCABULARY))
    return write_training_order(_table(spark, folder, "documents"), ranks, new_run_dir(spark, "training-order"), ORDER_KEY)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of each document."""
    return group_near_duplicates(_table(spark, folder, "documents"))


def sentencepiece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text."""
    encoded = encode_texts(_table(spark, folder, "documents"), read_model(vocabulary(PIECE_VOCABULARY)), keep=["doc_id"])
    return encoded.select("doc_id", "n_tokens", "token_ids", "restored")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in benchmark passages, and a digest of the items they are from."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of the rest."""
    left = strip_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    return count_line_tokens(_table(spark, folder, "documents"), load_ranks(vocabulary(BYTE_VOCABULARY)))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of them."""
    held_out = _fold(7) == 2
    scored = score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document under a model of the labels of four fifths of them."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = fit_toxicity(documents, labels, _fold(5) != 0)
    scored = documents.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Strongest phrases of two and three words in each language."""
    return mine_phrases(_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of each document under the words of the benchmark, and the rank of the twentieth that is drawn."""
    return rank_for_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("n_words")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data; counts and digest cover what is written plainly."""
    found = _table(spark, folder, "documents").select("doc_id", personal_data("text").alias("found"))
    plain = found.withColumn("plain", F.filter("found", lambda s: ~s["disguised"]))
    return plain.select("doc_id", *[_count_kind("plain", kind) for kind in KINDS], F.sha2(_listed(F.col("plain")).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
