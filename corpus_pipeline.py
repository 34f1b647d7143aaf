"""From raw documents to token ids: clean, deduplicate, decontaminate, encode.

Each stage reads what the one before it kept and returns documents with all
their columns; the last returns their tokens. ``run`` stores every stage in the
run's shared folder, so a failed run can be looked at stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.decontamination import drop_contaminated
from countylens.llm.jobs import PIECE_VOCABULARY, vocabulary
from countylens.llm.near_duplicates import drop_near_duplicates
from countylens.llm.repeated_passages import drop_repeats
from countylens.llm.sentencepiece_codec import encode_texts, read_model
from countylens.llm.toxicity import drop_toxic, fit_toxicity
from countylens.session import new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic.

    Null and empty texts hold nothing toxic and stay, and so do repeated rows that are not toxic.
    """
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id.

    Texts without any word are alike only if they are equal, null counting as empty. Rows with a null id stay.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has out of the texts.

    All rows stay. A null text becomes an empty one, as does one that an earlier document has whole.
    """
    return drop_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; null and empty texts hold none and stay."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, checked by decoding them; none for a null or empty text."""
    encoded = encode_texts(docs, read_model(vocabulary(PIECE_VOCABULARY)), keep=["doc_id", "lang", "source"])
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", "restored")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
