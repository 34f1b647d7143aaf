"""Structured Streaming ingestion of landed loan files and wage archives.

Each stream reads a landing folder with a declared schema, and stores every
micro-batch with ``foreachBatch`` under the loan file or archive its rows are
from and the landed file that brought them. A micro-batch takes every available
file unless ``files_per_batch`` caps it. The stream checkpoint records which
files were processed, so a restart skips them; a batch replayed after a failure
overwrites what it stored, and rows that landed twice are resolved on read. There
is no watermark: late files are stored like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.plans import bronze as B
from countylens.plans import models as M
from countylens.plans.changes import read_spelling_totals, store_file_totals
from countylens.plans.lake import BRONZE, Lake
from countylens.tables import LOAN_COLUMNS, LOAN_SCHEMA, MEMBER_SCHEMA

# Digest of the path of the landed file that a row came in.
LANDED_FILE = "_landed_file"


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _reader(spark: SparkSession, schema, files_per_batch: int | None):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def _landed(reader, landing: str) -> DataFrame:
    return reader.parquet(landing).select("*", F.md5("_metadata.file_path").alias(LANDED_FILE))


def _loan_stream(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    return _landed(_reader(spark, LOAN_SCHEMA, files_per_batch), landing)


def store_loan_batch(lake: Lake, batch: DataFrame) -> None:
    """Store one micro-batch of loan lines by loan file and landed file.

    The lines of a key compete by source_line when they are read, so the result
    is the same however a file's lines are split over batches.
    """
    lake.load(batch.select(*LOAN_COLUMNS, LANDED_FILE), BRONZE, B.LOANS_TABLE, F.col("filename"),
              F.col(LANDED_FILE))


def stream_loan_files(spark: SparkSession, landing: str, lake: Lake, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Ingest landed loan files into the bronze loan table; returns the table."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        store_loan_batch(lake, batch)

    _run(_loan_stream(spark, landing, files_per_batch), handle, checkpoint)
    return B.read_bronze_loans(lake)


def stream_county_loan_totals(spark: SparkSession, landing: str, states: DataFrame, lake: Lake,
                              checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep county loan totals current as loan files stream in.

    After each batch, the totals per spelling of the files it touched are
    computed again from their merged lines, and replace those files' partitions
    of a small totals table (files x spellings). The county totals are the sum
    over files, so a repeated key replaces its earlier contribution instead of
    adding to it.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        store_loan_batch(lake, batch)
        # The names of a batch's files let the read skip all other files' partitions.
        store_file_totals(lake, [r["filename"] for r in batch.select("filename").distinct().collect()])

    _run(_loan_stream(spark, landing, files_per_batch), handle, checkpoint)
    return M.county_loans_from_totals(read_spelling_totals(lake), states)


def stream_wage_archives(spark: SparkSession, landing: str, lake: Lake, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Merge wage archive members into the annual wage table as archives land.

    Failing members are recorded and skipped. Returns the merged wage table.
    """
    stream = _landed(_reader(spark, MEMBER_SCHEMA, files_per_batch), landing)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        B.store_wage_members(lake, batch, F.col(LANDED_FILE))

    _run(stream, handle, checkpoint)
    return B.read_bronze_wages(lake)
