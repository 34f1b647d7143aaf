"""Token sequences written in training order as fixed-stride binary shards.

Documents are encoded, joined with an end mark after each, and cut into
sequences of one length. A keyed Feistel network permutes the numbers of all
sequences: it permutes a power of four, and a number that falls outside is
permuted again until it falls inside. So every sequence has a slot of its own,
known without a shuffled list. Each shard holds a range of slots in order, and
every slot takes the same number of bytes, so a reader finds slot s at once,
reads on sequentially, and resumes anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm import bytetext as bt
from countylens.llm.blocks import stored
from countylens.llm.byte_bpe import ByteEncoder

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 8192
#: Tokens encoded before sequences are cut; only the last sequence of such a run may be short.
RUN_TOKENS = 1 << 20
ROUNDS = 6
#: Two bytes between slots keep a shard readable as rows of 16-bit numbers.
SEPARATOR = "\0\0"


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Places of some numbers below ``size`` in a permutation of all of them."""
    half = np.uint64(max(1, -(-int(size - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = bt.mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 64)) * np.uint64(ROUNDS + 1))
    out, outside = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for own in keys:
            left, right = right, left ^ (bt.mix(right + own) & mask)
        out[outside] = left << half | right
        outside = outside[out[outside] >= np.uint64(size)]
    return out.astype(np.int64)


def _runs(texts: DataFrame, ranks: dict[bytes, int], end: int, length: int) -> DataFrame:
    """Runs of tokens, with where each document begins in them and how many sequences stand before in the part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = ByteEncoder(ranks), zstandard.ZstdCompressor(3)
        part, before = TaskContext.get().partitionId(), 0
        ids, tokens, held = [], [], 0

        def run() -> pa.RecordBatch:
            bounds = np.cumsum([0, *map(len, tokens)])
            rows = [pa.array([value], kind) for value, kind in ((part, pa.int32()), (before, pa.int64()), (int(bounds[-1]), pa.int64()))]
            rows += [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.concat_arrays(ids_of(ids)))]
            rows += [pa.array([x], pa.binary()) for x in (bounds[:-1].tobytes(), packer.compress(np.concatenate(tokens).tobytes()))]
            return pa.RecordBatch.from_arrays(rows, names=["part", "before", "n", "ids", "starts", "tokens"])

        def ids_of(scalars: list[pa.Scalar]) -> list[pa.Array]:
            return [pa.array([x.as_py() for x in scalars], scalars[0].type)]

        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                ids.append(name)
                tokens.append(np.append(encoder.encode(text.as_py()), np.uint16(end)))
                held += len(tokens[-1])
                if held >= RUN_TOKENS:
                    yield run()
                    before += -(-held // length)
                    ids, tokens, held = [], [], 0
        if ids:
            yield run()

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"part int, before long, n long, ids array<{kind}>, starts binary, tokens binary")


def write_training_order(
    documents: DataFrame,
    ranks: dict[bytes, int],
    path: str,
    key: int,
    length: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write all documents as sequences in the order that ``key`` gives, and return where each went.

    The end mark, which also fills a short sequence, is the number after the vocabulary's last id.
    A null or empty text is its end mark alone. Shard k is the folder ``shard=k`` and holds the
    slots from ``k * shard_sequences`` on, each as 16-bit little-endian ids and a separator.

    Returns one row per sequence: ``slot``, ``shard``, ``offset`` (its first byte in the shard),
    ``n_tokens`` (without filling) and ``doc_ids``, the documents with tokens in it.
    """
    end = max(ranks.values()) + 1
    if end >= 1 << 16:
        raise ValueError("the vocabulary leaves no 16-bit number for the end mark")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    runs = stored(_runs(texts, ranks, end, length), "token-runs")
    sizes = {row["part"]: row["n"] for row in runs.groupBy("part").agg(F.sum(F.ceil(F.col("n") / length)).alias("n")).collect()}
    # One number for each task of the encoding stage.
    firsts = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[part] for part in sorted(sizes))]).tolist()))
    total = sum(sizes.values())

    def slots_of(part: int, before: int, tokens: int) -> np.ndarray:
        return permute(firsts[part] + before + np.arange(-(-tokens // length)), total, key)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, unpacker = zstandard.ZstdCompressor(3), zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                slots = slots_of(row["part"], row["before"], row["n"])
                ids = np.full(len(slots) * length, end, dtype="<u2")
                ids[: row["n"]] = np.frombuffer(unpacker.decompress(row["tokens"]), dtype="<u2")
                order = np.argsort(slots)
                shards, first = np.unique(slots[order] // shard_sequences, return_index=True)
                pieces = np.split(order, first[1:])
                packed = [packer.compress(ids.reshape(-1, length)[piece].tobytes()) for piece in pieces]
                yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array([slots[piece].tobytes() for piece in pieces]), pa.array(packed, pa.binary())], names=["shard", "slots", "packed"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for shard, slots, packed in zip(*batch.columns):
                slots, data = np.frombuffer(slots.as_py(), dtype=np.int64), unpacker.decompress(packed.as_py())
                records = [data[i : i + 2 * length] for i in range(0, len(data), 2 * length)]
                yield pa.RecordBatch.from_arrays([pa.array([shard.as_py()] * len(slots)), pa.array(slots), pa.array(records, pa.binary())], names=["shard", "slot", "record"])

    dealt = runs.select("part", "before", "n", "tokens").mapInArrow(deal, "shard long, slots binary, packed binary")
    records = dealt.repartitionByRange("shard").mapInArrow(unpack, "shard long, slot long, record binary")
    records = records.sortWithinPartitions("shard", "slot").select("shard", F.col("record").cast("string").alias("value"))
    records.write.partitionBy("shard").option("lineSep", SEPARATOR).text(path)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                slots = slots_of(row["part"], row["before"], row["n"])
                starts = np.frombuffer(row["starts"], dtype=np.int64)
                cuts = np.arange(len(slots)) * length
                first = np.searchsorted(starts, cuts, side="right") - 1
                last = np.searchsorted(starts, np.minimum(cuts + length, row["n"]), side="left")
                names = [row["ids"][a:b] for a, b in zip(first, last)]
                columns = [pa.array(slots), pa.array(np.minimum(length, row["n"] - cuts)), pa.array(names, batch.schema.field("ids").type)]
                yield pa.RecordBatch.from_arrays(columns, names=["slot", "n_tokens", "doc_ids"])

    kind = runs.schema["ids"].dataType.simpleString()
    places = runs.select("part", "before", "n", "ids", "starts").mapInArrow(place, f"slot long, n_tokens long, doc_ids {kind}")
    shard = F.floor(F.col("slot") / shard_sequences)
    offset = F.pmod("slot", F.lit(shard_sequences)) * (2 * length + len(SEPARATOR))
    return places.select("slot", shard.alias("shard"), offset.cast("long").alias("offset"), "n_tokens", "doc_ids")


def read_training_order(spark: SparkSession, path: str, first: int, last: int, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """The sequences of the slots from ``first`` to before ``last``: ``slot`` and ``token_ids``, filling included.

    Only the shards that hold these slots are read.
    """
    shards = F.col("shard").between(first // shard_sequences, (last - 1) // shard_sequences)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(*batch.columns):
                rows = np.frombuffer(content.as_buffer(), dtype="<u2").reshape(-1, length + len(SEPARATOR) // 2)[:, :length]
                slots = shard.as_py() * shard_sequences + np.arange(len(rows))
                wanted = (slots >= first) & (slots < last)
                yield pa.RecordBatch.from_arrays([pa.array(slots[wanted]), pa.array(rows[wanted].astype(np.int32).tolist(), pa.list_(pa.int32()))], names=["slot", "token_ids"])

    files = spark.read.format("binaryFile").load(path).filter(shards).select(F.col("shard").cast("long"), "content")
    return files.mapInArrow(read, "slot long, token_ids array<int>")
