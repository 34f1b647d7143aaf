"""Texts in blocks that ask each other about their contents.

Some operators need to know, for a hundred million short strings, how often or
where else each one occurs. Shuffling a row for each would cost many times the
input. Here texts are stored in blocks of a few megabytes. A block packs its
questions, numbers about keys, into one array for each partition; a partition
answers all questions about its own keys with sorted arrays; and the answers
come back to the block in the order in which it asked. Blocks are stored in
buckets by number, so that answers join them without moving a text again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.llm import bytetext as bt
from countylens.session import new_run_dir

#: Text of one block in bytes; a longer text has a block of its own.
BLOCK_BYTES = 4 << 20


def partitions(blocks: DataFrame) -> int:
    """Partitions that keys and blocks are dealt to: the session's shuffle partitions."""
    return int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written once to the shared folder of this run and read from there."""
    path = new_run_dir(rows.sparkSession, label)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_blocks(texts: DataFrame) -> DataFrame:
    """Store the column ``text`` in blocks, and the others as one list of structs, ``rows``.

    Returns ``block`` (a number), ``rows``, ``offsets`` (packed, one more than rows) and ``data``,
    the UTF-8 bytes of all texts. A null text is stored as an empty one.
    """
    others = [name for name in texts.columns if name != "text"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            column = batch.column("text")
            rest = pa.StructArray.from_arrays([batch.column(name) for name in others], names=others)
            for first, data, offsets in bt.slices(column, BLOCK_BYTES):
                size = len(offsets) - 1
                rows = pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), rest.slice(first, size))
                packed = [pa.array([x.tobytes()], pa.binary()) for x in (offsets.astype("<i8"), data)]
                yield pa.RecordBatch.from_arrays([pa.array([number]), rows, *packed], names=["block", "rows", "offsets", "data"])
                number += 1

    kind = texts.select(F.array(F.struct(*others)).alias("rows")).schema["rows"].dataType.simpleString()
    spark = texts.sparkSession
    blocks = texts.select(*others, "text").mapInArrow(pack, f"block long, rows {kind}, offsets binary, data binary")
    name = f"text_blocks_{uuid.uuid4().hex}"
    writer = blocks.write.format("parquet").option("compression", "zstd").option("path", new_run_dir(spark, "blocks"))
    writer.bucketBy(partitions(texts), "block").sortBy("block").saveAsTable(name)
    return spark.table(name)


class Block:
    """A block in a task: its bytes, the offsets of its rows, the other columns, and answers by label."""

    def __init__(self, batch: pa.RecordBatch, i: int):
        row = {name: batch.column(name)[i] for name in batch.schema.names}
        self.number = row["block"].as_py()
        self.rows = row["rows"].values
        self.offsets = np.frombuffer(row["offsets"].as_buffer(), dtype="<i8")
        self.data = np.frombuffer(row["data"].as_buffer(), dtype=np.uint8)
        self.answers = {name: row[name].as_py() for name in row if name not in ("block", "rows", "offsets", "data")}

    def column(self, name: str) -> pa.Array:
        return pc.struct_field(self.rows, name)

    def answer(self, label: str, keys: np.ndarray, parts: int, kind: np.dtype | str) -> np.ndarray:
        """What was answered about each key, in the order in which the keys were asked about."""
        out = np.zeros(len(keys), dtype=kind)
        order, _ = _dealt(keys, parts)
        replies = sorted((reply["part"], reply["reply"]) for reply in self.answers[label] or [])
        out[order] = np.frombuffer(b"".join(reply for _, reply in replies), dtype=kind)
        return out


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys by partition, and where each partition's keys begin (n + 1)."""
    part = keys % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))


def over_blocks(blocks: DataFrame, work: Callable[[Block], pa.RecordBatch], schema: str) -> DataFrame:
    """Rows made from each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield work(Block(batch, i))
        bt.give_back_memory()

    return blocks.mapInArrow(run, schema)


def ask(
    blocks: DataFrame,
    question: Callable[[Block], tuple[np.ndarray, list[np.ndarray]]],
    reply: Callable[[list[np.ndarray]], tuple[np.ndarray, np.ndarray]],
    label: str,
) -> tuple[DataFrame, list[bytes]]:
    """Answer every block's questions; returns the blocks with a column of answers, and summaries.

    ``question`` gives the distinct 64-bit keys that a block asks about, and arrays with a value for
    each key that the answer depends on; the keys are among them if they matter. ``reply`` gets those
    arrays for all keys of one partition, from all blocks, and returns an answer for each and a
    summary of a few numbers. ``Block.answer`` reads the answers.
    """
    parts = partitions(blocks)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = Block(batch, i)
                keys, values = question(block)
                order, bounds = _dealt(keys, parts)
                held = np.flatnonzero(np.diff(bounds))
                columns = [[value[order[bounds[p] : bounds[p + 1]]].tobytes() for p in held] for value in values]
                packed = pa.array([{"dtype": [v.dtype.str for v in values], "values": list(row)} for row in zip(*columns)], _PACKED)
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array([block.number] * len(held), pa.int64()), packed], names=["part", "block", "packed"])
                del block, keys, values, order, columns, packed
        bt.give_back_memory()

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        kinds = rows[0]["packed"]["dtype"]
        pieces = [[np.frombuffer(row["packed"]["values"][i], dtype=kind) for row in rows] for i, kind in enumerate(kinds)]
        sizes = [len(piece) for piece in pieces[0]]
        rows = [(row["part"], row["block"]) for row in rows]
        answers, summary = reply([np.concatenate(piece) for piece in pieces])
        for (part, block), piece in zip(rows, np.split(answers, np.cumsum(sizes)[:-1])):
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int64()), "reply": pa.array([piece.tobytes()], pa.binary())})
        yield pa.RecordBatch.from_pydict({"part": pa.array([rows[0][0]], pa.int32()), "block": pa.array([None], pa.int64()), "reply": pa.array([summary.tobytes()], pa.binary())})
        del pieces, answers
        bt.give_back_memory()

    sent = blocks.mapInArrow(send, "part int, block long, packed struct<dtype: array<string>, values: array<binary>>")
    replies = stored(sent.repartitionById(parts, "part").mapInArrow(receive, "part int, block long, reply binary"), label)
    summaries = [bytes(row["reply"]) for row in replies.filter("block is null").select("reply").collect()]
    gathered = replies.filter("block is not null").groupBy("block").agg(F.collect_list(F.struct("part", "reply")).alias(label))
    return blocks.join(gathered, "block", "left"), summaries


_PACKED = pa.struct([("dtype", pa.list_(pa.string())), ("values", pa.list_(pa.binary()))])
