"""Token counts of the parts of a document, attributed by offsets.

A document is encoded once, whole, as a model would read it. Token lengths give
each token's byte span; the spans are then matched against the parts, which
tile the text. A token that crosses a boundary belongs to the part that holds
most of its bytes, the earlier one if they hold as many. So the counts of the
parts always add up to the count of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.llm.byte_bpe import ByteEncoder


def attribute_tokens(lengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Tokens of each part, from token byte lengths and the parts' bounds (n + 1, from 0 to the text's end)."""
    parts = max(len(bounds) - 1, 0)
    if not len(lengths) or not parts:
        return np.zeros(parts, dtype=np.int64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    owner = np.searchsorted(bounds, starts, side="right") - 1
    last = np.searchsorted(bounds, ends, side="left") - 1
    for token in np.flatnonzero(last > owner):
        inner = np.arange(owner[token], last[token] + 1)
        held = np.minimum(bounds[inner + 1], ends[token]) - np.maximum(bounds[inner], starts[token])
        owner[token] = inner[np.argmax(held)]
    return np.bincount(owner, minlength=parts)


def _line_bounds(data: bytes) -> np.ndarray:
    """Lines with their line breaks; an empty text has none."""
    if not data:
        return np.zeros(1, dtype=np.int64)
    breaks = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10) + 1
    return np.unique(np.concatenate([[0], breaks, [len(data)]]))


def count_line_tokens(documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of every document and of each of its lines.

    Returns one row per row given: the id, ``n_tokens``, ``line_tokens`` and ``line_chars`` (arrays
    with an entry per line, the line break counted with the line it ends). A null or empty text has
    no tokens and no lines. Other columns are not read.
    """
    spark_type = documents.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(ranks)
        for batch in batches:
            totals, tokens, chars = [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                data = text.encode()
                bounds = _line_bounds(data)
                lengths = encoder.lengths[encoder.encode(text)]
                totals.append(len(lengths))
                tokens.append(attribute_tokens(lengths, bounds))
                begins = (np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80
                chars.append(np.add.reduceat(begins, bounds[:-1], dtype=np.int64) if data else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), _lists(tokens), _lists(chars)],
                names=["id", "n_tokens", "line_tokens", "line_chars"],
            )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counted = rows.mapInArrow(count, f"id {spark_type}, n_tokens long, line_tokens array<long>, line_chars array<long>")
    return counted.withColumnRenamed("id", id_column)


def count_field_tokens(documents: DataFrame, ranks: dict[bytes, int], fields: list[str], separator: str = "\n") -> DataFrame:
    """Add ``field_tokens``, the tokens of each named text column, to every row.

    The fields are encoded as one text, joined by ``separator``, which counts with the field before
    it. A null field is an empty one. A column already called ``field_tokens`` is replaced.
    """

    @F.arrow_udf("array<long>")
    def count(*columns: pa.Array) -> pa.Array:
        encoder, out = ByteEncoder(ranks), []
        for row in zip(*(column.to_pylist() for column in columns)):
            parts = [(part or "") + separator * (i < len(row) - 1) for i, part in enumerate(row)]
            bounds = np.cumsum([0, *(len(part.encode()) for part in parts)])
            out.append(attribute_tokens(encoder.lengths[encoder.encode("".join(parts))], bounds))
        return _lists(out)

    return documents.withColumn("field_tokens", count(*fields))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays).astype(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
