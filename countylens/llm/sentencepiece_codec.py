"""SentencePiece encoding and decoding on the tokenizers library.

The model file is parsed here: its pieces, scores and types, and how it
normalises text. From them a tokenizers model is rebuilt: Unigram with the
pieces' scores, or BPE with merges ranked by them, either with byte fallback.

No usual vocabulary has a piece in which a space marker follows another
character, so a text can be cut before its markers without changing a token.
Each distinct piece of text is then encoded once and remembered. A vocabulary
that has such pieces is encoded text by text.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import AddedToken, Tokenizer, models, normalizers

from countylens.llm.bytetext import give_back_memory

MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
REMEMBERED_PIECES = 100_000
#: Texts encoded at once, and new pieces handed to the tokenizer at once: they bound a worker's memory.
TEXTS, NEW_PIECES = 256, 8_000


@dataclass
class PieceModel:
    """What a SentencePiece model file says; defaults are those of the file format."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message; fixed-width values as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, wire = divmod(varint(), 8)
        if wire == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(wire)
        size = varint() if size is None else size
        yield number, data[at : at + size]
        at += size


def read_model(path: str | Path) -> PieceModel:
    """Parse a SentencePiece model file."""
    model = PieceModel()
    for number, value in _fields(Path(path).read_bytes()):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            model.kind = dict(_fields(value)).get(3, UNIGRAM)
        elif number == 3:
            spec = dict(_fields(value))
            model.charsmap = spec.get(2, b"")
            model.dummy_prefix, model.squeeze_spaces = bool(spec.get(3, 1)), bool(spec.get(4, 1))
    if model.kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models are supported")
    return model


class PieceCodec:
    """Encodes and decodes texts with one model; built once in each Python worker."""

    def __init__(self, model: PieceModel):
        self._model = model
        ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
        kinds = np.array([kind for _, _, kind in model.pieces])
        unknown = int(np.flatnonzero(kinds == UNKNOWN)[0])
        fallback = bool((kinds == BYTE).any())
        if model.kind == UNIGRAM:
            core = models.Unigram([(piece, score) for piece, score, _ in model.pieces], unknown, fallback)
        else:
            core = models.BPE(ids, self._merges(ids), unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=fallback)
        self._tokenizer = Tokenizer(core)
        self._tokenizer.add_tokens([AddedToken(piece, normalized=False) for piece, _, kind in model.pieces if kind == USER_DEFINED])
        self._charsmap = normalizers.Precompiled(model.charsmap) if model.charsmap else None
        whole = any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece, _, _ in model.pieces)
        self._cut = re.compile("(?s).+" if whole else f"{MARKER}*[^{MARKER}]+|{MARKER}+")
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        raw = [self._raw(piece, kind) for piece, _, kind in model.pieces]
        self._raw_lengths = np.array([len(x) for x in raw], dtype=np.int64)
        self._raw_starts = np.cumsum(self._raw_lengths) - self._raw_lengths
        self._raw_bytes = np.frombuffer(b"".join(raw), dtype=np.uint8)

    def _merges(self, ids: dict[str, int]) -> list[tuple[str, str]]:
        """Every pair of pieces that joins to a piece, best score first."""
        found = []
        for piece, score, kind in self._model.pieces:
            if kind == NORMAL:
                pairs = [(piece[:i], piece[i:]) for i in range(1, len(piece))]
                found += [(-score, ids[a], ids[b], a, b) for a, b in pairs if a in ids and b in ids]
        return [(a, b) for *_, a, b in sorted(found)]

    @staticmethod
    def _raw(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:5], 16)])
        if kind == UNKNOWN:
            return " ⁇ ".encode()
        return b"" if kind == CONTROL else piece.replace(MARKER, " ").encode()

    def normalise(self, text: str) -> str:
        """The text as the model reads it, with markers for spaces."""
        if self._charsmap:
            text = self._charsmap.normalize_str(text)
        if self._model.squeeze_spaces:
            text = re.sub(" +", " ", text).strip(" ")
        if text and self._model.dummy_prefix:
            text = " " + text
        return text.replace(" ", MARKER)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for a null or empty one."""
        return self.encode_normal([self.normalise(text or "") for text in texts])

    def encode_normal(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as ``normalise`` returns it."""
        if len(self._known) > REMEMBERED_PIECES:
            # Pieces that are still in use come back from the older ones.
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        cut = [self._cut.findall(text) for text in texts]
        new = set().union(*cut).difference(known)
        known.update((piece, older[piece]) for piece in new.intersection(older))
        new = list(new.difference(known))
        for first in range(0, len(new), NEW_PIECES):
            some = new[first : first + NEW_PIECES]
            for piece, encoded in zip(some, self._tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                known[piece] = array("i", encoded.ids).tobytes()
        return [np.frombuffer(b"".join(map(known.__getitem__, pieces)), dtype="<i4") for pieces in cut]

    def forget(self) -> None:
        """Drop the pieces of text remembered so far."""
        self._known, self._older = {}, {}

    def restores(self, ids: np.ndarray, normal: str) -> bool:
        """Whether some ids decode to a text that the model reads as this one."""
        text = self.decode(ids)
        # A faithful text differs by its markers alone, and need not be normalised once more.
        plain = normal.replace(MARKER, " ")
        return text == (plain[1:] if self._model.dummy_prefix else plain) or self.normalise(text) == normal

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space put before it; ids of no piece raise an IndexError."""
        lengths = self._raw_lengths[ids]
        if not lengths.sum():
            return ""
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(self._raw_starts[ids] - (ends - lengths), lengths)
        text = self._raw_bytes[places].tobytes().decode(errors="replace")
        return text[1:] if self._model.dummy_prefix and text.startswith(" ") else text


def encode_texts(documents: DataFrame, model: PieceModel, text_column: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """The documents with ``token_ids`` and ``n_tokens``, the ids of each whole text, and ``restored``.

    ``restored`` tells whether decoding the ids gives back the text as the model normalises it. A
    null or empty text has no ids. Columns of these names are replaced; of the others those in ``keep``
    are returned, by default all.
    """
    new = {"token_ids": T.ArrayType(T.IntegerType()), "restored": T.BooleanType(), "n_tokens": T.LongType()}
    kept = [name for name in (documents.columns if keep is None else keep) if name not in new]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            # Ids take more room than texts, so they are handed on a few texts at a time.
            for first in range(0, len(batch), TEXTS):
                rows = batch.slice(first, TEXTS)
                texts = [codec.normalise(text or "") for text in rows.column("__text").to_pylist()]
                ids = codec.encode_normal(texts)
                sizes = np.array([len(x) for x in ids], dtype=np.int64)
                bounds = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                restored = pa.array(map(codec.restores, ids, texts), pa.bool_())
                columns = [rows.column(name) for name in kept]
                columns += [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(ids))), restored, pa.array(sizes)]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *new])
        codec.forget()
        give_back_memory()

    schema = T.StructType([documents.schema[name] for name in kept] + [T.StructField(name, kind) for name, kind in new.items()])
    return documents.select(*[F.col(f"`{name}`") for name in kept], F.col(text_column).alias("__text")).mapInArrow(encode, schema)


def decode_tokens(tokens: DataFrame, model: PieceModel, ids_column: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids; null where they are null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(model)
        texts = (None if ids is None else codec.decode(np.array(ids, dtype=np.int64)) for ids in lists.to_pylist())
        return pa.array(texts, pa.string())

    return tokens.withColumn("decoded", decode(ids_column))


_CODECS: list[tuple[PieceModel, PieceCodec]] = []


def _codec(model: PieceModel) -> PieceCodec:
    """The worker's codec of a model, kept from task to task; each task brings a copy of the model."""
    if not _CODECS or (_CODECS[0][0] is not model and _CODECS[0][0] != model):
        # A task has one core, and more threads would only hold more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _CODECS[:] = [(model, PieceCodec(model))]
    return _CODECS[0][1]
