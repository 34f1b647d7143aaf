"""Web archives: records written as WARC files, read back, and assembled into captures.

A crawler stores one fetch as several records: the response (or a revisit,
where the payload was stored before), the request and metadata about it. They
name each other through concurrent-to identifiers. Assembly joins them on these
into one nested row per capture, wherever the records stand.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.blocks import stored

#: Records of one archive file, at most; files are read whole, each by one task.
ARCHIVE_RECORDS = 20_000
CAPTURE_TYPES = ("response", "revisit", "resource")

RECORD_SCHEMA = (
    "record_id string, record_type string, date string, target_uri string, concurrent_to array<string>, refers_to string, "
    "status int, payload_bytes long, payload_digest string, payload binary, archive string"
)
_FIELDS = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]


def base32_sha1(payload: Column | str) -> Column:
    """Upper-case base32 of the SHA-1 of a text or binary column, as archives write payload digests."""
    digest = F.sha1(F.coalesce(payload if isinstance(payload, Column) else F.col(payload), F.lit("")))
    # 10 hexadecimal digits are 8 digits in base 32.
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def find_revisits(captures: DataFrame, digest: str, size: str, key: str, least_bytes: int = 0) -> DataFrame:
    """Add ``first``: the smallest key among rows with this payload, or null for that row itself.

    Rows with fewer than ``least_bytes`` of payload have none. A row without a digest or size has
    none either. All columns stay; one called ``first`` is replaced.
    """
    captures = captures.drop("first")
    found = captures.filter(F.col(size) >= least_bytes).groupBy(F.col(digest).alias("__digest"), F.col(size).alias("__size"))
    found = found.agg(F.min(key).alias("first"), F.count("*").alias("__n")).filter("__n > 1").drop("__n")
    same = (F.col(digest) == F.col("__digest")) & (F.col(size) == F.col("__size")) & (F.col(key) != F.col("first"))
    return captures.join(found, same, "left").drop("__digest", "__size")


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC 1.1 files.

    ``records`` has ``record_id``, ``record_type``, ``date``, ``target_uri``, ``concurrent_to``,
    ``refers_to``, ``payload_digest``, ``content_type`` and ``block``, the text that the record
    holds. Null headers are left out and a null block is empty. Other columns are not written.
    """
    header = lambda name, value: F.when(F.col(value).isNotNull(), F.concat(F.lit(f"{name}: "), F.col(value), F.lit("\r\n"))).otherwise("")
    block = F.coalesce("block", F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", "record_type"),
        header("WARC-Record-ID", "record_id"),
        header("WARC-Date", "date"),
        header("WARC-Target-URI", "target_uri"),
        header("WARC-Concurrent-To", "concurrent_to"),
        header("WARC-Refers-To", "refers_to"),
        F.when(F.col("payload_digest").isNotNull(), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest", F.lit("\r\n"))).otherwise(""),
        header("Content-Type", "content_type"),
        F.lit("Content-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
        block,
        # The writer adds the last line feed.
        F.lit("\r\n\r"),
    )
    writer = records.select(record.alias("value")).write.option("maxRecordsPerFile", ARCHIVE_RECORDS)
    writer.option("compression", "gzip").option("lineSep", "\n").text(path)


def _headers(source: io.BufferedIOBase) -> list[tuple[str, str]]:
    found = []
    while (line := source.readline()).strip():
        name, _, value = line.decode(errors="replace").partition(":")
        found.append((name.strip().lower(), value.strip()))
    return found


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _records(archive: str, content: bytes, payloads: Collection[str] | None) -> Iterator[dict]:
    """Records of one archive, compressed or not. What follows a damaged record is one of type 'damaged'."""
    source = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        source = io.BufferedReader(gzip.GzipFile(fileobj=source), 1 << 20)
    damaged = dict.fromkeys(_FIELDS) | {"record_type": "damaged", "archive": archive}
    try:
        while line := source.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                yield damaged
                return
            headers = _headers(source)
            fields = dict(headers)
            length = int(fields.get("content-length", ""))
            block = source.read(length)
            if len(block) < length:
                yield damaged
                return
            yield _record(archive, headers, fields, block, payloads)
    except (ValueError, EOFError, OSError):
        yield damaged


def _record(archive: str, headers: list[tuple[str, str]], fields: dict[str, str], block: bytes, payloads: Collection[str] | None) -> dict:
    status, size, payload = None, None, block
    if fields.get("content-type", "").startswith("application/http"):
        http = io.BytesIO(block)
        first = http.readline().split()
        own = dict(_headers(http))
        payload = block[http.tell() :]
        if first and first[0].startswith(b"HTTP/"):
            status = int(first[1]) if len(first) > 1 and first[1].isdigit() else None
            size = own.get("content-length")
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "date": fields.get("warc-date"),
        "target_uri": fields.get("warc-target-uri"),
        "concurrent_to": [value for name, value in headers if name == "warc-concurrent-to"],
        "refers_to": fields.get("warc-refers-to"),
        "status": status,
        # A revisit keeps the headers of the response, not its payload.
        "payload_bytes": (int(size) if size and size.isdigit() else None) if revisit else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None if revisit else _digest(payload),
        "payload": None if revisit or payloads is not None and fields.get("warc-type") not in payloads else payload,
        "archive": archive,
    }


def read_archives(spark: SparkSession, path: str, payloads: Collection[str] | None = None) -> DataFrame:
    """Records of all archives under a path; ``payloads`` names the record types whose payloads are returned too, by default all.

    Sizes and digests are those of the payload: for HTTP messages what follows their headers, for a
    revisit that of the response it stands for. An archive that breaks off gives a row of type
    'damaged' for its rest, with nulls in all other columns but ``archive``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for record in _records(name.as_py(), content.as_py(), payloads):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if len(rows) == 5_000 or size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORD)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "content")
    return files.mapInArrow(read, RECORD_SCHEMA)


_ARROW_RECORD = pa.schema(
    [(name, pa.string()) for name in _FIELDS[:4]]
    + [("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("status", pa.int32()), ("payload_bytes", pa.int64())]
    + [("payload_digest", pa.string()), ("payload", pa.binary()), ("archive", pa.string())]
)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``record_id``, ``capture`` (the response, revisit or resource) and its ``others``.

    A request or metadata record belongs to a capture if either names the other as concurrent. Of
    records with one id, as in archives read twice, one counts. Records without an id, damaged ones
    and those that no capture is tied to are left out. The records are stored once, so that archives
    are not read again for each way in which they are tied.
    """
    records = stored(records.filter("record_id is not null").dropDuplicates(["record_id"]), "archive-records")
    whole = F.struct(*records.columns).alias("record")
    main = F.coalesce(F.col("record_type").isin(*CAPTURE_TYPES), F.lit(False))
    captures = records.filter(main).select("record_id", "concurrent_to", whole)
    others = records.filter(~main).select(F.col("record_id").alias("other_id"), "concurrent_to", whole)
    named_by_other = others.select(F.explode("concurrent_to").alias("record_id"), "other_id")
    named_by_capture = captures.select("record_id", F.explode("concurrent_to").alias("other_id"))
    ties = named_by_other.union(named_by_capture).distinct()
    tied = ties.join(others.select("other_id", "record"), "other_id").groupBy("record_id")
    tied = tied.agg(F.sort_array(F.collect_list("record")).alias("others"))
    found = captures.select("record_id", F.col("record").alias("capture")).join(tied, "record_id", "left")
    return found.withColumn("others", F.coalesce("others", F.array().cast(tied.schema["others"].dataType)))
