"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file says in its first block which fields its header lines have. Each record is such a
line and then as many bytes as it declares. The WARC record gets what ARC lacks: an identifier
that is the same whenever the file is converted, an ISO timestamp, a record type and the payload's
digest. A payload that occurs again is not stored again but refers to its first record.

Files are unpacked as they are read, so a task holds one packed file and a few records. A damaged
file gives its records up to the damage and then a row that has only ``file`` and ``problem``.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256
from io import BytesIO
from typing import BinaryIO
from uuid import UUID

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.llm.tables import written
from obslake.operators.joins import bounded_broadcast

# Header fields by ARC version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
# Uncompressed size at which a file ends.
FILE_BYTES = 16_000_000
_END = "\r\n\r\n"
_ARC_ROW = "record_id string, url string, ip string, date string, http string, payload binary, payload_bytes long, payload_digest string, file string, problem string"
_WARC_ROW = "record_id string, record_type string, refers_to string, url string, date string, http string, payload_bytes long, payload_digest string, file string, problem string"

_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _opened(content: bytes) -> BinaryIO:
    """A file's bytes as a stream; gzip files may have any number of members."""
    return gzip.open(BytesIO(content)) if content[:2] == b"\x1f\x8b" else BytesIO(content)


def _block(stream: BinaryIO, declared: str | None) -> bytes:
    """The next bytes, as many as a header declares."""
    if not (declared or "").isdecimal():
        raise ValueError(f"a record declares no length but {declared!r}")
    block = stream.read(int(declared))
    if len(block) < int(declared):
        raise ValueError(f"a record of {declared} bytes ends after {len(block)}")
    return block


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of every record of an ARC file but its first, which tells the version."""
    stream, fields = _opened(content), None
    while line := stream.readline():
        head = line.decode("utf-8", "replace").rstrip("\r\n")
        if not head:
            continue
        if head.startswith("filedesc:"):
            version = _block(stream, head.rsplit(" ", 1)[-1]).split(maxsplit=1)[:1]
            if version not in ([b"1"], [b"2"]):
                raise ValueError(f"not an ARC version: {version}")
            fields = ARC_FIELDS[int(version[0])]
            continue
        values = head.rsplit(" ", len(fields) - 1) if fields else []  # a URL may hold spaces
        if not fields or len(values) != len(fields):
            raise ValueError(f"not an ARC header line of this version: {head[:100]}")
        yield dict(zip(fields, values)), _block(stream, values[-1])


def _parsed(batches, rows_of: Callable[[str, bytes], Iterator[dict]], row: str):
    """The rows of all files in batches of bounded size; damage ends a file, not the job."""
    arrow = pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, row.split(", "))])
    for batch in batches:
        for path, content in zip(*(batch.column(c).to_pylist() for c in ("path", "content"))):
            rows, size = [], 0
            try:
                for found in rows_of(path, content):
                    rows.append(found)
                    size += len(found.get("payload") or b"") + 1000
                    if size >= FILE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
            except (ValueError, EOFError, OSError, zlib.error) as problem:
                rows.append({"file": path, "problem": str(problem)})
            yield pa.RecordBatch.from_pylist(rows, arrow)


def _read(spark: SparkSession, path: str, rows_of: Callable[[str, bytes], Iterator[dict]], row: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(partial(_parsed, rows_of=rows_of, row=row), row)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head and payload of a captured response; without a head all is payload."""
    head, end, payload = block.partition(b"\r\n\r\n")
    return (head, payload) if end and head.startswith(b"HTTP/") else (b"", block)


def _arc_rows(path: str, content: bytes) -> Iterator[dict]:
    for number, (fields, block) in enumerate(arc_records(content)):
        http, payload = _split_http(block)
        # With the file's name and the place in it, since a capture may be stored twice.
        name = sha256(" ".join((path.rsplit("/", 1)[-1], str(number), fields["url"], fields["date"])).encode() + b"\n" + block).digest()
        yield {
            "record_id": f"<urn:uuid:{UUID(bytes=name[:16], version=4)}>", "url": fields["url"], "ip": fields["ip"],
            "date": re.sub(r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", r"\1-\2-\3T\4:\5:\6Z", fields["date"]),
            "http": http.decode("utf-8", "replace"), "payload": payload, "payload_bytes": len(payload), "payload_digest": sha256(payload).hexdigest(), "file": path,
        }


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files below ``path``, plain or gzip, as they will be named in WARC."""
    return _read(spark, path, _arc_rows, _ARC_ROW)


def mark_revisits(records: DataFrame, order: Column, least_bytes: int = 100) -> DataFrame:
    """Add ``refers_to``: the record_id of the first record with the same payload, by ``order``.

    Null for that record itself, and for payloads under ``least_bytes`` or that occur once. Payloads
    are compared by digest without being moved, as one error page may make up much of an archive.
    """
    index = written(records.where(F.col("payload_bytes") >= least_bytes).select("record_id", "payload_digest", order.alias("order")), "payload-index")
    known = index.groupBy("payload_digest").agg(F.min(F.struct("order", "record_id")).alias("first"), F.count("*").alias("records"))
    first = known.where("records > 1").select("payload_digest", F.col("first.record_id").alias("refers_to"))
    revisits = index.join(bounded_broadcast(first), "payload_digest").where("refers_to != record_id").select("record_id", "refers_to")
    return records.join(bounded_broadcast(revisits), "record_id", "left")


def warc_record(row: dict) -> bytes:
    """One WARC record without the blank lines that end it. A revisit keeps the HTTP head only."""
    revisit = row["refers_to"] is not None
    http = row["http"].encode()
    block = http + _END.encode() * bool(http) + (b"" if revisit else row["payload"])
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {row['record_id']}", f"WARC-Date: {row['date']}",
            f"WARC-Target-URI: {row['url']}", f"WARC-IP-Address: {row['ip']}", f"WARC-Payload-Digest: sha256:{row['payload_digest']}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {row['refers_to']}"]
    head += [f"Content-Type: {'application/http; msgtype=response' if http else 'application/octet-stream'}", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + _END.encode() + block


def write_archives(files: DataFrame, path: str, end: str) -> None:
    """Write each row's binary ``file``, followed by ``end``, as one gzip file below ``path``."""
    text = files.select(F.col("file").cast("string").alias("value"))
    text.write.option("lineSep", end).option("maxRecordsPerFile", 1).option("compression", "gzip").text(path)


def packed(records, begin: bytes, end: bytes, file_bytes: int = FILE_BYTES):
    """Records joined into files that start with ``begin`` and hold about ``file_bytes`` each."""
    held, size = [begin] * bool(begin), 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= file_bytes:
            yield pa.RecordBatch.from_pydict({"file": pa.array([end.join(held)], pa.binary())})
            held, size = [begin] * bool(begin), 0
    if size:
        yield pa.RecordBatch.from_pydict({"file": pa.array([end.join(held)], pa.binary())})


def write_warc(records: DataFrame, path: str) -> None:
    """Write records that ``mark_revisits`` returned as WARC files below ``path``; rows of damaged files are left out."""

    def files(batches):
        info = b"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:00000000-0000-4000-8000-000000000000>\r\nWARC-Date: 2000-01-01T00:00:00Z\r\nContent-Type: application/warc-fields\r\nContent-Length: 18\r\n\r\nformat: WARC/1.1\r\n"
        yield from packed((warc_record(row) for batch in batches for row in batch.to_pylist()), info, _END.encode())

    write_archives(records.where("problem is null").drop("file", "problem").mapInArrow(files, "file binary"), path, _END)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of a WARC file; header names are in lower case."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the first line of a WARC record: {line[:100]}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, _block(stream, headers.get("content-length"))


def _warc_rows(path: str, content: bytes) -> Iterator[dict]:
    for headers, block in warc_records(content):
        kind = headers.get("warc-type")
        if kind not in ("response", "revisit"):
            continue
        http, payload = _split_http(block)
        http = http.decode("utf-8", "replace")
        if kind == "response":
            size, digest = len(payload), sha256(payload).hexdigest()
        else:
            declared = re.search(r"(?im)^Content-Length: *(\d+)", http)
            size, digest = int(declared[1]) if declared else None, headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
        yield {
            "record_id": headers.get("warc-record-id"), "record_type": kind, "refers_to": headers.get("warc-refers-to"), "url": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"), "http": http, "payload_bytes": size, "payload_digest": digest, "file": path,
        }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of all WARC files below ``path``, without their payloads.

    ``payload_bytes`` and ``payload_digest`` describe the full payload: for a response they are
    taken from the payload itself, for a revisit from its headers. Those may lack the size, or give
    that of a packed transfer; ``resolve_revisits`` finds the true one.
    """
    return _read(spark, path, _warc_rows, _WARC_ROW)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisits the payload size and digest of the response that they refer to, where ``records`` has it."""
    first = records.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to")).agg(
        F.first("payload_bytes").alias("full_bytes"), F.first("payload_digest").alias("full_digest")
    )
    # Few payloads are referred to, some of them very often, so those go to the records where they are few enough.
    referred = records.where("refers_to is not null").select("refers_to").distinct()
    found = records.join(bounded_broadcast(first.join(referred, "refers_to", "left_semi")), "refers_to", "left")
    return found.select(
        *(F.coalesce("full_" + c.split("_")[1], c).alias(c) if c in ("payload_bytes", "payload_digest") else c for c in records.columns)
    )
