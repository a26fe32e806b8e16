"""Writing web pages to WARC archives, and reading archives that may be damaged.

Archives are written by Spark's own text writer, so any file system that
Spark knows will do. Each record is a gzip member of its own. The writer puts
a separator behind every record; an empty gzip member serves as one, so the
files are plain ``.warc.gz`` content.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bounds the size of an archive; readers take an archive as a whole.
RECORDS_PER_ARCHIVE = 2000
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_MAGIC = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[0-9]\r\n")
_NEXT_VERSION = re.compile(rb"(?<=\n)WARC/1\.[0-9]\r\n")
_END = b"\r\n\r\n"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if the
    payload is that of the record ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        f"WARC-Block-Digest: sha1:{_digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + _END + block + _END


def _members(date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 200):
            rows = zip(*(batch.column(c).slice(low, 200).to_pylist() for c in ("id", "url", "payload", "first_id")))
            members = [
                gzip.compress(
                    make_record(f"urn:page:{i}", url, payload.encode(), None if first == i else f"urn:page:{first}", date),
                    compresslevel=5,
                    mtime=0,
                )
                for i, url, payload, first in rows
            ]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])


def write_archives(
    pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html", min_revisit: int = 0
) -> str:
    """Write one record per row to archives under the new folder ``path``.

    Of rows with equal payloads of at least ``min_revisit`` bytes, that with
    the largest id becomes a response and the others revisit it; shorter ones
    are all responses. A NULL payload counts as empty, a NULL url is left
    out, rows with a NULL id are not written, and repeated rows of an id give
    repeated records."""
    rows = pages.select(
        F.col(page_id).alias("id"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload"),
    ).where("id IS NOT NULL")
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.groupBy(F.col("digest").alias("same")).agg(F.max("id").alias("first_id"))
    short = F.octet_length("payload") < min_revisit
    chosen = rows.join(first, F.col("digest") == F.col("same")).select(
        "id", "url", "payload", F.when(short, F.col("id")).otherwise(F.col("first_id")).alias("first_id")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (
        chosen.mapInArrow(partial(_members, date), "member binary")
        .select(F.col("member").cast("string"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", _EMPTY_MEMBER.decode("latin-1"))
        .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
        .text(path)
    )
    return path


def _inflate(data: bytes, start: int) -> tuple[bytes, int, bool]:
    """Content of the gzip member at ``start``, the offset after it, and True.
    If the member is damaged or cut off, what can be read before that, the
    offset of the damage, and False."""
    stream, parts, at = zlib.decompressobj(31), [], start
    while not stream.eof and at < len(data):
        before, chunk = stream.copy(), data[at : at + 65536]
        try:
            parts.append(stream.decompress(chunk))
        except zlib.error:
            with suppress(zlib.error):
                while True:
                    parts.append(before.decompress(data[at : at + 1]))
                    at += 1
            return b"".join(parts), at, False
        at += 65536
    return b"".join(parts), min(at, len(data)) - len(stream.unused_data), stream.eof


def _compressed_end(data: bytes, start: int, damage: int, size: int) -> int:
    """Where the first ``size`` bytes end that a member holds before its damage."""
    stream, at = zlib.decompressobj(31), start
    while size:
        chunk = data[at : min(at + 65536, damage)]
        size -= len(stream.decompress(chunk, size))
        at += len(chunk) - len(stream.unconsumed_tail)
    return at


def _parse(data: bytes, start: int) -> tuple[dict[str, str], bytes, int, str | None] | str:
    """The record at ``start``: headers, block, offset after it, and the
    digest check it fails, if any; or why there is no whole record."""
    version = _VERSION.match(data, start)
    if not version:
        return "no version line"
    head = data.find(_END, start)
    if head < 0:
        return "headers do not end"
    lines = data[version.end() : head].decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 19):
        return "no length"
    end = head + 4 + int(length)
    if data[end : end + 4] != _END:
        return "block does not end where its length says"
    block = data[head + 4 : end]
    wrong = None
    if (stated := headers.get("warc-block-digest", "")).startswith("sha1:") and stated[5:] != _digest(block):
        wrong = "block digest differs"
    return headers, block, end + 4, wrong


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """Records and gaps of an archive, in order: offset, length, what is wrong
    (None for records), headers and block.

    At a damaged place the search goes on at the next gzip member that can be
    read, or at the next version line; the bytes between are a gap. A damaged
    member still gives its whole records; the gap begins after the last. A record
    whose digest differs is a gap of its own. Offsets of records in a gzip
    member are those of the member."""
    at, gap, why = 0, None, ""
    while at < len(data):
        if data.startswith(_MAGIC, at):
            content, end, whole = _inflate(data, at)
            size = len(content)
            if not whole:
                size = max((start + length for start, length, wrong, *_ in _plain(content, 0, size) if not wrong), default=0)
                end = _compressed_end(data, at, end, size) if size else at
            if whole or size:
                if gap is not None:
                    yield gap, at - gap, why, {}, b""
                    gap = None
                for _, _, wrong, headers, block in _plain(content[:size], 0, size):
                    yield at, end - at, wrong, headers, block
                at = end
            if whole:
                continue
            problem = "gzip member cannot be read"
        elif _VERSION.match(data, at) and not isinstance(record := _parse(data, at), str):
            if gap is not None:
                yield gap, at - gap, why, {}, b""
                gap = None
            headers, block, end, wrong = record
            yield at, end - at, wrong, headers if not wrong else {}, block if not wrong else b""
            at = end
            continue
        else:
            problem = record if _VERSION.match(data, at) else "no record begins here"
        if gap is None:
            gap, why = at, problem
        version = _NEXT_VERSION.search(data, at + 1)
        member_at = data.find(_MAGIC, at + 1)
        at = min([x for x in (version.start() if version else -1, member_at) if x > 0], default=len(data))
    if gap is not None:
        yield gap, len(data) - gap, why, {}, b""


def _plain(data: bytes, at: int, end: int) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """``salvage`` for the content of a gzip member."""
    while at < end:
        record = _parse(data, at)
        if isinstance(record, str):
            version = _NEXT_VERSION.search(data, at + 1)
            after = version.start() if version else end
            yield at, after - at, record, {}, b""
        else:
            headers, block, after, wrong = record
            yield at, after - at, wrong, headers if not wrong else {}, block if not wrong else b""
        at = after


_RECORD = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("problem", pa.string()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to", pa.string()),
        ("target_uri", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def _row(archive: str, offset: int, length: int, problem: str | None, headers: dict[str, str], block: bytes) -> dict:
    row = {"archive": archive, "offset": offset, "length": length, "problem": problem}
    if problem:
        return row
    payload, size = block, len(block)
    kind = headers.get("warc-type")
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(_END)
        size = len(payload)
        stated = re.search(rb"(?i)\r\ncontent-length:\s*([0-9]{1,18})", http)
        if kind == "revisit" and stated:
            size = int(stated[1])  # a revisit keeps the headers of the page alone
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") if kind == "revisit" else _digest(payload)
    name = lambda key: headers[key].strip("<>") if key in headers else None
    return row | {
        "record_type": kind,
        "record_id": name("warc-record-id"),
        "refers_to": name("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows, size = [], 0
            for found in salvage(content.as_py()):
                rows.append(_row(path.as_py(), *found))
                size += len(found[-1])
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, gzipped or not, and a row
    with ``problem`` set for each stretch of bytes that holds no sound record.

    A task holds one archive at a time in memory; Spark takes files of up to
    2 GB. An empty archive gives no rows."""
    schema = "archive string, offset long, length long, problem string, record_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(_read, schema)
