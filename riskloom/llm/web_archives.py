"""Conversion of legacy ARC web archives to WARC, and reading of WARC archives.

ARC.  A file opens with a version block that names its dialect: version 1 headers have
5 fields, version 2 headers have 10.  The last field is the length of the record that
follows.  Records are read by these lengths alone, whatever they contain.

WARC.  Each record gets what ARC lacks: an identifier made from file name and position
(so a repeated run gives the same), an ISO timestamp, a type and SHA-1 digests.  HTTP
captures become `response` records, other captures `resource` records, version blocks `warcinfo`
records.  Of HTTP captures with equal payloads of at least `MIN_REVISIT` bytes, one
stays a response and the others become `revisit` records that name it and hold only the
HTTP headers.  The one that stays has the highest number in the HTTP header
`capture_header`; without such numbers, the earliest date.

Records cut off by the end of a file keep what is there, marked as truncated.  Lines that are
no valid header are skipped.  Files are gzip members, one to a record.  They are read
whole by Spark's binary reader, so keep them well below an executor's memory; those written
here end with the record that brings them to `FILE_BYTES`.  Repeated records are captures of their own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.storage import RunTables

MIN_REVISIT = 1000
#: Compressed size from which on an archive file is full.
FILE_BYTES = 32 << 20
#: Fields of a record's header line by ARC version.
ARC_FIELDS = {1: 5, 2: 10}
NO_MORE = b"\r\n\r\n"


class Capture(NamedTuple):
    position: int
    url: str
    ip: str
    date: str  # 14 digits
    content_type: str
    content: bytes
    complete: bool


def member(record: bytes, level: int = 4) -> bytes:
    """A gzip member, without its last byte, a zero that follows each member in `write_archives`."""
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    out = packer.compress(record) + packer.flush()
    if out[-1]:  # the top byte of a length of 16 MiB or more: let an empty member end the record instead
        out += gzip.compress(b"", mtime=0)
    return out[:-1]


def archives(members: Iterable[bytes], opening: bytes | None = None, file_bytes: int = FILE_BYTES) -> Iterator[pa.RecordBatch]:
    """Joins members to archives, one row each; every archive begins with the member `opening`."""
    held, size = [], 0
    for m in members:
        if opening and not held:
            held.append(opening)
        held.append(m)
        size += len(m)
        if size >= file_bytes:
            yield pa.record_batch({"archive": pa.array([b"\0".join(held)], pa.binary())})
            held, size = [], 0
    if held:
        yield pa.record_batch({"archive": pa.array([b"\0".join(held)], pa.binary())})


def write_archives(files: DataFrame, folder: str) -> None:
    """Writes each row of the column `archive` as a file of its own."""
    lines = files.select(F.col("archive").cast("string").alias("value"))
    lines.write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder)


def _open(content: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def read_arc(content: bytes) -> Iterator[Capture]:
    """The records of an ARC file in order, version blocks included."""
    file, fields, position = _open(content), ARC_FIELDS[1], 0
    while line := file.readline():
        line = line.decode("utf-8", "replace").strip("\r\n")
        if line.startswith("filedesc://"):  # names its own version only after this line
            fields = ARC_FIELDS[2] if line.count(" ") >= ARC_FIELDS[2] - 1 else ARC_FIELDS[1]
        parts = line.rsplit(" ", fields - 1)
        if len(parts) < fields or not re.fullmatch("[0-9]+", parts[-1]) or not re.fullmatch("[0-9]{4,14}", parts[2]):
            continue
        size = int(parts[-1])
        body = file.read(size)
        if parts[0].startswith("filedesc://"):
            fields = ARC_FIELDS.get(int(body[:1]) if body[:1].isdigit() else 1, ARC_FIELDS[1])
        date = parts[2] + "00000101000000"[len(parts[2]) :]
        yield Capture(position, parts[0], parts[1], date, parts[3], body, len(body) == size)
        position += 1


def http_parts(content: bytes) -> tuple[bytes, bytes] | None:
    """Header block (with its empty line) and payload of an HTTP answer, or None."""
    if not content.startswith(b"HTTP/"):
        return None
    end = re.search(rb"\r?\n\r?\n", content)
    return (content[: end.end()], content[end.end() :]) if end else (content, b"")


def http_header(headers: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", headers)
    return found[1].decode("utf-8", "replace").strip() if found else None


def _number(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("-?[0-9]{1,18}", text) else None


def record_id(file: str, position: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{position}')}>"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def iso(date: str) -> str:
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def warc_record(file: str, c: Capture, original: dict | None) -> bytes:
    """A capture as a WARC record; `original` names the response that it revisits."""
    head = {"WARC-Type": "resource", "WARC-Record-ID": record_id(file, c.position), "WARC-Date": iso(c.date)}
    block, kind = c.content, c.content_type
    if c.url.startswith("filedesc://"):
        head |= {"WARC-Type": "warcinfo", "WARC-Filename": c.url.removeprefix("filedesc://")}
    else:
        head |= {"WARC-Target-URI": c.url, "WARC-IP-Address": c.ip}
        if parts := http_parts(c.content):
            kind = "application/http; msgtype=response"
            head |= {"WARC-Type": "response", "WARC-Payload-Digest": sha1(parts[1])}
            if original:
                block = parts[0]
                head |= {
                    "WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "WARC-Refers-To": original["id"], "WARC-Refers-To-Target-URI": original["url"], "WARC-Refers-To-Date": iso(original["date"]),
                }
    if not c.complete:
        head["WARC-Truncated"] = "unspecified"
    head |= {"WARC-Block-Digest": sha1(block), "Content-Type": kind, "Content-Length": str(len(block))}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in head.items())]).encode() + NO_MORE + block + NO_MORE


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), "content")


def convert(spark: SparkSession, arc_folder: str, warc_folder: str, capture_header: str | None = None) -> None:
    """Converts every ARC file in a folder to WARC files in a new folder."""
    tables = RunTables(spark, "convert_archives")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for file, content in zip(b["file"].to_pylist(), b["content"]):
                out = []
                for c in read_arc(content.as_py()):
                    parts = http_parts(c.content)
                    if parts and len(parts[1]) >= MIN_REVISIT:
                        number = _number(http_header(parts[0], capture_header)) if capture_header else None
                        out.append((file, c.position, c.url, c.date, number, hashlib.sha1(parts[1]).digest()))
                if out:
                    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                    names = ["file", "position", "url", "date", "number", "digest"]
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out), types)], names=names)

    schema = "file string, position bigint, url string, date string, number bigint, digest binary"
    captures = tables.keep(_files(spark, arc_folder).mapInArrow(index, schema))
    rank = F.struct("number", (-F.col("date").cast("bigint")).alias("early"), "file", "position", "url", "date")
    firsts = captures.groupBy("digest").agg(F.max(rank).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = captures.join(tables.keep(firsts.drop("n")), "digest").where(
        (F.col("file") != F.col("first.file")) | (F.col("position") != F.col("first.position"))
    )
    # at most as many entries per file as it has records
    revisits = tables.keep(later.groupBy("file").agg(F.collect_list(F.struct("position", "first")).alias("revisits")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for b in batches:
            for file, content, known in zip(b["file"].to_pylist(), b["content"], b["revisits"].to_pylist()):
                first = {r["position"]: r["first"] for r in known or []}
                for c in read_arc(content.as_py()):
                    f = first.get(c.position)
                    yield member(warc_record(file, c, f and f | {"id": record_id(f["file"], f["position"])}))

    files = _files(spark, arc_folder).join(revisits, "file", "left")
    write_archives(files.mapInArrow(lambda batches: archives(records(batches)), "archive binary"), warc_folder)


def _warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names lower-cased) and block of each record."""
    file = _open(content)
    while line := file.readline():
        if line.startswith(b"WARC/"):
            head = {}
            while (line := file.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                head[name.strip().lower()] = value.strip()
            yield head, file.read(int(head["content-length"]))


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per WARC record.

    payload_digest is the hexadecimal SHA-1 of the payload, worked out anew where the record has it; a
    revisit has the digest of its header and the length that its HTTP headers give.
    """
    names = ["record_id", "type", "date", "url", "refers_to", "http_headers", "payload_digest", "payload_bytes", "payload"]
    types = [pa.string()] * 7 + [pa.int64(), pa.binary()]

    def rows(content: bytes) -> Iterator[tuple]:
        for head, block in _warc_records(content):
            headers, payload = http_parts(block) or (b"", block)
            digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
            if head["warc-type"] == "revisit":
                digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
                size, payload = _number(http_header(headers, "Content-Length")), None
            yield (head["warc-record-id"], head["warc-type"], head["warc-date"], head.get("warc-target-uri"), head.get("warc-refers-to"),
                   headers.decode("utf-8", "replace"), digest, size, payload if with_payload else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for content in b["content"]:
                held = []
                for row in rows(content.as_py()):
                    held.append(row)
                    if len(held) == 256:
                        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*held), types)], names=names)
                        held = []
                if held:
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*held), types)], names=names)

    return _files(spark, folder).mapInArrow(run, ", ".join(f"{n} string" for n in names[:7]) + ", payload_bytes bigint, payload binary")
