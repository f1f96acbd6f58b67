"""Converts legacy ARC archives to WARC, storing equal payloads once, and reads WARC files.

An ARC archive begins with a version block that says which fields its header lines have:
five in version 1, ten in version 2. Records follow by their declared lengths. What WARC
asks for besides is made from the record: an identifier from the archive's name and the
record's position (so converting again gives the same), a timestamp, a type, and digests.

Of records with equal payloads of ``min_revisit_bytes`` or more, the one with the smallest
``order`` is written in full; the others become revisits that refer to it. Files are gzipped
record by record, as WARC readers expect.

Archives may be gzipped, as a whole or record by record. One that is null or empty has no
records. After a malformed header line or a wrong length, reading goes on at the next line that
is a header; ``skipped_ranges`` tells what was left out. A record that is not an HTTP response
is kept as a resource.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import storage

#: A WARC file is closed once it has this many bytes.
FILE_BYTES = 1_000_000_000

#: Fields of a header line by ARC version.
ARC_FIELDS = {1: 5, 2: 10}

RECORDS = "record_id string, target_uri string, ip string, date string, media_type string, http_headers map<string,string>, payload_bytes long, payload_digest string, http_bytes long, block binary"
WARC_RECORDS = "record_id string, type string, target_uri string, date string, payload_digest string, payload_bytes long, refers_to string, http_headers map<string,string>, payload binary"


SKIPPED = "path string, begin long, end long, gzipped boolean"

_GZIP = b"\x1f\x8b\x08"

#: A header line of either version: a URL, an IP address, a date, and the rest up to a length.
_HEADER = re.compile(rb"\S[^\n]* [0-9A-Fa-f.:]+ \d{8,14} ([^\n]*?\d+)\r?$", re.MULTILINE)
_HEADER_LINE = re.compile(b"^" + _HEADER.pattern, re.MULTILINE)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[dict[str, str] | None, int]:
    """The header fields of an HTTP response and where its payload begins; none for other data."""
    if not re.match(rb"HTTP/\d", block):
        return None, 0
    end = re.search(rb"\r?\n\r?\n", block)
    lines = block[: end.start() if end else len(block)].decode("latin-1").splitlines()[1:]
    fields = (line.partition(":")[::2] for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in fields}, end.end() if end else len(block)


def unzipped(content: bytes, skipped: list[tuple[int, int, bool]]) -> bytes:
    """The content of all gzip members, or the content itself if it is not gzipped."""
    if not content.startswith(_GZIP):
        return content
    parts, at = [], 0
    while at < len(content):
        member, part, end = zlib.decompressobj(31), [], at
        try:
            while not member.eof and end < len(content):
                part.append(member.decompress(content[end : end + 32_768]))
                end = min(end + 32_768, len(content))
        except zlib.error:
            pass
        if member.eof:
            parts += part
            end -= len(member.unused_data)
        else:
            end = content.find(_GZIP, at + 1)
            end = len(content) if end < 0 else end
            skipped.append((at, end, True))
        at = end
    return b"".join(parts)


def arc_records(content: bytes, skipped: list[tuple[int, int, bool]] | None = None) -> Iterator[tuple[int, list[str], bytes]]:
    """Position, header fields and block of each record after the version block. The fields
    are the URL, IP address, date and media type, whatever the version. Byte ranges without a
    readable record are added to ``skipped``, with whether they count gzipped bytes."""
    skipped = [] if skipped is None else skipped
    content = unzipped(content, skipped)
    at, fields = 0, 5

    def past_newlines(i: int) -> int:
        while content[i : i + 1] in (b"\n", b"\r"):
            i += 1
        return i

    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : max(end, at)].decode("utf-8", "replace").rstrip("\r").rsplit(" ", fields - 1)
        begin = end + 1
        whole = end >= 0 and len(line) == fields and line[-1].isdecimal() and begin + int(line[-1]) <= len(content)
        if whole:
            stop = begin + int(line[-1])
            after = past_newlines(stop)
            if after < len(content) and not _HEADER.match(content, after):
                # Either this length is wrong or the next header is malformed.
                whole = after > stop and not _HEADER_LINE.search(content, begin, stop)
        if not whole:
            found = _HEADER_LINE.search(content, begin) if end >= 0 else None
            after = found.start() if found else len(content)
            skipped.append((at, after, False))
            if at == 0 and found:  # without a version block, the first header tells the version
                fields = ARC_FIELDS[2 if found[1].count(b" ") >= 6 else 1]
        elif line[0].startswith("filedesc:"):
            version = re.match(rb"(\d+) ", content[begin:stop])
            fields = ARC_FIELDS.get(int(version[1]) if version else 1, 5)
        else:
            yield at, line[:4], content[begin:stop]
        at = after


def skipped_ranges(archives: DataFrame) -> DataFrame:
    """The byte ranges of ARC archives in which no record could be read: ``path``, ``begin``,
    ``end``, and ``gzipped``, whether they count the bytes of the file or of what is in it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                skipped: list[tuple[int, int, bool]] = []
                for _ in arc_records(content.as_py() or b"", skipped):
                    pass
                yield _batch([(path, *x) for x in skipped], ["path", "begin", "end", "gzipped"], SKIPPED)

    return archives.select("path", "content").mapInArrow(find, SKIPPED)


def warc_date(date: str) -> str:
    """A 14-digit date as WARC writes it; missing parts count as their first value."""
    digits = re.sub(r"\D", "", date)[:14]
    d = digits + "19700101000000"[len(digits) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of ARC archives, given as ``path`` and ``content`` (as Spark's binary
    file source reads them). ``block`` is compressed with zstandard."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        squeeze = zstandard.ZstdCompressor(1).compress
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, size = [], 0
                for at, (url, ip, date, kind), block in arc_records(content.as_py() or b""):
                    headers, begin = split_http(block)
                    name = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}"
                    payload = block[begin:]
                    rows.append((name, url, ip, warc_date(date), kind, headers, len(payload), digest(payload), begin, squeeze(block)))
                    size += len(block)
                    if size > 8_000_000:
                        yield _batch(rows, names, RECORDS)
                        rows, size = [], 0
                yield _batch(rows, names, RECORDS)

    return archives.select("path", "content").mapInArrow(parse, RECORDS)


_ARROW = {"string": pa.string(), "boolean": pa.bool_(), "long": pa.int64(), "binary": pa.binary(), "map<string,string>": pa.map_(pa.string(), pa.string())}


def _batch(rows: list[tuple], names: list[str], schema: str) -> pa.RecordBatch:
    kinds = [_ARROW[x.split(" ", 1)[1]] for x in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    values = ([x if x is None else list(x.items()) for x in c] if pa.types.is_map(k) else c for c, k in zip(columns, kinds, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(values, kinds, strict=True)], names)


def mark_revisits(records: DataFrame, order: Column, min_revisit_bytes: int = 0) -> DataFrame:
    """Adds ``original``, the record that a revisit refers to (``record_id``, ``target_uri``,
    ``date``), or null for a record that is written in full."""
    full = records.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest", "payload_bytes").agg(
        F.min(F.struct(order.alias("order"), "record_id", "target_uri", "date")).alias("original"), F.count("*").alias("copies")
    )
    joined = records.join(full.where("copies > 1"), ["payload_digest", "payload_bytes"], "left")
    own = F.col("original.record_id") == F.col("record_id")
    return joined.withColumn("original", F.when(~own, F.col("original"))).drop("copies")


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Writes the records of ``mark_revisits`` to WARC files; returns ``path`` and ``n_records``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = path = None
        count = 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    out, count = storage.create(path := f"{folder}/{uuid.uuid4().hex}.warc.gz"), 0
                    info = b"software: dimsync\r\nformat: WARC File Format 1.1\r\n"
                    out.write(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": row["date"], "Content-Type": "application/warc-fields"}, info))
                out.write(_converted(row))
                count += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})

    records.mapInArrow(write, "path string, n_records long").write.parquet(f"{folder}/files")
    return records.sparkSession.read.parquet(f"{folder}/files")


def _converted(row: dict) -> bytes:
    block = zstandard.decompress(row["block"])
    http, original = row["http_headers"] is not None, row["original"]
    head = {
        "WARC-Type": "revisit" if original else "response" if http else "resource", "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Target-URI": row["target_uri"], "WARC-Date": row["date"], "WARC-IP-Address": row["ip"], "WARC-Payload-Digest": row["payload_digest"],
        "Content-Type": "application/http; msgtype=response" if http else row["media_type"],
    }
    if original:
        block = block[: row["http_bytes"]]
        head |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": original["target_uri"], "WARC-Refers-To-Date": original["date"], "X-Payload-Length": str(row["payload_bytes"]),
        }
    return _record(head | {"WARC-Block-Digest": digest(block)}, block)


def _record(head: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 3, mtime=0)


def read_warc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of WARC files but for their warcinfo; ``payload`` is null for revisits,
    and for all without ``payloads``."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in WARC_RECORDS.split(", ")]
        for path in (x for batch in batches for x in batch.column("path").to_pylist()):
            rows, size = [], 0
            with storage.read(path) as raw, gzip.GzipFile(fileobj=raw) as f:
                while line := f.readline():
                    head = {}
                    while line := f.readline().decode().rstrip("\r\n"):
                        name, _, value = line.partition(": ")
                        head[name] = value
                    block = f.read(int(head["Content-Length"]))
                    f.read(4)
                    if (kind := head["WARC-Type"]) == "warcinfo":
                        continue
                    headers, begin = split_http(block)
                    length = int(head["X-Payload-Length"]) if kind == "revisit" else len(block) - begin
                    payload = block[begin:] if payloads and kind != "revisit" else None
                    rows.append((head["WARC-Record-ID"][1:-1], kind, head["WARC-Target-URI"], head["WARC-Date"], head["WARC-Payload-Digest"], length, head.get("WARC-Refers-To", "<>")[1:-1] or None, headers, payload))
                    size += 500 + len(payload or b"")
                    if size > 8_000_000:
                        yield _batch(rows, names, WARC_RECORDS)
                        rows, size = [], 0
            yield _batch(rows, names, WARC_RECORDS)

    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(records, WARC_RECORDS)


def convert(archives: DataFrame, folder: str, order: Column | None = None, min_revisit_bytes: int = 0) -> DataFrame:
    """Converts ARC archives to WARC files in ``folder`` and returns their paths. Without
    ``order``, the earliest of equal payloads is kept in full."""
    read_archives(archives).write.option("compression", "none").parquet(f"{folder}/records")
    records = archives.sparkSession.read.parquet(f"{folder}/records")
    return write_warc(mark_revisits(records, F.struct("date", "record_id") if order is None else order, min_revisit_bytes), folder)
