"""Web archives (WARC 1.1): a deduplicating writer and a salvaging reader.

The writer stores each record as a gzip member of its own. The reader takes such
files as well as uncompressed ones. When a record fails a check, it searches for the
next valid member or version line, goes on from there and logs the bytes between.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.llm.shared_files import attempt_file, open_input, open_output
from impactlens.workspace import run_folder

MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
#: Payloads below this many bytes are stored again instead of being referred to.
LEAST_SHARED_BYTES = 1000


@dataclass
class Record:
    offset: int
    end: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""


@dataclass
class Gap:
    """Bytes that hold no valid record."""

    offset: int
    end: int
    reason: str


class Damage(ValueError):
    """A record that fails a check."""


class _Blocks:
    """Reads of any place in a file through one buffered block."""

    def __init__(self, file, size: int = 4 << 20) -> None:
        self.file, self.length, self.size, self.start, self.block = file, file.size(), size, 0, b""

    def at(self, offset: int, n: int) -> bytes:
        if not self.start <= offset <= offset + n <= self.start + len(self.block):
            self.start, self.block = offset, self.file.read_at(min(max(n, self.size), self.length - offset), offset)
        return self.block[offset - self.start : offset - self.start + n]


def _member(blocks: _Blocks, offset: int, limit: int | None = None) -> tuple[bytes, int]:
    """The content of the gzip member at `offset`, or its first bytes, and its end."""
    unzip, parts, at = zlib.decompressobj(31), [], offset
    while not unzip.eof and at < blocks.length:
        data = blocks.at(at, min(1 << 16, blocks.length - at))
        at += len(data)
        try:
            parts.append(unzip.decompress(data, limit or 0))
        except zlib.error as error:
            raise Damage(f"gzip: {error}") from None
        if limit:
            return parts[0], at
    if not unzip.eof:
        raise Damage("cut-off gzip member")
    return b"".join(parts), at - len(unzip.unused_data)


def _head(data: bytes) -> tuple[dict[str, str], int]:
    """Header fields in lower case and the length of the header block."""
    end = data.find(b"\r\n\r\n")
    if not data.startswith(VERSION) or end < 0:
        raise Damage("no WARC header")
    fields = (line.partition(":") for line in data[:end].decode("utf-8", "replace").split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    if not headers.get("content-length", "").isdigit():
        raise Damage("no content length")
    return headers, end + 4


def _record(blocks: _Blocks, offset: int) -> Record:
    """The record at `offset`; raises Damage where it fails a check."""
    if blocks.at(offset, min(3, blocks.length - offset)) == MEMBER:
        data, end = _member(blocks, offset)
        headers, begin = _head(data)
        block = data[begin : begin + int(headers["content-length"])]
        closed = data[begin + len(block) :] == b"\r\n\r\n"
    else:
        headers, begin = _head(blocks.at(offset, min(1 << 16, blocks.length - offset)))
        end = offset + begin + int(headers["content-length"]) + 4
        if end > blocks.length:
            raise Damage("cut-off record")
        data = blocks.at(offset + begin, end - offset - begin)
        block, closed = data[:-4], data[-4:] == b"\r\n\r\n"
    if len(block) != int(headers["content-length"]) or not closed:
        raise Damage("wrong content length")
    if headers.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and digest.startswith("sha1:") and not _has_digest(block, digest):
        raise Damage("wrong payload digest")
    return Record(offset, end, headers, block)


def _next_start(blocks: _Blocks, offset: int) -> int:
    """Where the next valid member or version line begins, or the file's end."""
    starts = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
    while offset < blocks.length:
        data = blocks.at(offset, min(1 << 20, blocks.length - offset))
        for found in starts.finditer(data):
            at = offset + found.start()
            try:
                if found[0] == VERSION or _member(blocks, at, 64)[0].startswith(VERSION):
                    return at
            except Damage:
                continue
        # A mark may lie across the edge of two blocks.
        offset += len(data) if offset + len(data) == blocks.length else len(data) - len(VERSION)
    return blocks.length


def salvage(file) -> Iterator[Record | Gap]:
    """All valid records of an archive file and the gaps between them, in order."""
    blocks, offset = _Blocks(file), 0
    while offset < blocks.length:
        try:
            record = _record(blocks, offset)
        except Damage as damage:
            end = _next_start(blocks, offset + 1)
            yield Gap(offset, end, str(damage))
            offset = end
        else:
            yield record
            offset = record.end


def _has_digest(payload: bytes, digest: str) -> bool:
    """Whether the payload has this SHA-1, given in hexadecimal or in base 32."""
    sha1 = hashlib.sha1(payload)
    return digest[5:].lower() in (sha1.hexdigest(), base64.b32encode(sha1.digest()).decode().lower())


def _encode(row: dict, date: str) -> bytes:
    """One record as a gzip member."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (row["payload"] or b"")
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "WARC-Payload-Length": row["payload_bytes"],
    }
    if row["record_type"] == "revisit":
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value != "")
    pack = zlib.compressobj(wbits=31)
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return pack.compress(head + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for each row of page_id, url and html; returns path and records.

    Of rows with equal payloads of at least `LEAST_SHARED_BYTES`, those with the largest
    page_id are stored and the others refer to it. A null html counts as empty. Rows
    without a page_id refer to others but are never referred to.
    """
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload")}
    )
    stored = (
        rows.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
        .where("copies > 1 and stored is not null")
    )
    refers = F.when(~F.col("stored").eqNullSafe(F.col("page_id")), F.col("stored"))
    rows = rows.join(stored, "digest", "left").withColumn("refers_to", refers)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, records, file = attempt_file(folder, TaskContext.get().partitionId(), ".warc.gz"), 0, None
        for batch in batches:
            for i in range(batch.num_rows):
                file = file or open_output(path)
                file.write(_encode({name: batch.column(name)[i].as_py() for name in batch.schema.names}, date))
            records += batch.num_rows
        if file:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    manifest = f"{folder}/manifest"
    rows.select(
        "page_id",
        "url",
        "digest",
        F.col("payload_bytes").cast("long"),
        "refers_to",
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
    ).mapInArrow(write, "path string, records long").write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def read_archives(files: DataFrame) -> DataFrame:
    """Salvages the archives in the `path` column, one task for each file.

    A row is a record, with its headers (names in lower case) and payload, or a gap of
    quarantined bytes, with the reason. Both have path, offset and end.
    """
    schema = "path string, offset long, end long, gap string, headers map<string,string>, payload binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(path: str, found: list[Record | Gap]) -> pa.RecordBatch:
            columns = {
                "path": pa.array([path] * len(found)),
                "offset": pa.array([x.offset for x in found], pa.int64()),
                "end": pa.array([x.end for x in found], pa.int64()),
                "gap": pa.array([getattr(x, "reason", None) for x in found], pa.string()),
                "headers": pa.array([list(getattr(x, "headers", {}).items()) for x in found], pa.map_(pa.string(), pa.string())),
                "payload": pa.array([getattr(x, "payload", None) for x in found], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                found, size = [], 0
                with open_input(path) as file:
                    for item in salvage(file):
                        found.append(item)
                        size += len(getattr(item, "payload", b""))
                        if size > 4 << 20 or len(found) >= 2000:
                            yield batch_of(path, found)
                            found, size = [], 0
                if found:
                    yield batch_of(path, found)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, schema)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archives all pages and reads the archives back.

    Returns page_id, url, payload_bytes, payload_digest (hexadecimal SHA-1), record_type
    and refers_to. Raises an error where a record is lost or damaged.
    """
    records = read_archives(write_archives(pages, run_folder(pages.sparkSession, "archives")))
    header = F.col("headers")
    revisit = header["warc-type"] == "revisit"
    lost = F.raise_error(F.concat_ws(" ", "path", "offset", "gap")).cast("long")

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(header[name], r"urn:page:(-?\d*)", 1), F.lit("")).cast("long")

    return records.select(
        F.when(F.col("gap").isNotNull(), lost).otherwise(page("warc-record-id")).alias("page_id"),
        header["warc-target-uri"].alias("url"),
        F.when(revisit, header["warc-payload-length"].cast("long")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.substring(header["warc-payload-digest"], 6, 40)).otherwise(F.sha1("payload")).alias("payload_digest"),
        header["warc-type"].alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )
