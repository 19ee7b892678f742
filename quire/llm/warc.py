"""Web archives (WARC 1.1) as a Spark data source.

``spark.read.format("warc").load(folder)`` gives one row per record. Files are
planned into partitions by size. A record's header is parsed first: records that
don't pass the filters on the header columns are skipped, and so are all payloads
with ``option("payload", "skip")``; the reader then moves on to the next header
without reading or decoding them. Files may be compressed record by record (.gz). The
writer notes each record's compressed length, as the format provides for, so that the
reader can pass over compressed payloads too.

Writing adds one or more files per task. A file counts only after the whole job has
succeeded, when its name is added to a list beside the files; what lost or repeated
tasks leave behind is never read. Folders without such lists are read whole.
"""

from __future__ import annotations

import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from quire.session import fresh_dir
from quire.tables import read_table

HEADER_COLUMNS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
                  "date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
SCHEMA = ", ".join(f"{name} string" for name in HEADER_COLUMNS) + ", payload_length long, payload binary"
_ARROW = pa.schema([*((name, pa.string()) for name in HEADER_COLUMNS), ("payload_length", pa.int64()), ("payload", pa.binary())])
FILE_BYTES = 256 << 20
PARTITION_BYTES = 32 << 20
BATCH_BYTES = 8 << 20
_COMMITTED = "_committed-"
# Bytes after a record's content: two line ends.
CLOSING = 4
# Name and size of the gzip field for a member's compressed and plain length.
SKIP_FIELD = b"sl\x08\x00"
_HTTP_LENGTH = re.compile(rb"(?i)\r\ncontent-length:[ \t]*([0-9]+)")


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    local = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(local)


# ------------------------------------------------------------------ reading

class RecordStream(io.RawIOBase):
    """The plain content of a file of gzip members. Moving forward skips members, and
    the rest of the present one, without inflating them if they state their lengths."""

    def __init__(self, file):
        self.source, self.position = io.BufferedReader(file, 1 << 18), 0
        self.inflater, self.waiting, self.ends = None, b"", None

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.position

    def _next_member(self) -> bool:
        start, self.waiting = self.source.tell(), self.source.read(24)
        if not self.waiting.strip(b"\0"):
            return False
        self.inflater, self.ends = zlib.decompressobj(31), None
        if len(self.waiting) == 24 and self.waiting[3] & 4 and self.waiting[12:16] == SKIP_FIELD:
            packed, plain = struct.unpack("<II", self.waiting[16:])
            self.ends = start + packed, self.position + plain
        return True

    def readinto(self, buffer) -> int:
        while self.inflater or self._next_member():
            given = self.waiting or self.source.read(1 << 16)
            data = self.inflater.decompress(given, len(buffer))
            self.waiting = self.inflater.unconsumed_tail
            if self.inflater.eof:
                self.source.seek(-len(self.inflater.unused_data), io.SEEK_CUR)
                self.inflater = None
            elif not data and not given:
                raise EOFError("a compressed record is cut off")
            if data:
                buffer[:len(data)] = data
                self.position += len(data)
                return len(data)
        return 0

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        target = offset + (self.position if whence == io.SEEK_CUR else 0)
        if whence == io.SEEK_END or target < self.position:
            raise io.UnsupportedOperation("only forward")
        while self.position < target and (self.inflater or self._next_member()):
            if self.ends and self.ends[1] <= target:
                self.source.seek(self.ends[0])
                self.position, self.inflater = self.ends[1], None
            elif not self.readinto(bytearray(min(target - self.position, 1 << 16))):
                break
        return self.position


@dataclass
class Files(ds.InputPartition):
    paths: list[str]


def _passes(kind: str, value: str | None, wanted) -> bool:
    """Whether a header value passes a filter, as in SQL: NULL only passes IS NULL."""
    if kind in ("IsNull", "IsNotNull"):
        return (value is None) == (kind == "IsNull")
    if kind == "EqualNullSafe":
        return value == wanted
    if value is None or wanted is None:
        return False
    return {"EqualTo": lambda: value == wanted, "In": lambda: value in wanted,
            "StringStartsWith": lambda: value.startswith(wanted), "StringEndsWith": lambda: value.endswith(wanted),
            "StringContains": lambda: wanted in value}[kind]()


def _header(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """The next record's named fields (lower-case names); None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record at byte {stream.tell() - len(line)}")
    fields, name = {}, None
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        text = line.decode("utf-8", errors="replace").rstrip("\r\n")
        if name and text[:1] in " \t":  # a continued line
            fields[name] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        fields[name] = value.strip()
    return fields


class WarcReader(ds.DataSourceReader):
    def __init__(self, options):
        self.path, self.size = options["path"], int(options.get("partitionBytes", PARTITION_BYTES))
        self.with_payload = options.get("payload", "read") != "skip"
        self.filters: list[tuple[str, str, object]] = []

    def pushFilters(self, filters):
        for f in filters:
            kind = type(f).__name__
            known = kind in ("EqualTo", "EqualNullSafe", "In", "IsNull", "IsNotNull", "StringStartsWith", "StringEndsWith",
                             "StringContains")
            if known and f.attribute[0] in HEADER_COLUMNS:
                self.filters.append((f.attribute[0], kind, getattr(f, "value", None)))
            else:
                yield f

    def partitions(self):
        system, folder = _open_folder(self.path)
        if system.get_file_info(folder).type == fs.FileType.File:
            return [Files([folder])]
        infos = [i for i in system.get_file_info(fs.FileSelector(folder, recursive=True)) if i.type == fs.FileType.File]
        lists = [i.path for i in infos if i.base_name.startswith(_COMMITTED)]
        committed = {f"{folder}/{name}" for path in lists for name in system.open_input_stream(path).read().decode().split()}
        parts, held = [], 0
        for info in sorted(infos, key=lambda i: i.path):
            if info.path in committed if lists else info.base_name.endswith((".warc", ".warc.gz")):
                if not parts or held + info.size > self.size:
                    parts.append(Files([]))
                    held = 0
                parts[-1].paths.append(info.path)
                held += info.size
        return parts or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = _open_folder(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                stream = io.BufferedReader(RecordStream(file), 1 << 13) if path.endswith(".gz") else io.BufferedReader(file, 1 << 18)
                for row in self._records(stream):
                    rows.append(row)
                    held += 500 + len(row[-1] or b"")
                    if held > BATCH_BYTES:
                        yield self._batch(rows)
                        rows, held = [], 0
        if rows:
            yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)

    def _records(self, stream: io.BufferedReader) -> Iterator[tuple]:
        while (fields := _header(stream)) is not None:
            length, values = int(fields.get("content-length", 0)), {
                name: fields.get(header.lower()) for name, header in HEADER_COLUMNS.items()}
            if not all(_passes(kind, values[name], wanted) for name, kind, wanted in self.filters):
                stream.seek(length + CLOSING, io.SEEK_CUR)
                continue
            head, size = 0, length
            if fields.get("content-type", "").startswith("application/http"):
                lines, line = [], b""
                while head < length and line not in (b"\r\n", b"\n"):
                    line = stream.readline(length - head)
                    lines.append(line)
                    head += len(line)
                size = length - head
                if values["record_type"] == "revisit":  # The payload is in the record that it refers to.
                    told = _HTTP_LENGTH.search(b"".join(lines))
                    size = int(told[1]) if told else None
            payload = None
            if self.with_payload and values["record_type"] != "revisit":
                payload = stream.read(length - head)
            else:
                stream.seek(length - head + CLOSING, io.SEEK_CUR)
            yield (*values.values(), size, payload)


# ------------------------------------------------------------------ writing

@dataclass
class Written(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes rows of the source's own columns. Records of type ``response`` and
    ``revisit`` get an HTTP header that states the payload's length."""

    def __init__(self, options):
        self.path, self.compressed = options["path"], options.get("compression", "none") == "gzip"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _open_folder(self.path)
        system.create_dir(folder, recursive=True)
        names, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"part-{uuid.uuid4().hex}.warc" + ".gz" * self.compressed)
                    out = system.open_output_stream(f"{folder}/{names[-1]}", compression=None, buffer_size=1 << 20)
                record = record_bytes(row)
                out.write(packed_record(record) if self.compressed else record)
        if out is not None:
            out.close()
        return Written(names)

    def commit(self, messages) -> None:
        system, folder = _open_folder(self.path)
        system.create_dir(folder, recursive=True)
        names = [name for m in messages if m for name in m.names]
        with system.open_output_stream(f"{folder}/{_COMMITTED}{uuid.uuid4().hex}") as out:
            out.write("\n".join(names).encode())


def packed_record(record: bytes) -> bytes:
    """A gzip member that states its own and the record's length."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(record) + deflate.flush()
    lengths = struct.pack("<II", len(body) + 32, len(record))
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", 12) + SKIP_FIELD + lengths + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def record_bytes(row: dict) -> bytes:
    """One WARC record with its closing empty lines."""
    payload, block = row["payload"] or b"", b""
    if row["record_type"] in ("response", "revisit"):
        size = len(payload) if row["payload_length"] is None else row["payload_length"]
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    lines = ["WARC/1.1"] + [f"{header}: {' '.join(row[name].split())}" for name, header in HEADER_COLUMNS.items()
                            if row[name] is not None]
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    else:
        block += payload
    lines += ["Content-Type: application/http;msgtype=response"] * (row["record_type"] in ("response", "revisit"))
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


class WarcDataSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to a session, with filters passed to the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


# ------------------------------------------------------------------ archives of pages

def base32_sha1(content: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, 40 bits at a time."""
    digest = F.sha1(content)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, id_prefix: str = "urn:page:",
                  compression: str = "gzip") -> None:
    """Write pages (``page_id, url, html``) as response records to the new folder ``path``,
    compressed one by one or, with ``compression="none"``, as they are.

    Of pages with equal contents of at least ``least_bytes``, the one with the smallest
    id is stored; the others become revisit records that refer to it. Smaller pages are
    all stored. NULL contents count as empty. Rows that repeat the smallest id are all
    stored; a page with a NULL id is a revisit if its content has a page with an id.
    """
    register(pages.sparkSession)
    content = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    described = pages.select("page_id", "url", content.alias("payload"), base32_sha1(content).alias("digest"),
                             F.xxhash64(content).alias("check"))
    # Only groups of copies meet the pages again; Spark splits the partition of a huge one.
    copies = described.where(F.octet_length("payload") >= least_bytes).groupBy("digest", "check").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = described.join(copies, ["digest", "check"], "left")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def name(page: str) -> Column:
        return F.concat(F.lit(f"<{id_prefix}"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    joined.select(
        name("page_id").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit(f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.when(again, name("first")).alias("refers_to"), F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_length"), F.when(~again, F.col("payload")).alias("payload"),
    ).write.format("warc").option("compression", compression).mode("append").save(path)


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the archives in a folder, without payloads if they are not needed."""
    register(spark)
    return spark.read.format("warc").option("payload", "read" if payload else "skip").load(path)


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back."""
    path = f"{fresh_dir(spark, 'warc')}/pages"
    write_archive(read_table(spark, sf_dir, "pages"), path)

    def page(name: str) -> Column:
        return F.regexp_extract(name, "([0-9-]+)>$", 1).try_cast("long")

    return read_archive(spark, path, payload=False).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
