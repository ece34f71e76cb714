"""WARC archives as a Spark data source, ``warc``.

Writing takes one row per record; every task writes one ``.warc.gz`` file with
a gzip member for each record. The member's extra field states its compressed
length, so a reader can step over a record without inflating it.

Reading plans one partition per file. A record's headers are parsed first;
conditions on ``record_type`` and other header columns are checked there, and
a payload is only inflated if the row passes them and the schema asks for it.
Archives by other writers can be read too, at the price of inflating every
member to find its end.

Paths may be local or any address that Arrow's file systems open; the folder
must be one that all executors share.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, In, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

from orchard.llm.text import utf8
from orchard.session import scratch_path, stored

#: Columns that come from a record's headers, without its payload.
HEADER_COLUMNS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
                  "date": "WARC-Date", "refers_to": "WARC-Refers-To"}
SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
#: Columns whose header values stand in angle brackets.
_IDS = ("record_id", "refers_to")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD = 4096
#: Subfield of a gzip member's extra field: compressed and full length.
_SKIP = b"sl"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if re.match(r"[a-z][a-z0-9+.-]*:", path) else f"file://{path}")


def _clean(value: str) -> str:
    """A header value in one line."""
    return re.sub(r"[\x00-\x20\x7f]+", lambda m: "".join(f"%{ord(c):02X}" for c in m[0]), value)


def record(row: dict) -> bytes:
    """One WARC record as a gzip member. ``payload`` is the whole payload, also
    of a revisit, whose record only names its digest and length."""
    payload = bytes(row["payload"] or b"")
    revisit = row["record_type"] == "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    value = lambda column: f"<{_clean(row[column])}>" if column in _IDS else _clean(row[column])
    headers = [f"{name}: {value(column)}" for column, name in HEADER_COLUMNS.items() if row.get(column) is not None]
    headers += [f"WARC-Payload-Digest: sha1:{digest}"] + [f"WARC-Profile: {_REVISIT}"] * revisit
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    full = "\r\n".join(["WARC/1.1", *headers, "", ""]).encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(full) + deflate.flush()
    length = 10 + 2 + 12 + len(body) + 8
    extra = _SKIP + struct.pack("<HII", 8, length & 0xFFFFFFFF, len(full) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(full), len(full) & 0xFFFFFFFF))


@dataclass
class _Written(WriterCommitMessage):
    path: str | None


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path.rstrip("/"), columns

    def write(self, iterator: Iterator) -> _Written:
        """Files get names of their own; one from a task that failed later is
        left out by ``commit``'s list."""
        name, sink = None, None
        for row in iterator:
            if sink is None:
                name = f"{self.path}/part-{uuid.uuid4().hex}.warc.gz"
                store, place = _opened(name)
                store.create_dir(place.rpartition("/")[0], recursive=True)
                sink = store.open_output_stream(place, compression=None)
            sink.write(record(dict(zip(self.columns, row))))
        if sink is not None:
            sink.close()
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        store, place = _opened(f"{self.path}/_files-{uuid.uuid4().hex}")  # each write has a list of its own
        store.create_dir(place.rpartition("/")[0], recursive=True)
        with store.open_output_stream(place, compression=None) as sink:
            sink.write("\n".join(sorted(m.path.rpartition("/")[2] for m in messages if m and m.path)).encode())

    def abort(self, messages: list[_Written | None]) -> None:
        """Remove what this write's tasks have written."""
        for message in messages:
            if message and message.path:
                store, place = _opened(message.path)
                store.delete_file(place)


@dataclass
class _File(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns, self.wanted = path.rstrip("/"), schema.names, {}

    def pushFilters(self, filters: list) -> Iterator:
        """Take over equality and membership conditions on header columns."""
        for condition in filters:
            if isinstance(condition, (EqualTo, In)) and len(condition.attribute) == 1 \
                    and condition.attribute[0] in HEADER_COLUMNS:
                values = {condition.value} if isinstance(condition, EqualTo) else set(condition.value)
                column = condition.attribute[0]
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield condition

    def partitions(self) -> list[_File]:
        store, place = _opened(self.path)
        if store.get_file_info(place).type == fs.FileType.File:
            return [_File(self.path)]
        found = store.get_file_info(fs.FileSelector(place))
        lists = [f.path for f in found if f.base_name.startswith("_files-")]
        names = [] if lists else [f.base_name for f in found if re.search(r"\.warc(\.gz)?$", f.base_name)]
        for listed in lists:
            with store.open_input_stream(listed, compression=None) as source:
                names += source.read().decode().split()
        return [_File(f"{self.path}/{name}") for name in sorted(names)]

    def read(self, partition: _File | None) -> Iterator[tuple]:
        if partition is None:  # an archive without files
            return
        store, place = _opened(partition.path)
        with store.open_input_file(place) as source:
            for entry in records(source, _Member if place.endswith(".gz") else _Plain):
                found = {column: entry.headers.get(name.lower()) for column, name in HEADER_COLUMNS.items()}
                found |= {column: found[column].strip("<>") for column in _IDS if found[column]}
                if any(found[column] not in values for column, values in self.wanted.items()):
                    continue
                if "payload_digest" in self.columns:
                    digest = entry.headers.get("warc-payload-digest", "")
                    found["payload_digest"] = base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None
                if "payload_bytes" in self.columns:
                    found["payload_bytes"] = entry.payload_bytes()
                if "payload" in self.columns:
                    found["payload"] = None if found["record_type"] == "revisit" else entry.payload()
                yield tuple(found.get(column) for column in self.columns)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name.strip()}


class _Member:
    """One gzip member, inflated only as far as asked."""

    def __init__(self, source, at: int):
        self.source, self.data, self.inflate = source, bytearray(), zlib.decompressobj(31)
        source.seek(at)
        self.pending = source.read(_HEAD)
        self.upto = at + len(self.pending)
        stated = re.match(rb"\x1f\x8b\x08\x04.{6}\x0c\x00sl\x08\x00(.{8})", self.pending, re.S)
        self.stated_end = at + struct.unpack("<II", stated[1])[0] if stated else None

    def first(self, size: int) -> bytearray:
        """At least the first ``size`` bytes, or all if there are fewer."""
        while len(self.data) < size and not self.inflate.eof:
            if not self.pending:
                self.source.seek(self.upto)
                self.pending = self.source.read(1 << 16)
                self.upto += len(self.pending)
                if not self.pending:
                    raise EOFError("a gzip member ends early")
            self.data += self.inflate.decompress(self.pending, size - len(self.data))
            self.pending = self.inflate.unconsumed_tail
        return self.data

    def end(self) -> int:
        """Where the next member starts."""
        if self.stated_end is not None:
            return self.stated_end
        while not self.inflate.eof:
            self.first(len(self.data) + (1 << 16))
        return self.upto - len(self.inflate.unused_data)


class _Plain:
    """One record of an archive that isn't compressed."""

    def __init__(self, source, at: int):
        self.source, self.at, self.data = source, at, b""

    def first(self, size: int) -> bytes:
        if len(self.data) < size:
            self.source.seek(self.at)
            self.data = self.source.read(size)
        return self.data

    def end(self) -> int:
        head = _until_blank(self, 0)
        return self.at + head + 4 + int(_fields(self.first(head)[:head]).get("content-length", 0)) + 4


def _until_blank(member: _Member | _Plain, at: int) -> int:
    """Where the header lines that start at ``at`` end."""
    size = at + _HEAD
    while (end := member.first(size).find(b"\r\n\r\n", at)) < 0:
        if len(member.first(size)) < size:
            return len(member.first(size))
        size *= 2
    return end


class _Record:
    """A record whose headers are parsed; the rest waits until it's asked for."""

    def __init__(self, member: _Member | _Plain):
        self.member, end = member, _until_blank(member, 0)
        self.headers = _fields(member.first(end)[:end])
        self.start, self.length = end + 4, int(self.headers.get("content-length", 0))
        self.has_http = self.headers.get("content-type", "").startswith("application/http")

    def payload_bytes(self) -> int | None:
        """Length of the whole payload, as its HTTP headers state it."""
        if not self.has_http:
            return self.length
        end = _until_blank(self.member, self.start)
        length = _fields(b"\r\n" + self.member.first(end)[self.start:end]).get("content-length")
        return int(length) if length else None

    def payload(self) -> bytes:
        start = _until_blank(self.member, self.start) + 4 if self.has_http else self.start
        return bytes(self.member.first(self.start + self.length)[start:self.start + self.length])


def records(source, kind: type) -> Iterator[_Record]:
    """The records of an open file, whose parts are ``_Member`` or ``_Plain``."""
    at, size = 0, source.size()
    while at < size:
        member = kind(source, at)
        yield _Record(member)
        at = member.end()


class WarcDataSource(DataSource):
    """``warc``: needs the option ``path``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("an archive is only written to a new folder")
        return WarcWriter(self.options["path"], schema.names)


def write_archive(rows: DataFrame, path: str) -> None:
    """Write rows with the columns of ``HEADER_COLUMNS`` and ``payload``."""
    rows.sparkSession.dataSource.register(WarcDataSource)
    rows.write.format("warc").option("path", path).mode("append").save()


def read_archive(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """Read archives at ``path`` (a file or a folder). Leave ``payload`` out of
    ``columns`` if you don't need it: it is then never inflated."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")  # the source takes conditions
    return spark.read.format("warc").schema(columns).option("path", path).load()


def archive_pages(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                  least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row: a response, or a revisit of another one.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest key is the response; smaller payloads are always responses. A
    null payload is empty, a null address is left out, and a row that repeats
    a response's key and payload is a response again.
    """
    payload = utf8(html)
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    copied = stored(rows.where(F.length("payload") >= least_bytes).groupBy("digest")
                    .agg(F.max("key").alias("response"), F.min("key").alias("least"))
                    .where(F.col("least") < F.col("response")).select("digest", "response"), "copied-pages")
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    again = F.col("response") != F.col("key")
    write_archive(rows.join(copied, "digest", "left").select(
        name("key").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit(date).alias("date"),
        F.when(again, name("response")).alias("refers_to"), "payload"), path)


def archived_pages(pages: DataFrame, path: str | None = None, **options) -> DataFrame:
    """Archive the pages and list the records read back from the archive:
    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``. The default path is a fresh folder that executors share."""
    spark = pages.sparkSession
    path = path or scratch_path(spark, "archive")
    archive_pages(pages, path, **options)
    number = lambda column: F.substring_index(column, ":", -1).cast("long")
    found = read_archive(spark, path, SCHEMA.replace(", payload binary", ""))
    return found.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        number("refers_to").alias("refers_to"))
