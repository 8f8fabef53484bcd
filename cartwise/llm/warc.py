"""WARC archives as a Spark data source, for reading and writing.

``spark.dataSource.register(WarcSource)`` makes the format ``warc`` known.
Every record is a gzip member of its own, as usual for ``.warc.gz``. The writer
notes the member's length in the gzip header, so the reader inflates only the
record's headers and jumps over payloads that nobody asked for; archives without
that note are read from one end to the other. Filters on record_type,
target_uri and record_id are applied to the headers, before any payload is decoded.

Paths may lie in any store that pyarrow's file systems reach.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    WriterCommitMessage)

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2000-01-01T00:00:00Z"
BLOCK = 1 << 20
# Gzip header with an extra field of one subfield, "WL", that holds the member's length.
GZIP = struct.Struct("<4sLBBH2sHQ")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def member(data: bytes) -> bytes:
    """A gzip member that tells its own length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = GZIP.size + len(body) + 8
    return GZIP.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"WL", 8, size) + body + struct.pack(
        "<LL", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def record(row: dict) -> bytes:
    """A record in WARC format. A revisit keeps the HTTP headers of its page,
    with the full length, and leaves out the payload."""
    payload = row["payload"] or b""
    size = row["payload_bytes"] if row["payload_bytes"] is not None else len(payload)
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    named = [(name, row[key]) for key, name in HEADERS.items() if row[key] is not None]
    if revisit:
        named.append(("WARC-Profile", PROFILE))
    named += [("WARC-Date", DATE), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    lines = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in named)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class Member:
    """One gzip member, inflated as far as asked for."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.start, self.data = file, start, b""
        self.inflater = zlib.decompressobj(31)
        file.seek(start)
        first = file.read(BLOCK // 16)
        self.length = None
        if len(first) >= GZIP.size:
            found = GZIP.unpack_from(first)
            if found[0] == b"\x1f\x8b\x08\x04" and found[5] == b"WL":
                self.length = found[7]
        self.input = first

    def more(self) -> bool:
        if self.inflater.eof:
            return False
        if not self.input:
            self.input = self.file.read(BLOCK)
            if not self.input:
                raise EOFError(f"the record at byte {self.start} is cut off")
        self.data += self.inflater.decompress(self.input, BLOCK)
        self.input = self.inflater.unconsumed_tail
        return True

    def until(self, mark: bytes, start: int = 0) -> int:
        """Where ``mark`` ends, or -1."""
        while (at := self.data.find(mark, start)) < 0:
            if not self.more():
                return -1
        return at + len(mark)

    def whole(self) -> bytes:
        parts = [self.data]
        self.data = b""
        while self.more():
            parts.append(self.data)
            self.data = b""
        self.data = b"".join(parts)
        return self.data

    def end(self) -> int:
        """Where the next member starts."""
        if self.length is not None:
            return self.start + self.length
        while not self.inflater.eof:
            self.data = b""
            self.more()
        return self.file.tell() - len(self.inflater.unused_data)


@dataclass
class ArchivePart(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class WarcSource(DataSource):
    """Options: ``path``, a folder or file; ``payload`` (default true) set to
    false leaves payloads null and undecoded."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only ever added; use mode append")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters):
        """Take equality on header columns; Spark applies the rest."""
        for one in filters:
            if isinstance(one, (EqualTo, In)) and one.attribute[0] in ("record_id", "record_type", "target_uri"):
                values = [one.value] if isinstance(one, EqualTo) else one.value
                self.wanted.append((HEADERS[one.attribute[0]].lower(), frozenset(values)))
            else:
                yield one

    def partitions(self) -> list[ArchivePart]:
        store, path = open_store(self.path)
        found = store.get_file_info(path)
        if found.type == fs.FileType.File:
            return [ArchivePart(self.path)]
        files = store.get_file_info(fs.FileSelector(path))
        return [ArchivePart(f"{self.path.rstrip('/')}/{x.base_name}") for x in sorted(files, key=lambda x: -x.size)
                if x.base_name.endswith(".warc.gz")] or [ArchivePart("")]

    def read(self, partition: ArchivePart) -> Iterator[tuple]:
        if not partition.path:
            return
        store, path = open_store(partition.path)
        with store.open_input_file(path) as file:
            start, size = 0, file.size()
            while start < size:
                one = Member(file, start)
                row = self.row(one)
                start = one.end()
                if row:
                    yield row

    def row(self, one: Member) -> tuple | None:
        body = one.until(b"\r\n\r\n")
        if body < 0:
            return None
        head = fields(one.data[:body])
        if not all(head.get(name) in values for name, values in self.wanted):
            return None
        size, payload = None, None
        if "http" in head.get("content-type", ""):
            start = one.until(b"\r\n\r\n", body)
            size = int(fields(one.data[body:start]).get("content-length", 0))
        else:
            start, size = body, int(head.get("content-length", 0))
        if self.with_payload and head.get("warc-type") != "revisit":
            payload = one.whole()[start:body + int(head["content-length"])]
        return (*(head.get(name.lower()) for name in HEADERS.values()), size, payload)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive under a hidden name; the names that count
    are given when all tasks are done."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/_{name}", compression=None) as out:
            for batch in iterator:
                for at in range(len(batch)):
                    out.write(member(record({key: batch.column(key)[at].as_py() for key in batch.schema.names})))
        return Written(name)

    def commit(self, messages: list) -> None:
        store, folder = open_store(self.path)
        for message in messages:
            if message is not None:
                store.move(f"{folder}/_{message.path}", f"{folder}/{message.path}")

    def abort(self, messages: list) -> None:
        store, folder = open_store(self.path)
        for message in messages:
            if message is not None:
                store.delete_file(f"{folder}/_{message.path}")
