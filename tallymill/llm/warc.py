"""Read and write WARC files (ISO 28500) on the executors.

A ``.warc.gz`` file stores each record as a separate gzip member, so records are addressable by
byte offset. Directories must be on a file system accessible to both Spark and Arrow.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from io import BufferedReader, BytesIO
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.frames import checkpoint
from tallymill.llm.tasks import new_file, prepare_workers, task_uri
from tallymill.session import get_shuffle_partitions
from tallymill.sources import filesystem

SPLIT_BYTES = 64 * 1024**2

_GZIP = 31
_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES, _BATCH_BYTES = 2**14, 2**23
_SPANS = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "place": pa.int64(),
        "header": pa.string(),
        "content": pa.binary(),
    }
)
_HEADER = (
    "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
)


def write_warc(
    pages_df: DataFrame, path: str, captured_at: datetime, level: int = 1
) -> DataFrame:
    """Write each page's ``url`` and ``html`` to a new directory, one gzipped WARC per partition.

    Returns each ``file`` with its number of ``records``. ``captured_at`` is in UTC. Each row
    becomes one record, with no size limit and an ID derived from ``page_id``, URL and content;
    other columns are ignored. Nulls are written as empty strings, and line breaks in URLs are
    percent-encoded. Empty input produces a directory with no WARC files.
    """
    spark = pages_df.sparkSession
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} exists; an archive is never written over")
    uri = task_uri(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record.as_buffer() for batch in batches for record in batch["record"]
        )
        if (first := next(records, None)) is None:
            return
        file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        count = 0
        with new_file(uri, file_name) as sink:
            for count, record in enumerate(chain([first], records), start=1):
                sink.write(zlib.compress(record, level, _GZIP))
        yield pa.record_batch({"file": [file_name], "records": [count]})

    url, html = (coalesce(name, lit("")) for name in ("url", "html"))
    for line_break in "\r\n":
        url = replace(url, lit(line_break), lit(f"%{ord(line_break):02X}"))
    record_hash = md5(concat_ws(" ", "page_id", url, xxhash64(html)))
    record_id = regexp_replace(record_hash, "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    date = lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")
    header = format_string(_HEADER, record_id, date, url, octet_length(html))
    records_df = pages_df.select(
        concat(header, html, lit("\r\n\r\n")).cast("binary").alias("record")
    )

    prepare_workers(spark)
    manifest = checkpoint(
        records_df.mapInArrow(write_partition, "file string, records bigint"), "warc"
    )
    filesystem.write_text(spark, f"{path}/_SUCCESS", "")
    return manifest.rows


def list_warc(spark: SparkSession, path: str) -> DataFrame:
    """List the relative path (``file``) and ``size`` of each non-empty WARC file."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    files_df = spark.read.format("binaryFile").options(**options).load(path)
    relative_path = substr(
        "path", lit(len(filesystem.qualify_path(spark, path).rstrip("/")) + 2)
    )
    return files_df.select(relative_path.alias("file"), col("length").alias("size"))


def read_warc(
    spark: SparkSession,
    path: str,
    with_content: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read plain or gzipped WARC files as spans (byte ranges) that cover each file completely.

    Each span has a ``file``, ``offset``, ``length`` and the SHA-256 ``digest`` of its raw bytes.
    A ``readable`` record also has its ``record_id``, ``record_type``, ``url``, full ``header`` and
    ``content``, none of them truncated. Unparseable bytes form one span up to the next record, so
    records after a corrupt region are still read. Large files are split across tasks.

    A gzip member with multiple records, such as a file compressed as a whole, produces one row per
    record. These rows share the member's span and are indexed by ``place``, which is otherwise 0.
    """
    uri = task_uri(spark, path)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with arrow_fs.open_input_file(f"{root}/{split['file']}") as source:
                reader = _FileReader(split["file"], source, with_content)
                yield from _to_record_batches(
                    reader.spans(split["start"], split["start"] + split_bytes)
                )

    split_offsets = sequence(lit(0), col("size") - 1, lit(split_bytes))
    splits_df = list_warc(spark, path).select(
        "file", explode(split_offsets).alias("start")
    )
    prepare_workers(spark)
    repartitioned_df = splits_df.repartition(
        get_shuffle_partitions(spark), "file", "start"
    )
    spans_df = repartitioned_df.mapInArrow(read_splits, from_arrow_schema(_SPANS))
    fields = {
        "record_id": "WARC-Record-ID",
        "record_type": "WARC-Type",
        "url": "WARC-Target-URI",
    }
    return spans_df.withColumns(
        {
            "readable": col("header").isNotNull(),
            **{
                column: regexp_extract(
                    "header", rf"(?i)\r\n{header_name}:[ \t]*([^\r]*)", 1
                )
                for column, header_name in fields.items()
            },
        }
    )


class _FileReader:
    """Record reader for one WARC file. Retains only headers when ``with_content`` is false."""

    def __init__(self, name: str, source: pa.NativeFile, with_content: bool) -> None:
        self._name, self._size = name, source.size()
        self._file = source
        self._source = BufferedReader(source, 2**20)
        self._is_gzipped = name.endswith(".gz")
        self._with_content = with_content

    def spans(self, start: int, end: int) -> Iterator[dict]:
        """Yield each record that starts in the byte range, then any unreadable span after it."""
        offset = self._next_record(start, end) if start else 0
        while offset < self._size:
            parsed = self._records_at(offset)
            if parsed and offset >= end:
                return
            length, records = parsed or (
                self._next_record(offset + 1, self._size) - offset,
                [{}],
            )
            digest = hashlib.sha256()
            for block in self._stored(offset, length):
                digest.update(block)
            span = {"file": self._name, "offset": offset, "length": length}
            for index, record in enumerate(records):
                yield {**span, "digest": digest.digest(), "place": index, **record}
            offset += length

    def _next_record(self, start: int, end: int) -> int:
        """Return the offset of the first record in the range, or the file size if there is none."""
        magic = _GZIP_START if self._is_gzipped else _RECORD_START
        for block_offset in range(start, min(end, self._size), _READ_BYTES):
            self._source.seek(block_offset)
            for match in re.finditer(
                re.escape(magic), self._source.read(_READ_BYTES + len(magic) - 1)
            ):
                if self._records_at(block_offset + match.start()):
                    return block_offset + match.start()
        return self._size

    def _records_at(self, offset: int) -> tuple[int, Iterable[dict]] | None:
        """Return the span length and records at ``offset``, or None if no record starts there."""
        try:
            return (self._gzip_member if self._is_gzipped else self._plain_record)(
                offset
            )
        except (ValueError, zlib.error):
            return None

    def _gzip_member(self, offset: int) -> tuple[int, Iterable[dict]]:
        """Verify a gzip member's checksum, then read it. Large members are decompressed twice."""
        decompressor = zlib.decompressobj(_GZIP)
        data = bytearray()
        length = 0
        for block in self._stored(offset, self._size - offset):
            decompressed = decompressor.decompress(block)
            if len(data) < _BATCH_BYTES:
                data += decompressed
            length += len(block) - len(decompressor.unused_data)
            if decompressor.eof:
                break
        if not (decompressor.eof and data.startswith(_RECORD_START)):
            raise ValueError("The gzip member is cut off, or holds no record")
        is_buffered = len(data) < _BATCH_BYTES
        member = (
            BytesIO(data)
            if is_buffered
            else gzip.open(self._file.get_stream(offset, length))
        )
        return length, _iter_member_records(member, self._with_content)

    def _plain_record(self, offset: int) -> tuple[int, Iterable[dict]]:
        self._source.seek(offset)
        header, size = _read_header(self._source.read(len(_RECORD_START)), self._source)
        start = self._source.tell()
        self._source.seek(min(start + size, self._size))
        if self._source.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("The record does not end where its header says")
        content = b"".join(self._stored(start, size)) if self._with_content else None
        return start + size + len(_BLANK_LINE) - offset, [
            {"header": header, "content": content}
        ]

    def _stored(self, offset: int, length: int) -> Iterator[bytes]:
        self._source.seek(offset)
        return _blocks(self._source, length)


def _iter_member_records(member: BinaryIO, with_content: bool) -> Iterator[dict]:
    """Yield a decompressed member's records, and an empty dict for each run of invalid bytes."""
    has_invalid_bytes = False
    for line in filter(bytes.strip, iter(member.readline, b"")):
        try:
            header, size = _read_header(line, member)
        except ValueError:
            has_invalid_bytes = True
            continue
        content = b"".join(block for block in _blocks(member, size) if with_content)
        yield from [{}] * has_invalid_bytes
        yield {"header": header, "content": content if with_content else None}
        has_invalid_bytes = False
    yield from [{}] * has_invalid_bytes


def _read_header(prefix: bytes, stream: BinaryIO) -> tuple[str, int]:
    """Read a header up to the next blank line and return it with its declared content length."""
    header = bytearray(prefix)
    while header.startswith(_RECORD_START) and not header.endswith(_BLANK_LINE):
        if not (line := stream.readline()):
            raise ValueError("The header is cut off")
        header += line
    length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
    if not length_match:
        raise ValueError("These bytes are no WARC header")
    return header.decode(errors="replace"), int(length_match[1])


def _blocks(source: BinaryIO, length: int) -> Iterator[bytes]:
    while length and (block := source.read(min(length, _READ_BYTES))):
        length -= len(block)
        yield block


def _to_record_batches(spans: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for span in spans:
        batch.append(span)
        batch_bytes += sum(
            len(span.get(name) or "") for name in ("digest", "header", "content")
        )
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _SPANS)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _SPANS)
