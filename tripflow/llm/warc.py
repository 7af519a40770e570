"""Read and write web archives (WARC, ISO 28500). In a DataFrame, a record is one binary value."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripflow.llm import tasks
from tripflow.shipping import ship_library

VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"

_BATCH_BYTES = 4 * 1024**2
_MEMBER_END = b"\0"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")


class Message:
    """A parsed WARC record or HTTP response: a start line, header fields and a body."""

    def __init__(self, data: bytes):
        header, self.body, *_ = *_HEADER_END.split(data, maxsplit=1), b""
        self.first_line, *lines = _FOLDED_LINE.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        self.first_line = self.first_line.strip()
        pairs = (line.partition(":") for line in lines)
        self.fields = [
            (name.strip(), value.strip()) for name, colon, value in pairs if colon
        ]
        self._by_name = {name.lower(): value for name, value in reversed(self.fields)}

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the value of the first header field matching ``name``, case-insensitively."""
        return self._by_name.get(name.lower(), default)


def digest(data: bytes) -> str:
    """Return the digest of ``data`` in the conventional WARC format, ``sha1:<Base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a Base32 or hex digest; None if absent or the algorithm is unknown."""
    algorithm, _, expected = (
        (labelled_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def build_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Build a record from ``block`` and the non-null ``fields``, adding digest and length headers."""
    fields = [
        *fields,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", len(block)),
    ]
    lines = [
        VERSION,
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block


def write_warc(records: DataFrame, path: str, compressed: bool = True) -> None:
    """Write the ``record`` column to a new directory, one WARC file per partition.

    Records keep their order within a partition, and nulls are skipped. Each is compressed as a
    separate gzip member, as the standard recommends, so a reader can seek to any record. Spark
    commits and names the files (``part-*.txt``), so task retries do not create duplicates.
    """
    record, line_sep = col("record"), BLANK_LINE
    non_null_records = records.filter(record.isNotNull())
    if compressed:
        record = tasks.apply_batched_udf(
            records.sparkSession, _members, record.cast("binary"), "binary"
        )
        line_sep = _MEMBER_END
    non_null_records.select(record.cast("string")).write.text(
        path, "none", line_sep.decode()
    )


def _members(records: pa.Array) -> pa.Array:
    """Gzip each record, omitting the final zero byte that the text writer adds as a separator."""

    def compress_record(record: bytes) -> bytes:
        member = gzip.compress(record + BLANK_LINE, compresslevel=6, mtime=0)
        # A member ends with the high byte of its uncompressed size, which is nonzero from 16 MB up.
        # In that case, append an empty member so the output still ends with a zero byte.
        if not member.endswith(_MEMBER_END):
            member += gzip.compress(b"", mtime=0)
        return member.removesuffix(_MEMBER_END)

    return pa.array(map(compress_record, records.to_pylist()), pa.binary())


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives at ``path`` as rows of ``file``, ``offset`` and ``record``.

    The offset is in uncompressed bytes. Bytes between records are skipped up to the next version
    line, and truncated records are returned as is. A task holds one raw archive file in memory,
    which must be under 2 GB, and decompresses its records in small batches.
    """
    schema = "file string, offset bigint, record binary"
    return map_archives(spark, path, lambda records: records, schema)


def map_archives(
    spark: SparkSession,
    path: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to batches of :func:`read_warc` rows in the Python worker parsing them."""
    ship_library(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        lambda batches: map(transform, _split_archives(batches)), schema
    )


def _split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"file": pa.string(), "offset": pa.int64(), "record": pa.binary()}
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(b"\x1f\x8b"):
                stream = io.BufferedReader(_TolerantGzipReader(stream))
            for offset, record in _iter_records(stream):
                rows.append({"file": path, "offset": offset, "record": record})
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_records(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    offset = 0
    while record := stream.readline():
        if _VERSION_LINE.fullmatch(record):
            lines = [record]
            while lines[-1].strip(b"\r\n"):
                lines.append(stream.readline())
            header = b"".join(lines)
            length_match = _CONTENT_LENGTH.search(header)
            record = header + stream.read(int(length_match[1]) if length_match else 0)
            yield offset, record
        offset += len(record)


class _TolerantGzipReader(io.RawIOBase):
    """A multi-member gzip reader that treats truncated or corrupt data as end of file."""

    def __init__(self, compressed_stream: BinaryIO):
        self._members = gzip.GzipFile(fileobj=compressed_stream)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._members.readinto1(buffer)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            return 0
