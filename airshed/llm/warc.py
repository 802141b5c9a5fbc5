"""Read and write WARC (ISO 28500) archives with one binary `record` (header, blank line, content block) per row."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airshed.llm.batches import rows_to_batch, iter_chunks, map_batches

_MAGIC = b"WARC/1."
_END_OF_RECORD = b"\r\n\r\n"
_BOUNDARY = _END_OF_RECORD + _MAGIC
_EMPTY_LINE = re.compile(rb"\r?\n\r?\n")
_AFTER_RECORD = re.compile(rb"[\r\n]*(?:\Z|(?=WARC/1\.))")
_CONTENT_LENGTH = re.compile(
    rb"\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*\r?\n", re.IGNORECASE
)
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_BATCH_BYTES = 4 << 20

_RECORD_SCHEMA = pa.schema({"file": pa.string(), "record": pa.binary()})


@dataclass
class Message:
    """A WARC record or HTTP response, consisting of a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Split arbitrary bytes into header and body at the first blank line. Non-UTF-8 headers are read as Latin-1."""
        header, *body = _EMPTY_LINE.split(data, maxsplit=1)
        try:
            text = header.decode()
        except UnicodeDecodeError:
            text = header.decode("latin-1")
        first_line, *lines = _HEADER_CONTINUATION.sub(" ", text).split("\n")
        parts = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip().replace("\r", " "))
            for name, colon, value in parts
            if colon
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    @cached_property
    def _by_name(self) -> dict[str, str]:
        return {name.lower(): value for name, value in reversed(self.fields)}

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        return self._by_name.get(name.lower())

    def __bytes__(self) -> bytes:
        lines = [
            self.first_line,
            *(f"{name}: {value}" for name, value in self.fields),
            "",
            "",
        ]
        return "\r\n".join(lines).encode() + self.body


def parse_record(data: bytes | None) -> Message | None:
    """Parse a WARC record up to its declared Content-Length. Return None if it is invalid or truncated."""
    end = _declared_end_offset(data or b"")
    return Message.parse(data[:end]) if end is not None and end <= len(data) else None


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with an algorithm prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared_digest: str | None, data: bytes) -> bool | None:
    """Verify an `algorithm:value` digest in Base16, Base32 or Base64. Return None if it is missing or unsupported."""
    label, _, value = (declared_digest or "").partition(":")
    algorithm = label.lower().replace("-", "")
    value = value.strip().rstrip("=")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return (
        value.lower() == actual.hex()
        or value.upper() == base64.b32encode(actual).decode().rstrip("=")
        or value == base64.b64encode(actual).decode().rstrip("=")
    )


def _declared_end_offset(data: bytes | bytearray) -> int | None:
    """Return the end offset of the record at the start of `data`, based on its Content-Length."""
    header_end = _EMPTY_LINE.search(data) if data.startswith(_MAGIC) else None
    length_match = header_end and _CONTENT_LENGTH.search(data, 0, header_end.end())
    return header_end.end() + int(length_match[1]) if length_match else None


def _reassemble_records(fragments: Iterable[bytes]) -> Iterator[bytes]:
    """Reassemble a file's delimiter-separated fragments into records using their Content-Length headers.

    A content block may itself contain the delimiter. A record with an incorrect length ends at the next delimiter.
    """
    buffer = bytearray()
    for fragment in chain(fragments, [None]):
        if fragment is not None:
            buffer += (
                _BOUNDARY if buffer else b"" if fragment.startswith(_MAGIC) else _MAGIC
            ) + fragment
        while buffer:
            end = _declared_end_offset(buffer)
            if end is not None and end > len(buffer) and fragment is not None:
                break
            if end is None or end > len(buffer) or not _AFTER_RECORD.match(buffer, end):
                boundary = buffer.find(_BOUNDARY)
                end = boundary if boundary >= 0 else len(buffer)
            yield bytes(buffer[:end])
            del buffer[: _AFTER_RECORD.match(buffer, end).end()]


def _reassemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in iter_chunks(batch))
    fragments = chain.from_iterable(
        zip(chunk["file"].to_pylist(), chunk["text"].to_pylist()) for chunk in chunks
    )
    rows, batch_bytes = [], 0
    for file, file_fragments in groupby(fragments, itemgetter(0)):
        for record in _reassemble_records(map(itemgetter(1), file_fragments)):
            rows.append((file, record))
            batch_bytes += len(record)
            if batch_bytes >= _BATCH_BYTES:
                yield rows_to_batch(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield rows_to_batch(rows, _RECORD_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed or gzipped WARC files into `file` and `record` columns, including corrupt records.

    Files are streamed rather than loaded into memory. Spark splits large uncompressed files across tasks, which only
    corrupts a record if it contains a nested archive and spans a split boundary. Gzipped files are not split.
    """
    raw_df = spark.read.text(path, lineSep=_BOUNDARY.decode())
    raw_df = raw_df.select(
        col("_metadata.file_path").alias("file"),
        col("value").cast("binary").alias("text"),
    )
    return map_batches(raw_df, _reassemble_batches, _RECORD_SCHEMA)


def write_records(records_df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write non-null `record` values to a new directory of WARC files, one file per task."""
    text_df = records_df.filter(col("record").isNotNull()).select(
        col("record").cast("string")
    )
    text_df.write.text(path, compression=compression, lineSep=_END_OF_RECORD.decode())
