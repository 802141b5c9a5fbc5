"""Decode archived HTTP response bodies to text, as a browser would."""

import codecs
import re
import zlib
from collections.abc import Callable
from functools import partial

import zstandard

from airshed.llm.warc import Message

# Payloads that decompress beyond this size are reported as undecodable rather than truncated.
MAX_INFLATED_BYTES = 256 << 20

# Zstandard has no output limit option. Input chunks of this size yield at most about 32 MB between size checks.
_INPUT_CHUNK_BYTES = 1_024

_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n"
)
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?\s*([\w.:-]+)""", re.ASCII | re.IGNORECASE
)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# HTML requires the charset declaration to appear within this many leading bytes.
_CHARSET_SNIFF_BYTES = 1_024


class PayloadDecodeError(ValueError):
    """Raised when a payload has an unknown content encoding or cannot be decompressed."""


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, or return it as is if it has no chunks, since some crawlers dechunk but keep the header."""
    chunks, position = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(body, position):
        position = header.end() + int(header[1], 16)
        chunks.append(body[header.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def extract_entity_body(response: Message) -> bytes:
    """Return the body with its transfer encoding removed. Payload digests are computed over these bytes."""
    is_chunked = "chunked" in (response.get("Transfer-Encoding") or "").lower()
    return _decode_chunked(response.body) if is_chunked else response.body


def _get_decompressor_factory(data: bytes, encoding: str) -> Callable:
    """Return a factory that creates a decompressor for a single frame or member of the data."""
    if encoding == "zstd":
        return zstandard.ZstdDecompressor().decompressobj
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Servers send "deflate" both with and without a zlib header.
        is_raw_deflate = encoding == "deflate" and int.from_bytes(data[:2]) % 31 != 0
        return partial(
            zlib.decompressobj,
            -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32,
        )
    raise PayloadDecodeError(f"unknown content encoding {encoding}")


def _inflate(data: bytes, encoding: str) -> bytes:
    """Decompress and concatenate all frames or members. Each must be complete, and only zero padding may follow."""
    make_decompressor = _get_decompressor_factory(data, encoding)
    padding_start = len(data.rstrip(b"\0"))
    decompressor = make_decompressor()
    inflated = bytearray()
    position = 0
    while chunk := data[position : position + _INPUT_CHUNK_BYTES]:
        inflated += decompressor.decompress(chunk)
        if len(inflated) > MAX_INFLATED_BYTES:
            break
        position += len(chunk) - len(decompressor.unused_data)
        if decompressor.eof:
            if position >= padding_start:
                return bytes(inflated)
            decompressor = make_decompressor()
    raise PayloadDecodeError(f"{encoding} stream is cut short or too large")


def decompress_payload(payload: bytes, content_encoding: str | None) -> bytes:
    """Decompress the payload according to its Content-Encoding header."""
    for encoding in reversed(
        (content_encoding or "").lower().replace(",", " ").split()
    ):
        if payload and encoding not in ("identity", "none"):
            try:
                payload = _inflate(payload, encoding)
            except (zlib.error, zstandard.ZstdError) as error:
                raise PayloadDecodeError(str(error)) from error
    return payload


def decode_text(content: bytes, content_type: str) -> tuple[str, str]:
    """Return the decoded text and its encoding, trying the BOM, the header or else page charset, then UTF-8.

    If all fail, invalid bytes are replaced, using the first known BOM or declared charset, or else Windows-1252.
    """
    from_bom = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declared = _CHARSET_PATTERN.findall(content_type) or _CHARSET_PATTERN.findall(
        content[:_CHARSET_SNIFF_BYTES].decode("latin-1")
    )
    # Browsers treat Latin-1 as its superset, Windows-1252.
    charsets = [
        "cp1252" if name.lower() in ("iso-8859-1", "latin1") else name.lower()
        for name in from_bom + declared[:1]
    ]
    attempts = [
        *((name, "strict") for name in [*charsets, "utf-8"]),
        *((name, "replace") for name in charsets),
    ]
    for encoding, errors in attempts:
        try:
            return content.decode(encoding, errors), encoding
        except (LookupError, ValueError):
            continue
    return content.decode("cp1252", "replace"), "cp1252"
