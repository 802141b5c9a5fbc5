"""Derive a metadata record and a plain-text conversion record from each WARC response.

Both reference the response by record id and carry its target URI, date and digests. The metadata also preserves all
source WARC and HTTP headers in order. New ids are derived deterministically from the source id, so a retried task
writes identical bytes. Records are converted independently, without a shuffle.
"""

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airshed.llm import payloads
from airshed.llm.batches import map_chunks
from airshed.llm.markup import (
    BLOCK_TAGS,
    parse_attributes,
    block_text,
    iter_html_tokens,
)
from airshed.llm.warc import (
    Message,
    digest,
    digest_matches,
    parse_record,
    read_records,
    write_records,
)
from airshed.sources.storage import stage

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "link": "href",
    "img": "src",
}
_HTTP_STATUS_PATTERN = re.compile(r"\AHTTP/\S+ +([0-9]{3})\b")

_DERIVATIVE_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "content_length": pa.int64(),
        "block_digest": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def _parse_html(html: str) -> tuple[str, dict]:
    """Extract the visible text (one block per line) and the page's title, named meta tags and links."""
    blocks = [[]]
    title = None
    meta_tags = {}
    links = []
    for (
        text,
        hidden_tag,
        hidden_text,
        closing_slash,
        tag,
        raw_attrs,
    ) in iter_html_tokens(html):
        if text:
            blocks[-1].append(text)
        if tag:
            tag = tag.lower()
            if tag in BLOCK_TAGS or tag == "br":
                if blocks[-1]:
                    blocks.append([])
            elif tag in _LINK_ATTRIBUTES and not closing_slash:
                if url := parse_attributes(raw_attrs).get(_LINK_ATTRIBUTES[tag]):
                    links.append({"tag": tag, "url": url})
            elif tag == "meta":
                attrs = parse_attributes(raw_attrs)
                if name := attrs.get("name") or attrs.get("property"):
                    meta_tags.setdefault(name, attrs.get("content", ""))
        elif hidden_tag and title is None and hidden_tag.lower() == "title":
            title = block_text([hidden_text])
    return "\n".join(filter(None, map(block_text, blocks))), {
        "title": title,
        "meta": meta_tags,
        "links": links,
    }


def _parse_payload(payload: bytes, response: Message) -> tuple[str | None, dict]:
    """Return the payload's plain text (None for non-text payloads) and its metadata."""
    content_type = response.get("Content-Type") or ""
    media_type = content_type.partition(";")[0].strip().lower()
    if not media_type and payload.lstrip().startswith(b"<"):
        media_type = "text/html"
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None, {"media_type": media_type or None}
    text, charset = payloads.decode_text(
        payloads.decompress_payload(payload, response.get("Content-Encoding")),
        content_type,
    )
    text, html_metadata = _parse_html(text) if media_type in _HTML_TYPES else (text, {})
    return text, {"media_type": media_type, "charset": charset, **html_metadata}


@dataclass
class _Provenance:
    """Source record fields copied to every derived record."""

    refers_to: str
    target_uri: str | None
    date: str | None
    source_block_digest: str
    source_payload_digest: str
    problem: str | None

    def derive(self, warc_type: str, content_type: str, content: str) -> dict:
        """Build a derived WARC record and return its output row."""
        block = content.encode(errors="replace")
        uuid_name = f"{warc_type} {self.refers_to} {self.source_block_digest}"
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
        block_digest = digest(block)
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Refers-To": self.refers_to,
            "WARC-Target-URI": self.target_uri,
            "WARC-Date": self.date,
            "WARC-Block-Digest": block_digest,
            "Source-Block-Digest": self.source_block_digest,
            "Source-Payload-Digest": self.source_payload_digest,
            "Content-Type": content_type,
            "Content-Length": str(len(block)),
        }
        record = Message(
            "WARC/1.1",
            [header for header in headers.items() if header[1] is not None],
            block,
        )
        derived_fields = {
            "warc_type": warc_type,
            "record_id": record_id,
            "block_digest": block_digest,
        }
        return {
            **vars(self),
            **derived_fields,
            "content_length": len(block),
            "record": bytes(record),
        }


def _iter_derivatives(source: Message) -> Iterator[dict]:
    # A non-HTTP response has no nested HTTP message, so its WARC headers describe the payload.
    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else source
    payload = payloads.extract_entity_body(response)
    block_digest = source.get("WARC-Block-Digest")
    payload_digest = source.get("WARC-Payload-Digest")
    # Crawlers differ on whether the payload digest is computed before or after decoding chunked transfer encoding.
    digest_checks = {
        "block": digest_matches(block_digest, source.body),
        "payload": digest_matches(payload_digest, payload)
        or digest_matches(payload_digest, response.body),
    }
    problem = "digest_mismatch" if False in digest_checks.values() else None
    try:
        text, payload_metadata = _parse_payload(payload, response)
    except payloads.PayloadDecodeError as error:
        text, payload_metadata, problem = (
            None,
            {"error": str(error)},
            problem or "undecodable",
        )

    provenance = _Provenance(
        source.get("WARC-Record-ID"),
        source.get("WARC-Target-URI"),
        source.get("WARC-Date"),
        block_digest or digest(source.body),
        payload_digest or digest(payload),
        problem,
    )
    metadata = {"warc_headers": source.fields, "digests_verified": digest_checks}
    metadata["payload"] = {"length": len(payload), **payload_metadata}
    if is_http:
        status = next(map(int, _HTTP_STATUS_PATTERN.findall(response.first_line)), None)
        metadata["http"] = {
            "line": response.first_line,
            "status": status,
            "headers": response.fields,
        }
    if text is not None:
        conversion = provenance.derive("conversion", "text/plain; charset=utf-8", text)
        metadata["conversion"] = {
            name: conversion[name] for name in ("record_id", "block_digest")
        }
        yield conversion
    yield provenance.derive("metadata", "application/json", json.dumps(metadata))


def _derive_batch(chunk: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for raw_record in chunk["text"].to_pylist():
        source = parse_record(raw_record)
        if source is None or not source.get("WARC-Record-ID"):
            malformed = Message.parse(raw_record or b"")
            recovered = {
                "refers_to": malformed.get("WARC-Record-ID"),
                "target_uri": malformed.get("WARC-Target-URI"),
            }
            rows.append({**recovered, "problem": "unreadable"})
        elif (source.get("WARC-Type") or "").lower() == "response":
            rows += _iter_derivatives(source)
    return pa.RecordBatch.from_pylist(rows, _DERIVATIVE_SCHEMA)


def derive_records(records: DataFrame) -> DataFrame:
    """Return one row per derivative of each input `record`, with the new `record` and its main fields as columns.

    Every response produces a `metadata` record. HTML and plain-text responses, even empty ones, also produce a
    `conversion`. Other record types are skipped. Missing source digests are computed. `problem` is null or one of:

    - `digest_mismatch`: the source bytes do not match their digests. The derivatives keep the declared digests.
    - `undecodable`: the payload cannot be decompressed, so there is no conversion.
    - `unreadable`: the record is null, truncated or missing an id. It produces one row with a null type and record.

    Duplicate records produce duplicate derivatives. Other input columns are ignored.
    """
    return map_chunks(
        records.select(col("record").cast("binary").alias("text")),
        _derive_batch,
        _DERIVATIVE_SCHEMA,
    )


def build_derivatives(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write the archives' derivatives to `<output_path>/metadata` and `<output_path>/conversion` and return an index.

    The index is the output of `derive_records` without the `record` column. Neither directory may already exist.
    """
    derived_df = stage(derive_records(read_records(spark, input_path)))
    for warc_type in ("metadata", "conversion"):
        write_records(
            derived_df.filter(col("warc_type") == warc_type),
            f"{output_path}/{warc_type}",
        )
    return derived_df.drop("record")
