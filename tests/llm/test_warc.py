"""Test WARC archives and their derivatives. All records are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest
import zstandard

from airshed.llm.derivatives import build_derivatives, derive_records
from airshed.llm.warc import parse_record, read_records, write_records
from tests.llm.texts import make_prose
from tests.samples import make_df, collect_sorted, collect_dicts

PAGE = '<title>T &amp; U</title><meta name=k content=v><script>x</script><p>café <a HREF="/?a&amp;b">here</a><p>end'


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(block, number=1, warc_type="response", more=""):
    header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        "WARC-Date: 2026-03-10T12:00:00Z\r\n"
        f"WARC-Target-URI: http://example.org/{number}\r\n{more}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block


def make_http_response(body, headers="Content-Type: text/html"):
    return f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body


def collect_derived_records(spark, *sources):
    return collect_dicts(
        derive_records(
            make_df(spark, "record binary", [(source,) for source in sources]).coalesce(
                1
            )
        )
    )


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_round_trip_byte_for_byte(spark, tmp_path, compression):
    nested = b"\r\n\r\n".join([b"", record(b"inner"), record(b"inner"), b""])
    blocks = [b"", bytes(range(256)), b"\r\n\r\n", nested, b"long " * 1_000_000, b""]
    records = [record(block) for block in blocks]
    records_df = make_df(
        spark, "record binary", [(raw_record,) for raw_record in [*records, None]]
    ).coalesce(2)
    write_records(records_df, str(tmp_path / "archives"), compression)
    assert collect_sorted(
        read_records(spark, str(tmp_path / "archives")), "record"
    ) == sorted(records)


def test_truncated_record_does_not_affect_other_records(spark, tmp_path):
    members = [
        record(b"one"),
        record(b"x" * 90)[:-50],
        record(b"two"),
        record(b"x" * 900)[:-800],
        record(b"three"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(gzip.compress(member + b"\r\n\r\n") for member in members)
    )
    assert collect_sorted(read_records(spark, str(tmp_path)), "record") == sorted(
        members
    )


def test_derivatives_reference_source_and_preserve_headers_and_digests(spark):
    block = make_http_response(
        PAGE.encode(),
        "Content-Type: text/html\r\nSet-Cookie: a\r\nset-cookie: b,\r\n c",
    )
    source = record(
        block,
        more=f"WARC-Block-Digest: {sha1(block)}\r\nWARC-IP-Address: 192.0.2.1\r\n",
    )
    rows = collect_derived_records(spark, source, source)
    assert rows[:2] == rows[2:] and rows[0]["record_id"] != rows[1]["record_id"]

    conversion, metadata = (parse_record(row["record"]) for row in rows[:2])
    for derivative, warc_type in ((conversion, "conversion"), (metadata, "metadata")):
        assert dict(derivative.fields).items() >= {
            ("WARC-Type", warc_type),
            ("WARC-Refers-To", "<urn:test:1>"),
            ("WARC-Target-URI", "http://example.org/1"),
            ("WARC-Date", "2026-03-10T12:00:00Z"),
            ("WARC-Block-Digest", sha1(derivative.body)),
            ("Source-Block-Digest", sha1(block)),
            ("Source-Payload-Digest", sha1(PAGE.encode())),
        }
    assert conversion.body.decode() == "café here\nend"

    metadata_json = json.loads(metadata.body)
    assert metadata_json["warc_headers"] == [
        list(field) for field in parse_record(source).fields
    ]
    assert metadata_json["http"]["headers"] == [
        ["Content-Type", "text/html"],
        ["Set-Cookie", "a"],
        ["set-cookie", "b, c"],
    ]
    assert metadata_json["digests_verified"] == {"block": True, "payload": None}
    assert metadata_json["conversion"]["record_id"] == conversion.get("WARC-Record-ID")
    assert [metadata_json["payload"][name] for name in ("title", "meta")] == [
        "T & U",
        {"k": "v"},
    ]
    assert metadata_json["payload"]["links"] == [{"tag": "a", "url": "/?a&b"}]


def test_payload_decoding_is_browser_compatible(spark):
    text = "café €"
    content_type = "Content-Type: text/plain"
    compressed = gzip.compress(text.encode())
    chunked = b"3;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    blocks = [
        make_http_response(
            chunked,
            f"{content_type}\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip",
        ),
        make_http_response(
            text.encode(), f"{content_type}\r\nTransfer-Encoding: chunked"
        ),
        make_http_response(
            zlib.compress(text.encode()), f"{content_type}\r\nContent-Encoding: deflate"
        ),
        make_http_response(
            zlib.compress(text.encode(), wbits=-15),
            f"{content_type}\r\nContent-Encoding: deflate",
        ),
        make_http_response(
            zstandard.compress(text.encode()),
            f"{content_type}\r\nContent-Encoding: zstd",
        ),
        make_http_response(
            text.encode("cp1252"), f"{content_type}; charset=ISO-8859-1"
        ),
        make_http_response(text.encode("cp1252"), content_type),
        make_http_response(text.encode("utf-16"), f"{content_type}; charset=utf-8"),
        make_http_response(text.encode(), f"{content_type}; charset=no-such-thing"),
        make_http_response(
            f'<meta charset="iso-8859-15">{text}'.encode("iso-8859-15"), "Server: none"
        ),
    ]
    conversions = [
        row
        for row in collect_derived_records(spark, *map(record, blocks))
        if row["warc_type"] == "conversion"
    ]
    assert [parse_record(row["record"]).body.decode() for row in conversions] == [
        text
    ] * len(blocks)


@pytest.mark.parametrize(
    ("coding", "compress"), [("gzip", gzip.compress), ("zstd", zstandard.compress)]
)
def test_compressed_payload_is_never_partially_converted(spark, coding, compress):
    parts = [make_prose(60_000, 1).encode(), b"", b" the end"]
    first_frame = compress(parts[0])
    stream = b"".join(map(compress, parts))
    # Synthetic corruption: streams that are truncated or have trailing garbage.
    corrupt_streams = [
        first_frame[:-100],
        stream[:-1],
        stream[: len(first_frame) + 2],
        stream + b"not a frame",
    ]
    headers = f"Content-Type: text/plain\r\nContent-Encoding: {coding}"
    rows = collect_derived_records(
        spark,
        *(
            record(make_http_response(body, headers))
            for body in [stream, stream + bytes(9), *corrupt_streams]
        ),
    )
    conversions = [
        parse_record(row["record"]).body
        for row in rows
        if row["warc_type"] == "conversion"
    ]
    assert list(map(sha1, conversions)) == [sha1(b"".join(parts))] * 2
    assert [row["problem"] for row in rows if row["warc_type"] == "metadata"] == [
        None
    ] * 2 + ["undecodable"] * 4


def test_emits_rows_for_every_response_and_corrupt_record(spark):
    rows = collect_derived_records(
        spark,
        record(b"GET / HTTP/1.1\r\n\r\n", 0, "request"),
        record(make_http_response(b"\x89PNG", "Content-Type: image/png"), 1),
        record(
            make_http_response(b""),
            2,
            more=f"WARC-Payload-Digest: {sha1(b'other')}\r\n",
        ),
        record(
            make_http_response(
                b"not gzip", "Content-Type: text/html\r\nContent-Encoding: gzip"
            ),
            3,
        ),
        record(make_http_response(b"cut short"), 4)[:-3],
        b"junk",
        None,
    )
    assert [(row["refers_to"], row["warc_type"], row["problem"]) for row in rows] == [
        ("<urn:test:1>", "metadata", None),
        ("<urn:test:2>", "conversion", "digest_mismatch"),
        ("<urn:test:2>", "metadata", "digest_mismatch"),
        ("<urn:test:3>", "metadata", "undecodable"),
        ("<urn:test:4>", None, "unreadable"),
        *[(None, None, "unreadable")] * 2,
    ]


def test_derivatives_are_written_to_separate_archives(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(
            record(make_http_response(PAGE.encode()), n) + b"\r\n\r\n" for n in range(3)
        )
    )
    index = build_derivatives(
        spark, str(tmp_path / "crawl.warc"), str(tmp_path / "out")
    )
    for warc_type in ("metadata", "conversion"):
        stored = map(
            parse_record,
            collect_sorted(
                read_records(spark, str(tmp_path / "out" / warc_type)), "record"
            ),
        )
        indexed = collect_sorted(
            index.filter(index.warc_type == warc_type), "record_id", "block_digest"
        )
        assert (
            sorted(
                (derivative.get("WARC-Record-ID"), sha1(derivative.body))
                for derivative in stored
            )
            == indexed
            and len(indexed) == 3
        )
