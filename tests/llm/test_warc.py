"""All records are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from email.parser import BytesHeaderParser

import pytest
from pyspark.sql import functions as F

from ratebook.llm.warc import (
    build_derivatives,
    derive_records,
    read_archives,
    write_archives,
)
from tests.llm.support import get_executed_plan, generate_text
from tests.support import create_df, collect_records

PAGE = "<title>Café</title><meta name=robots content=all><script>x</script><p>Crème &amp; <a href='/b'>more</a><p>End"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_response_record(
    body: bytes = PAGE.encode(),
    http_headers: str = "Content-Type: text/html",
    kind: str = "response",
) -> bytes:
    block = (
        f"HTTP/1.1 200 OK\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n{http_headers}\r\n\r\n".encode()
        + body
    )
    warc_header = (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:example:{zlib.crc32(block)}>\r\n"
        f"WARC-Date: 2024-01-02T03:04:05Z\r\nWARC-Target-URI: http://example.org/é\r\nX-Note: folded\r\n\tline\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_warc_record(record: bytes) -> tuple:
    raw_headers, _, rest = record.removeprefix(b"WARC/1.1\r\n").partition(b"\r\n\r\n")
    headers = BytesHeaderParser().parsebytes(raw_headers)
    assert rest[int(headers["Content-Length"]) :] == b"\r\n\r\n" and headers[
        "WARC-Block-Digest"
    ] == sha1(rest[:-4])
    return headers, rest[:-4].decode()


def test_derivatives_reference_source_and_preserve_headers_and_digests():
    (metadata, metadata_json), (conversion, text) = (
        parse_warc_record(row["record"])
        for row in derive_records(build_response_record())
    )
    metadata_payload = json.loads(metadata_json)
    source = dict(metadata_payload["WARC-Headers"])
    assert (metadata["WARC-Type"], conversion["WARC-Type"], text) == (
        "metadata",
        "conversion",
        "Crème & more\nEnd",
    )
    assert (
        metadata["WARC-Refers-To"]
        == conversion["WARC-Refers-To"]
        == source["WARC-Record-ID"]
    )
    assert (
        len({headers["WARC-Record-ID"] for headers in (metadata, conversion, source)})
        == 3
    )
    assert (
        conversion["WARC-Date"] == source["WARC-Date"]
        and source["X-Note"] == "folded line"
    )
    assert (
        conversion["WARC-Source-Payload-Digest"]
        == metadata_payload["Payload-Digest"]
        == sha1(PAGE.encode())
    )
    assert metadata_payload["HTTP-Headers"][:2] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
    ]
    meta_tags = [{"name": "robots", "content": "all"}]
    assert metadata_payload["HTML"] == {
        "Title": "Café",
        "Metas": meta_tags,
        "Links": [["a", "/b"]],
    }
    assert derive_records(build_response_record()) == derive_records(
        build_response_record()
    )


@pytest.mark.parametrize(
    ("body", "http"),
    [
        ("Crème".encode("latin-1"), "; charset=ISO-8859-1"),
        ("<meta charset='cp1252'>Crème".encode("cp1252"), ""),
        ("Crème".encode(), "; charset=no-such-thing"),
        (gzip.compress("Crème".encode()), "\r\nContent-Encoding: gzip"),
        (zlib.compress("Crème".encode()), "\r\nContent-Encoding: deflate"),
        (
            b"3\r\nCr\xc3\r\n3;x\r\n\xa8me\r\n0\r\n\r\n",
            "\r\nTransfer-Encoding: chunked",
        ),
        ("Crème\n".encode(), "\r\nTransfer-Encoding: chunked"),
    ],
    ids=range(7),
)
def test_decodes_charset_content_and_transfer_encodings(body, http):
    assert (
        parse_warc_record(
            derive_records(
                build_response_record(body, f"Content-Type: text/html{http}")
            )[1]["record"]
        )[1]
        == "Crème"
    )


def test_build_derivatives_handles_edge_case_records(spark):
    cases = [
        (build_response_record(b""), ["metadata", "conversion"]),
        (
            build_response_record(
                generate_text(1, 500_000).encode(), "Content-Type: text/plain"
            ),
            ["metadata", "conversion"],
        ),
        (build_response_record(b"\x89PNG", "Content-Type: image/png"), ["metadata"]),
        (build_response_record(kind="request"), []),
        (
            build_response_record(
                b"no gzip", "Content-Type: text/html\r\nContent-Encoding: gzip"
            ),
            ["rejected"],
        ),
        *(
            (corrupt_record, ["rejected"])
            for corrupt_record in (
                None,
                b"",
                build_response_record()[:-20],
                build_response_record().replace(b"End", b"end"),
            )
        ),
    ]
    records_df = create_df(
        spark, "record BINARY", [(record,) for record, _ in cases * 2]
    ).withColumn("problem", F.lit(1))
    result_df = build_derivatives(records_df)
    rows = collect_records(result_df)
    assert [row["record_type"] for row in rows] == [
        record_type for _, expected_types in cases * 2 for record_type in expected_types
    ]
    assert all((row["record"] is None) == bool(row["problem"]) for row in rows)
    assert parse_warc_record(rows[3]["record"])[1] == generate_text(1, 500_000)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and build_derivatives(records_df.limit(0)).count() == 0
    )


def test_archives_round_trip_and_corrupt_file_is_reported(spark, tmp_path):
    originals = [
        build_response_record(f"WARC/1.0\r\n\r\n{generate_text(seed)}".encode())
        for seed in range(20)
    ]
    records_df = create_df(
        spark, "record BINARY", [(record,) for record in originals]
    ).coalesce(2)
    assert [
        write_archives(records_df, str(tmp_path), file_bytes=3000) for _ in range(2)
    ] == [20, 20]
    (tmp_path / "plain.warc").write_bytes(b"noise\r\n" + build_response_record())
    (tmp_path / "broken.warc.gz").write_bytes(
        gzip.compress(build_response_record())[:60]
    )
    rows = collect_records(
        read_archives(
            create_df(
                spark, "path STRING", [(str(path),) for path in tmp_path.iterdir()]
            )
        )
    )
    assert sorted(row["record"] or b"" for row in rows) == sorted(
        [b"", build_response_record(), *originals]
    )
