"""Derive metadata and plain-text records from WARC response records.

Each derived record references its response in ``WARC-Refers-To`` and copies that record's URI and date. Its own id is
computed deterministically from the response, so a retried task writes identical bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ratebook.llm.batches import (
    arrow_schema,
    rows_to_batches,
    chunk_rows_by_size,
    named,
    iter_rows,
)
from ratebook.llm.html_tree import parse_html
from ratebook.llm.warc_records import (
    MalformedRecordError,
    Message,
    decode_body,
    has_digest_mismatch,
    compute_sha1_digest,
    parse_record,
    parse_response,
    serialize_record,
    split_archive,
)
from ratebook.operators.partitioning import repartition_by_keys
from ratebook.session import qualify_path
from ratebook.sources import storage

RECORDS_SCHEMA = "path STRING, position BIGINT, record BINARY"
DERIVATIVES_SCHEMA = """record_type STRING, record_id STRING, refers_to STRING, target_uri STRING, date STRING,
    source_payload_digest STRING, block_digest STRING, record BINARY, problem STRING"""

_HTML_TYPES = ("text/html", "application/xhtml+xml")


def read_archives(files: DataFrame, path_column: str = "path") -> DataFrame:
    """Read the plain or ``.gz`` WARC files in ``path_column`` into ``path``, ``position`` and ``record`` rows.

    Each file is streamed by a single task, one record at a time. A truncated file ends with a null record.
    """
    schema = arrow_schema(RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (row["path"] for row in iter_rows(batches, "path"))
        rows = (
            dict(zip(schema.names, (uri, *entry)))
            for uri in paths
            for entry in enumerate(_read_records(uri))
        )
        return rows_to_batches(rows, schema, "record")

    return repartition_by_keys(
        files.select(named(path_column).alias("path")).dropna(), "path"
    ).mapInArrow(read_partition, RECORDS_SCHEMA)


def build_derivatives(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Build a ``metadata`` record per response, plus a ``conversion`` record for HTML or plain text, without a shuffle.

    The metadata is JSON containing the source's WARC and HTTP headers in order, its digests and, for HTML, the title,
    meta tags and links. The conversion contains all visible text, one block per line.

    Non-response records are skipped. A record that is null, malformed or fails its block digest check produces a single
    ``rejected`` row with the error in ``problem``. Records are not deduplicated, empty input returns no rows, and
    other columns are ignored.
    """
    schema = arrow_schema(DERIVATIVES_SCHEMA)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            derived
            for row in iter_rows(batches, "record")
            for derived in derive_records(row["record"] or b"")
        )
        return rows_to_batches(rows, schema, "record")

    return records.select(
        named(record_column).cast("binary").alias("record")
    ).mapInArrow(process_partition, DERIVATIVES_SCHEMA)


def write_archives(
    records: DataFrame,
    folder: str,
    suffix: str = "warc.gz",
    file_bytes: int = 128 << 20,
) -> int:
    """Write each non-null value of the ``record`` column as a gzip member and return the record count.

    Files are named by content hash, so retrying a task on the same rows is idempotent. Byte-identical files are
    deduplicated.
    """
    folder = qualify_path(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            {"member": gzip.compress(row["record"], 6, mtime=0)}
            for row in iter_rows(batches, "record")
        )
        for chunk in chunk_rows_by_size(members, "member", file_bytes):
            content = b"".join(row["member"] for row in chunk)
            storage.save_atomically(
                io.BytesIO(content),
                folder,
                f"{hashlib.sha256(content).hexdigest()[:32]}.{suffix}",
            )
            yield pa.record_batch({"records": [len(chunk)]})

    return (
        records.select("record")
        .dropna()
        .mapInArrow(write_partition, "records BIGINT")
        .groupBy()
        .sum()
        .first()[0]
        or 0
    )


def derive_records(data: bytes) -> list[dict]:
    """Return the :func:`build_derivatives` rows for a single record."""
    lineage = {}
    try:
        source = parse_record(data)
        if (source.get("WARC-Type") or "").lower() != "response":
            return []
        lineage = {
            "refers_to": source.get("WARC-Record-ID"),
            "target_uri": source.get("WARC-Target-URI"),
            "date": source.get("WARC-Date"),
        }
        return _derive_from_response(source, lineage)
    except MalformedRecordError as error:
        return [
            {
                **lineage,
                "record_type": "rejected",
                "record": None,
                "problem": str(error),
            }
        ]


def _derive_from_response(source: Message, lineage: dict) -> list[dict]:
    if not (lineage["refers_to"] and lineage["date"]):
        raise MalformedRecordError("the record has no id or no date")
    if has_digest_mismatch(source.get("WARC-Block-Digest"), source.body):
        raise MalformedRecordError("the block does not match its digest")
    response = parse_response(source.body)
    payload_digest = source.get("WARC-Payload-Digest") or compute_sha1_digest(
        response.body
    )
    metadata = {
        "WARC-Headers": source.fields,
        "Block-Digest": source.get("WARC-Block-Digest")
        or compute_sha1_digest(source.body),
        "HTTP-Status-Line": response.first_line,
        "HTTP-Headers": response.fields,
        "Payload-Digest": payload_digest,
        "Payload-Length": len(response.body),
    }

    text = None
    media_type = (response.get("Content-Type") or "").partition(";")[0].strip().lower()
    if media_type in _HTML_TYPES:
        page = parse_html(decode_body(response))
        metadata["HTML"] = {
            "Title": page.title,
            "Metas": page.metas,
            "Links": page.links,
        }
        text = "\n".join(block.text for block in page.body.blocks())
    elif media_type == "text/plain":
        text = decode_body(response)

    lineage = {**lineage, "source_payload_digest": payload_digest}
    rows = [
        _build_derived_record(
            "metadata",
            "application/json",
            json.dumps(metadata, ensure_ascii=False),
            lineage,
        )
    ]
    if text is not None:
        rows.append(
            _build_derived_record(
                "conversion", "text/plain; charset=utf-8", text, lineage
            )
        )
    return rows


def _build_derived_record(
    record_type: str, content_type: str, content: str, lineage: dict
) -> dict:
    block = content.encode(errors="replace")
    block_digest = compute_sha1_digest(block)
    record_key = f"{lineage['refers_to']} {record_type} {block_digest}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
    fields = [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Refers-To", lineage["refers_to"]),
        ("WARC-Target-URI", lineage["target_uri"]),
        ("WARC-Date", lineage["date"]),
        ("WARC-Block-Digest", block_digest),
        ("WARC-Source-Payload-Digest", lineage["source_payload_digest"]),
        ("Content-Type", content_type),
    ]
    derived_values = {
        "record_id": record_id,
        "block_digest": block_digest,
        "record": serialize_record(fields, block),
    }
    return {"record_type": record_type, **lineage, **derived_values}


def _read_records(uri: str) -> Iterator[bytes | None]:
    with storage.open_file(uri) as stream:
        try:
            yield from split_archive(
                gzip.open(stream) if uri.endswith(".gz") else io.BufferedReader(stream)
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield None
