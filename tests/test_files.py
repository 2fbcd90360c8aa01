"""Tests for streaming binary file contents from a DataFrame to Python workers."""

from __future__ import annotations

import hashlib
import random
import sys

import pyarrow as pa

from ratebook.sources.files import flat_map_files, open_stored
from tests.support import assert_same_rows, create_df, collect_records, settings


def test_large_file_is_streamed_unchanged_with_bounded_memory(spark):
    def inspect_file(file: dict) -> list[tuple]:
        memory_bytes = sys.getsizeof(file["content"]) + pa.total_allocated_bytes()
        with open_stored(file) as stream:
            return [
                (
                    file["file_name"],
                    hashlib.file_digest(stream, "sha256").hexdigest(),
                    memory_bytes,
                )
            ]

    # Random bytes, with sizes at and around block boundaries.
    block_size = 1 << 18
    sizes = 0, 1, block_size, block_size + 1, 2 * block_size, 128 * block_size + 7
    files = [(str(size), random.Random(size).randbytes(size)) for size in sizes] + [
        ("none", None)
    ]
    conf = {
        "spark.ratebook.pieceBytes": str(block_size),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * block_size),
    }
    with settings(spark, conf):
        df = create_df(spark, "file_name STRING, content BINARY", files)
        result = flat_map_files(
            df,
            inspect_file,
            "file_name STRING, sha256 STRING, held BIGINT",
            max_tasks=1,
        ).toArrow()

    digests = [
        (name, hashlib.sha256(content or b"").hexdigest()) for name, content in files
    ]
    assert_same_rows(result.drop_columns("held"), digests)
    assert max(row["held"] for row in collect_records(result)) < max(sizes) / 2
