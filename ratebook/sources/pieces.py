"""Split documents into chunks that Spark can parse in parallel.

A price file is a single JSON object of up to many gigabytes, usually gzipped, which Spark's JSON reader would have
to hold as one row. Gzip is not splittable, so one task streams each file, but it only chunks the text.
The chunks are then shuffled, so that parsing, validating and exploding them is distributed across the cluster.
"""

from __future__ import annotations

import codecs
import math
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.operators.partitioning import repartition_by_keys
from ratebook.session import CHUNK_BYTES
from ratebook.sources.files import (
    GZIP_ERRORS,
    flat_map_files,
    is_compressed,
    open_unzipped,
    with_lineage,
)
from ratebook.sources.json_cuts import (
    JsonChunk,
    UnsplittableJsonError,
    split_json_object,
    starts_with_json_object,
)
from ratebook.sources.storage import blocks

BAD_GZIP = "bad_gzip"
# Validity unknown: a single row would be too large for Spark, or corruption hides the structure of a huge file.
UNSPLITTABLE = "uncuttable"

# Includes the fields of ``JsonChunk``. A small document is passed through unchanged as its own skeleton. A file that
# cannot be read to the end also gets a row with null ``text`` and the error status in ``fault``.
CHUNKS_SCHEMA = """file_name STRING, source STRING, piece INT,
    position BIGINT, text BINARY, depth INT, elsewhere ARRAY<STRING>, owner BIGINT, fault STRING"""

# An element is oversized if it is larger than this many chunks.
_CHUNKS_PER_ELEMENT = 2


def is_covered_by_other_chunks(key: Column | str) -> Column:
    """Return whether this chunk's elements of the array ``key`` are accounted for by other chunks."""
    return F.coalesce(F.array_contains("elsewhere", key), F.lit(False))


def split_documents(
    files: DataFrame, whole_elements: bool = False, each_value_once: bool = False
) -> DataFrame:
    """Split every file in a file DataFrame into chunks, repartitioned evenly across the cluster.

    With ``whole_elements``, a top-level element is split only if it would not fit in one row. For ``each_value_once``,
    see :func:`split_json_object`.
    """
    chunk_bytes = CHUNK_BYTES.of(files.sparkSession)
    files = with_lineage(files).withColumn("packed", is_compressed(files))
    max_element_bytes = (
        math.inf if whole_elements else _CHUNKS_PER_ELEMENT * chunk_bytes
    )
    split_file = partial(
        _split_file,
        piece_bytes=chunk_bytes,
        longest_element=max_element_bytes,
        each_value_once=each_value_once,
    )

    def split_into_chunks(df: DataFrame) -> DataFrame:
        return flat_map_files(df, split_file, CHUNKS_SCHEMA).withColumn(
            "text", F.col("text").cast("string")
        )

    if "body" not in files.columns:
        return repartition_by_keys(split_into_chunks(files), "file_name", "piece")

    has_small_body = F.coalesce(F.octet_length("body") <= chunk_bytes, F.lit(False))
    text = F.ltrim("body", F.lit(codecs.BOM_UTF8.decode()))
    small_documents = files.filter(has_small_body).select(
        "file_name", "source", F.lit(0).alias("piece"), text.alias("text")
    )
    chunks = split_into_chunks(files.filter(~has_small_body)).unionByName(
        small_documents, allowMissingColumns=True
    )
    return repartition_by_keys(chunks, "file_name", "piece")


def _split_file(file: dict, **options) -> Iterator[tuple]:
    identifiers = file["file_name"], file["source"]
    try:
        for index, chunk in enumerate(_pieces(file, **options)):
            yield *identifiers, index, *chunk, None
    except (*GZIP_ERRORS, UnsplittableJsonError) as error:
        yield *identifiers, -1, *[None] * len(JsonChunk._fields), (
            UNSPLITTABLE if isinstance(error, UnsplittableJsonError) else BAD_GZIP
        )


def _pieces(
    file: dict, piece_bytes: int, longest_element: float, each_value_once: bool
) -> Iterable[JsonChunk]:
    def read_blocks() -> Iterator[bytes]:
        with open_unzipped(file, may_be_plain=not file["packed"]) as stream:
            yield stream.read(piece_bytes).removeprefix(codecs.BOM_UTF8)
            yield from blocks(stream, piece_bytes)

    with closing(read_blocks()) as block_iter:
        first_block = next(block_iter)
        if next(block_iter, None) and (
            first_block.isspace() or starts_with_json_object(first_block)
        ):
            return split_json_object(read_blocks, longest_element, each_value_once)
        # The file fits in one block or does not start with a JSON object. Drain it anyway to verify its checksum.
        for _ in block_iter:
            pass
        return [JsonChunk(None, first_block, 0, ())]
