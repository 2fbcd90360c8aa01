"""Utilities for processing files as DataFrame rows.

A *file DataFrame* has one row per file: a unique ``file_name``, and the file's payload in
one of three columns.

``path``
    the file's location on shared storage, for files of any size
``content``
    the raw bytes, for a directory captured as a table
``body``
    the decompressed text
"""

from __future__ import annotations

import gzip
import io
import tempfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ratebook import schemas
from ratebook.functions.names import file_stem
from ratebook.operators.partitioning import repartition_by_keys
from ratebook.scratch import materialize
from ratebook.session import LARGE_FILE_BYTES, CHUNK_BYTES, qualify_path
from ratebook.sources import storage
from ratebook.sources.tables import create_empty_df

GZIP_MAGIC = b"\x1f\x8b"
# Errors raised by corrupt gzip data. Storage errors are excluded: they fail the task, which Spark retries.
GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)

LISTING_SCHEMA = (
    "file_name STRING, modified_at TIMESTAMP, size_bytes BIGINT, path STRING"
)

RowProcessor = Callable[[dict], Iterable[tuple]]

_PAYLOAD_TYPES = {"path": "string", "content": "binary", "body": "string"}
_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 64

# The outer lambda reads the content from the row once; otherwise all of it would be copied for every block.
_SPLIT_BLOCKS_SQL = """explode(transform(array(content), whole -> transform(
    sequence(1, greatest(octet_length(whole), 1), {0}), start -> substring(whole, start, {0})))[0])"""


class NotGzipError(gzip.BadGzipFile):
    """The file does not start with the gzip magic bytes."""


@dataclass(frozen=True)
class _SpooledContent:
    """A large ``content`` value spooled to the executor's local disk."""

    path: str
    size: int

    def __len__(self) -> int:
        return self.size


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Return a snapshot of a directory listing as a file DataFrame.

    Spark's file sources skip empty files and names that start with ``_``. Both occur among downloads
    and must be accounted for, so they are included; only dotfiles are skipped.
    """
    folder = qualify_path(spark, folder)

    def list_directory(row: dict) -> Iterator[tuple]:
        for info in storage.iter_entries(row["folder"]):
            name = info.base_name
            if info.is_file and not name.startswith(".") and fnmatchcase(name, glob):
                yield name, info.mtime, info.size, storage.build_child_uri(folder, name)

    if not storage.is_folder(folder):
        return create_empty_df(spark, LISTING_SCHEMA)
    # Spark has no size estimate for RDD-backed rows, so it will not broadcast a large listing by mistake.
    folders = spark.createDataFrame(
        spark.sparkContext.parallelize([(folder,)], 1), "folder STRING"
    )
    return materialize(
        flat_map_rows(folders, list_directory, LISTING_SCHEMA).hint("rebalance")
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def with_lineage(files: DataFrame) -> DataFrame:
    """Add ``source``, the file key carried by every row loaded from a file, unless the column already exists."""
    if "source" in files.columns:
        return files
    file_key = F.when(is_compressed(files), file_stem("file_name")).otherwise(
        F.col("file_name")
    )
    return files.withColumn("source", file_key)


def get_payload_column(files: DataFrame, name: str) -> Column:
    """Return the named payload column, or a typed null if the DataFrame does not have it."""
    return (
        F.col(name) if name in files.columns else F.lit(None).cast(_PAYLOAD_TYPES[name])
    )


def is_compressed(files: DataFrame) -> Column:
    """Return whether a file is expected to be gzip: true except for decompressed text and ``.json`` names."""
    stored_name = F.coalesce(
        get_payload_column(files, "path"),
        F.when(get_payload_column(files, "content").isNotNull(), F.col("file_name")),
    )
    return F.coalesce(~stored_name.endswith(".json"), F.lit(False))


def flat_map_files(
    files: DataFrame, func: RowProcessor, schema: str, max_tasks: int | None = None
) -> DataFrame:
    """Distribute files across the cluster and apply ``func`` to each, for byte-level processing that SQL lacks.

    ``func`` receives the file's row, to pass to :func:`open_stored` or :func:`open_unzipped`. Inline payloads
    are sent to Python in blocks, so Python worker memory does not depend on file size.
    """
    inline_bytes = F.coalesce(
        get_payload_column(files, "body").cast("binary"),
        get_payload_column(files, "content"),
    )
    normalized = files.withColumns(
        {"content": inline_bytes, "path": get_payload_column(files, "path")}
    ).drop("body")
    if (
        max_tasks is None
        and "size_bytes" in files.columns
        and _PAYLOAD_TYPES.keys() & files.columns == {"path"}
    ):
        return flat_map_rows(_repartition_by_size(normalized), func, schema)
    return flat_map_rows(
        _split_into_blocks(
            repartition_by_keys(normalized, "file_name", max_tasks=max_tasks)
        ),
        func,
        schema,
        _reassemble_files,
    )


def _split_into_blocks(files: DataFrame) -> DataFrame:
    """Explode each file into consecutive rows, each with one block of ``content`` and the total ``_length``."""
    blocks = F.expr(_SPLIT_BLOCKS_SQL.format(CHUNK_BYTES.of(files.sparkSession)))
    return files.withColumn("_length", F.octet_length("content")).withColumn(
        "content", blocks
    )


def _reassemble_files(blocks: Iterator[dict]) -> Iterator[dict]:
    """Yield one row per file. Multi-block content is spooled to a temp file that exists until the next row is read."""
    for file in blocks:
        length = file.pop("_length")
        if length is None or len(file["content"]) == length:
            yield file
            continue
        with tempfile.NamedTemporaryFile(prefix="ratebook-") as spool:
            spool.write(file["content"])
            while spool.tell() < length:
                spool.write(next(blocks)["content"])
            spool.flush()
            yield file | {"content": _SpooledContent(spool.name, length)}


def _repartition_by_size(files: DataFrame) -> DataFrame:
    """Put each large file in its own partition, largest first, so that no task has to read two of them."""
    is_large = F.zeroifnull("size_bytes") > LARGE_FILE_BYTES.of(files.sparkSession)
    small_files = repartition_by_keys(files.where(~is_large), "file_name")
    if not (large_count := files.where(is_large).count()):
        return small_files
    partition_id = (
        F.row_number().over(Window.orderBy(F.desc("size_bytes"), "file_name")) - 1
    )
    large_files = (
        files.where(is_large)
        .withColumn("_place", partition_id)
        .repartitionById(large_count, "_place")
    )
    return large_files.drop("_place").union(small_files)


def open_stored(file: dict) -> BinaryIO:
    """Open a file row's raw bytes. A row with no payload reads as empty."""
    if file["content"] is None and file["path"] is not None:
        return storage.open_file(file["path"])
    if isinstance(file["content"], _SpooledContent):
        return open(file["content"].path, "rb")
    return io.BytesIO(file["content"] or b"")


@contextmanager
def open_unzipped(file: dict, may_be_plain: bool = False) -> Iterator[BinaryIO]:
    """Open a file row as a decompressed stream of all its gzip members. Corrupt data raises one of ``GZIP_ERRORS``."""
    with io.BufferedReader(open_stored(file), storage.COPY_BUFFER_BYTES) as raw_stream:
        if raw_stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC):
            with gzip.GzipFile(fileobj=raw_stream, mode="rb") as decompressed:
                yield decompressed
        elif may_be_plain:
            yield raw_stream
        else:
            raise NotGzipError(file["file_name"])


def flat_map_rows(
    df: DataFrame,
    func: RowProcessor,
    schema: str,
    combine_rows: Callable[[Iterator[dict]], Iterator[dict]] = iter,
) -> DataFrame:
    """Replace each row with the tuples that ``func`` yields, in Arrow batches of bounded size.

    ``combine_rows`` can merge consecutive rows of a partition before ``func`` is applied.
    """
    output_schema = schemas.parsed(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def to_batch(results: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*results)], schema=arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, size = [], 0
        for result in (
            result
            for row in combine_rows(_iter_row_dicts(batches))
            for result in func(row)
        ):
            results.append(result)
            size += _ROW_OVERHEAD_BYTES + sum(
                len(value) for value in result if isinstance(value, (str, bytes))
            )
            if size >= _BATCH_BYTES:
                yield to_batch(results)
                results, size = [], 0
        if results:
            yield to_batch(results)

    return df.mapInArrow(process_partition, output_schema)


def _iter_row_dicts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting each Arrow batch a few megabytes at a time."""
    for batch in batches:
        step = 1 + batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1)
        for start in range(0, batch.num_rows, step):
            yield from batch.slice(start, step).to_pylist()
