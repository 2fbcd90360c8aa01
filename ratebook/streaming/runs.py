"""Streaming sources and helpers for starting queries that resume from checkpoints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratebook.functions.names import FILE_SUFFIXES
from ratebook.plans.warehouse import Warehouse
from ratebook.scratch import materialize, new_scratch_path
from ratebook.session import qualify_path
from ratebook.sources import storage
from ratebook.sources.files import LISTING_SCHEMA, list_files

BatchWriter = Callable[[DataFrame, int], object]

# Spark's file source ignores files more than maxFileAge (default: seven days) older than the newest file.
_MAX_FILE_AGE = "100000d"
_ARRIVALS = "arrivals"


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an append-only Parquet folder or a single Parquet file as a stream, regardless of file age."""
    path = qualify_path(spark, path)
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts folders and globs, so match a single file with a glob pattern.
    pattern = (
        storage.literal(path)
        if storage.is_folder(path)
        else f"{storage.literal(path[:-1])}[{path[-1]}]"
    )
    return reader.parquet(pattern)


def stream_landing(warehouse: Warehouse, kind: str | None = None) -> DataFrame:
    """Return a streaming DataFrame of file paths in the landing folder, optionally filtered by ``kind``.

    Spark's file source skips empty files and names starting with ``_``, and emits each name only once. This
    function instead refreshes the arrivals log with :func:`record_arrivals` and streams that log. For
    long-running queries, use :func:`watch_landing` to keep the log up to date.
    """
    record_arrivals(warehouse)
    files = stream_table(warehouse.spark, warehouse.path(_ARRIVALS), LISTING_SCHEMA)
    return (
        files
        if kind is None
        else files.filter(F.col("file_name").endswith(FILE_SUFFIXES[kind]))
    )


def record_arrivals(warehouse: Warehouse) -> None:
    """Append new or modified landing files to the arrivals log, including any missed by an interrupted call."""
    log_path = warehouse.path(_ARRIVALS)
    arrivals_df = list_files(warehouse.spark, warehouse.landing_folder)
    if storage.is_folder(log_path):
        logged_df = warehouse.spark.read.schema(LISTING_SCHEMA).parquet(
            storage.literal(log_path)
        )
        arrivals_df = materialize(arrivals_df.subtract(logged_df))
        if arrivals_df.isEmpty():
            return
    arrivals_df.write.mode("append").parquet(log_path)


def watch_landing(warehouse: Warehouse, every: str) -> StreamingQuery:
    """Call :func:`record_arrivals` periodically. Start one watcher per warehouse, after its downstream queries."""
    ticks_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = ticks_df.writeStream.foreachBatch(
        lambda *_: record_arrivals(warehouse)
    ).trigger(processingTime=every)
    return writer.option(
        "checkpointLocation", new_scratch_path(warehouse.spark, "ticks")
    ).start()


def start(
    stream_df: DataFrame,
    stream_name: str,
    warehouse: Warehouse,
    write_batch: BatchWriter,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the warehouse, so it resumes on restart.

    ``every`` is the trigger interval, such as ``"10 minutes"``. If it is None, the query processes all available
    input and stops. ``write_batch`` must be idempotent because a batch may be replayed.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", warehouse.path(f"streams/{stream_name}")
    ).start()


def start_stateful(
    stream_df: DataFrame,
    stream_name: str,
    warehouse: Warehouse,
    write_batch: BatchWriter,
    every: str | None,
) -> StreamingQuery:
    """Start a stateful query in update mode via :func:`start`; ``write_batch`` receives new and changed rows.

    Spark only updates state for the part of a batch that is evaluated, so every batch is fully materialized,
    even a replayed one that ``write_batch`` will skip.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(materialize(batch_df), batch_id)

    return start(
        stream_df, stream_name, warehouse, materialize_and_write, every, "update"
    )
