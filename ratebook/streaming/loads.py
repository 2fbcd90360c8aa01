"""Streaming ingestion jobs. Each micro-batch runs through the same code as a batch load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratebook.functions.names import ALLOWED_AMOUNTS, FILE_SUFFIXES
from ratebook.operators.ledger import bad_files
from ratebook.operators.toc import flatten_toc
from ratebook.plans.loads import ingest_allowed_amounts, ingest_in_network
from ratebook.plans.warehouse import Warehouse
from ratebook.sources.documents import read_toc
from ratebook.sources.tables import FolderTable
from ratebook.streaming.runs import start


def stream_toc(
    documents: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    stream_name: str = "toc",
) -> StreamingQuery:
    """Append streamed documents (``url``, ``body``) to the table of contents and report malformed ones.

    Loads are named by stream name and batch ID, which makes replays idempotent. A stream that restarts
    from scratch therefore needs a new ``stream_name``.
    """
    if not isinstance(warehouse.toc, FolderTable):
        raise ValueError(
            "Streaming the table of contents needs folder tables, which recognize a replayed batch."
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_toc = read_toc(
            _deduplicate_files(batch_df.select(F.col("url").alias("file_name"), "body"))
        )
        warehouse.toc.append(
            flatten_toc(parsed_toc.parts(), parsed_toc.fans_out),
            f"{stream_name}-{batch_id}",
        )
        warehouse.reject(
            "stream_toc", bad_files(parsed_toc.files), f"{stream_name}-{batch_id}"
        )

    return start(documents, stream_name, warehouse, write_batch, trigger_interval)


def stream_in_network(
    files: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of files into the rate and provider tables, recording each file's outcome in the ledger."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        ingest_in_network(_deduplicate_files(batch_df), warehouse)

    return start(files, "in_network", warehouse, write_batch, trigger_interval)


def stream_allowed_amounts(
    files: DataFrame,
    warehouse: Warehouse,
    insurer: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest the allowed-amount files in a stream, using the plans available when each micro-batch runs."""
    allowed_amount_files = files.filter(
        F.col("file_name").endswith(FILE_SUFFIXES[ALLOWED_AMOUNTS])
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        ingest_allowed_amounts(_deduplicate_files(batch_df), warehouse, insurer)

    return start(
        allowed_amount_files,
        "allowed_amounts",
        warehouse,
        write_batch,
        trigger_interval,
    )


def _deduplicate_files(batch_df: DataFrame) -> DataFrame:
    """Deduplicate a micro-batch by file name. A file modified between two listings appears twice."""
    duplicates_df = batch_df.groupBy("file_name").count().filter(F.col("count") > 1)
    return (
        batch_df if duplicates_df.isEmpty() else batch_df.dropDuplicates(["file_name"])
    )
