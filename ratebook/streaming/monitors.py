"""Stateful streaming queries that monitor download and load progress.

Input can arrive arbitrarily late, so none of the queries sets a watermark. The state store holds one small
entry per file, log entry or hour, and is partitioned across the cluster by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratebook.functions.names import file_kind
from ratebook.operators.ledger import COMPLETED, FAILED, STARTED, get_completed_sources
from ratebook.operators.selection import filter_price_file_urls, with_file_names
from ratebook.plans.warehouse import Warehouse
from ratebook.sources.tables import FolderTable, KeyedTable
from ratebook.streaming.runs import start_stateful

DOWNLOAD_QUEUE_SCHEMA = "kind STRING, remote_name STRING, file_name STRING"
FILE_STATES_SCHEMA = """
    fn STRING, kind STRING, status STRING, error STRING, logged_at TIMESTAMP,
    attempts BIGINT, failures BIGINT, completed_at TIMESTAMP"""
HOURLY_ARRIVALS_SCHEMA = "kind STRING, hour_start TIMESTAMP, files BIGINT, empty_files BIGINT, total_bytes BIGINT"


def download_queue(warehouse: Warehouse) -> FolderTable:
    return FolderTable(
        warehouse.spark, warehouse.path("download_queue"), DOWNLOAD_QUEUE_SCHEMA
    )


def file_states(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse.spark, warehouse.path("file_states"), FILE_STATES_SCHEMA, ["fn"]
    )


def hourly_arrivals(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse.spark,
        warehouse.path("hourly_arrivals"),
        HOURLY_ARRIVALS_SCHEMA,
        ["kind", "hour_start"],
    )


def stream_download_queue(
    toc: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each price file to :func:`download_queue` when it is first listed, unless it is already loaded."""
    listings_df = with_file_names(filter_price_file_urls(toc)).select(
        "kind", "remote_name", "file_name", "source"
    )
    deduplicated_df = listings_df.dropDuplicates(["kind", "remote_name"])
    queue = download_queue(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        queue.append(
            batch_df.join(
                get_completed_sources(warehouse.ledger.read()), "source", "left_anti"
            ),
            f"batch-{batch_id}",
        )

    return start_stateful(
        deduplicated_df, "download_queue", warehouse, write_batch, every
    )


def stream_file_states(
    entries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each file's latest ledger entry and its attempt and failure counts into :func:`file_states`."""
    status = F.col("status")
    latest_entry = F.max(F.struct("logged_at", "entry_id", "kind", "status", "error"))
    states_df = (
        entries.dropDuplicates(["entry_id"])
        .groupBy("fn")
        .agg(
            *(
                latest_entry[name].alias(name)
                for name in ("kind", "status", "error", "logged_at")
            ),
            F.count_if(status == STARTED).alias("attempts"),
            F.count_if(status == FAILED).alias("failures"),
            F.min(F.when(status == COMPLETED, F.col("logged_at"))).alias(
                "completed_at"
            ),
        )
    )
    return start_stateful(
        states_df, "file_states", warehouse, file_states(warehouse).upsert, every
    )


def stream_arrivals(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert landed file counts and byte totals per file kind and UTC hour into :func:`hourly_arrivals`."""
    hour_start = F.timestamp_seconds(
        F.floor(F.unix_seconds("modified_at") / 3600) * 3600
    )
    arrivals_df = files.select("file_name", "modified_at", "size_bytes").distinct()
    totals_df = arrivals_df.groupBy(
        file_kind(F.col("file_name")).alias("kind"), hour_start.alias("hour_start")
    ).agg(
        F.count("*").alias("files"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.sum("size_bytes").alias("total_bytes"),
    )
    return start_stateful(
        totals_df,
        "hourly_arrivals",
        warehouse,
        hourly_arrivals(warehouse).upsert,
        every,
    )
