"""Streaming queries that process all available data in a dataset and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebook.queries import sql_fragments as sql
from ratebook.queries.dataset import (
    INSURER,
    stringify_array_columns,
    create_warehouse,
    read_stream,
)
from ratebook.streaming import loads, monitors


def stream_toc_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append tables of contents to the plan and file table as they are published."""
    warehouse = create_warehouse(spark, data_dir)
    loads.stream_toc(
        read_stream(spark, data_dir, "toc_documents"), warehouse
    ).awaitTermination()
    return warehouse.toc.read()


STREAM_TOC_INGEST_SQL = f"SELECT * EXCLUDE (url) FROM ({sql.TOC_ROWS})"


def stream_in_network_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in-network files into the rate and provider tables as they arrive."""
    warehouse = create_warehouse(spark, data_dir)
    loads.stream_in_network(
        read_stream(spark, data_dir, "in_network_documents"), warehouse
    ).awaitTermination()
    return warehouse.rates.read()


STREAM_IN_NETWORK_INGEST_SQL = sql.RATE_ROWS


def stream_allowed_amount_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load allowed-amount files as they arrive, enriched with plan metadata from the stored table of contents."""
    warehouse = create_warehouse(spark, data_dir, "stored_toc")
    loads.stream_allowed_amounts(
        read_stream(spark, data_dir, "landing_files"), warehouse, INSURER
    ).awaitTermination()
    return stringify_array_columns(warehouse.amounts.read())


def stream_download_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each newly listed price file for download exactly once."""
    warehouse = create_warehouse(spark, data_dir, "ingest_ledger")
    monitors.stream_download_queue(
        read_stream(spark, data_dir, "stored_toc"), warehouse
    ).awaitTermination()
    return monitors.download_queue(warehouse).read()


STREAM_DOWNLOAD_QUEUE_SQL = f"""
    SELECT DISTINCT kind, remote_name, file_name FROM ({sql.LISTINGS})
    WHERE kind <> 'other' AND source NOT IN ({sql.COMPLETED})"""


def stream_ledger_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each file's latest load state from the ledger, handling late and duplicate entries."""
    warehouse = create_warehouse(spark, data_dir)
    monitors.stream_file_states(
        read_stream(spark, data_dir, "ingest_ledger"), warehouse
    ).awaitTermination()
    return monitors.file_states(warehouse).read()


STREAM_LEDGER_STATE_SQL = """
    SELECT fn, kind, status, error, timezone('UTC', entries.logged_at) AS logged_at,
           count(*) FILTER (status = 'started') OVER file AS attempts,
           count(*) FILTER (status = 'failed') OVER file AS failures,
           timezone('UTC', min(entries.logged_at) FILTER (status = 'completed') OVER file) AS completed_at
    FROM (SELECT DISTINCT * FROM ingest_ledger) entries WINDOW file AS (PARTITION BY fn)
    QUALIFY row_number() OVER (file ORDER BY entries.logged_at DESC, entry_id DESC) = 1"""


def stream_landing_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track download progress by counting landed files, bytes and empty files per hour and file kind."""
    warehouse = create_warehouse(spark, data_dir)
    monitors.stream_arrivals(
        read_stream(spark, data_dir, "landing_files"), warehouse
    ).awaitTermination()
    return monitors.hourly_arrivals(warehouse).read()


STREAM_LANDING_ARRIVALS_SQL = f"""
    SELECT {sql.FILE_KIND} AS kind, date_trunc('hour', timezone('UTC', modified_at)) AS hour_start, count(*) AS files,
           count(*) FILTER (size_bytes = 0) AS empty_files, sum(size_bytes)::BIGINT AS total_bytes
    FROM landing_files GROUP BY ALL"""
