"""The ingestion ledger: an append-only log of each price file's processing status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.sources.documents import OK
from ratebook.sources.files import with_lineage

STARTED = "started"
FAILED = "failed"
COMPLETED = "completed"


def get_completed_sources(ledger: DataFrame) -> DataFrame:
    """Return the file keys (``source``) with at least one completed entry, regardless of later entries."""
    return (
        ledger.filter(F.col("status") == COMPLETED)
        .select(F.col("fn").alias("source"))
        .distinct()
    )


def get_unfinished_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files that have no completed ledger entry and still need to be loaded."""
    return with_lineage(files).join(
        get_completed_sources(ledger), "source", "left_anti"
    )


def get_completed_files(files: DataFrame, errors: DataFrame) -> DataFrame:
    """Return the files that do not appear in ``errors``, including those that produced no rows."""
    return files.join(errors.select("file_name"), "file_name", "left_anti")


def bad_files(outcomes: DataFrame) -> DataFrame:
    """Return the files that failed to load, with the failure reason in ``status``."""
    return outcomes.filter(F.col("status") != OK).select("file_name", "status")


def build_ledger_entries(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build one completed or failed entry per outcome, with IDs above the current maximum in ``ledger``.

    Each outcome has ``kind``, ``file_name``, ``source`` and ``status``, plus row counts if the file was read.
    Failed entries record the outcome's status in ``error``.
    """
    row_counts = [
        (
            F.col(name)
            if name in outcomes.columns
            else F.lit(None).cast("bigint").alias(name)
        )
        for name in ("price_rows", "provider_rows")
    ]
    is_loaded = F.col("status") == OK
    max_entry_id = ledger.agg(F.zeroifnull(F.max("entry_id"))).scalar()
    return outcomes.select(
        (max_entry_id + F.monotonically_increasing_id() + 1).alias("entry_id"),
        F.col("source").alias("fn"),
        "kind",
        F.when(is_loaded, COMPLETED).otherwise(FAILED).alias("status"),
        F.when(~is_loaded, F.col("status")).alias("error"),
        F.current_timestamp().alias("logged_at"),
        "file_name",
        *row_counts,
    )
