"""The end-to-end monthly pipeline: read the manifest, download files, and load all four tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.names import ALLOWED_AMOUNTS, IN_NETWORK, file_stem
from ratebook.operators.joins import join_lookup
from ratebook.operators.ledger import COMPLETED, build_ledger_entries
from ratebook.operators.selection import (
    DirectStorage,
    build_download_requests,
    filter_price_file_urls,
)
from ratebook.plans.downloads import download_to_landing
from ratebook.plans.loads import load_allowed_amounts, load_in_network
from ratebook.plans.toc import load_toc
from ratebook.plans.warehouse import Warehouse
from ratebook.scratch import materialize
from ratebook.sources.documents import CORRUPT_STATUSES
from ratebook.sources.files import union_batches
from ratebook.sources.hosts import (
    DOWNLOADED,
    Host,
    DocumentSource,
    get_downloaded_files,
)


def monthly_refresh(
    manifest_lines: DataFrame,
    document_source: DocumentSource,
    host: Host,
    warehouse: Warehouse,
    insurer: str,
    storage: DirectStorage | None = None,
) -> DataFrame:
    """Load the latest manifest's tables of contents and every price file that they list.

    Each file is read from the unzipped folder, falling back to the landing folder and then to a download.
    Every stage skips completed work, so an interrupted run can safely be restarted.

    Returns one row per ``kind`` and ``file_name``, with its ``status`` (loaded, damaged, unsupported,
    failed or conflict) and its ``toc_rows``, ``price_rows`` and ``provider_rows``.
    """
    toc = load_toc(manifest_lines, document_source, warehouse).rows
    unzipped = warehouse.unzipped_files()
    landed = warehouse.landed_files().filter(F.col("size_bytes") > 0)
    listed_files = materialize(
        _locate_files(
            _get_listed_files(toc, storage), warehouse.ledger.read(), unzipped, landed
        )
    )

    def filter_by_location(location: str) -> DataFrame:
        return listed_files.filter(F.col("found_in") == location)

    downloads = download_to_landing(filter_by_location("host"), warehouse, host)
    failed_downloads = downloads.filter(F.col("status") != DOWNLOADED).join(
        listed_files, ["kind", "file_name"]
    )
    warehouse.ledger.append(
        build_ledger_entries(failed_downloads, warehouse.ledger.read())
    )

    unzipped_names = (
        filter_by_location("unzipped")
        .select("kind", "source", F.col("source").alias("file_name"))
        .distinct()
    )
    files = union_batches(
        join_lookup(unzipped, unzipped_names, ["file_name"]),
        join_lookup(
            landed,
            filter_by_location("landing").select("kind", "source", "file_name"),
            ["file_name"],
        ),
        get_downloaded_files(downloads, warehouse.landing_folder).withColumn(
            "source", file_stem("file_name")
        ),
    )
    load_in_network(files.filter(F.col("kind") == IN_NETWORK), warehouse)
    load_allowed_amounts(
        files.filter(F.col("kind") == ALLOWED_AMOUNTS), toc, warehouse, insurer
    )
    return _build_report(listed_files, warehouse.ledger.read())


def _get_listed_files(toc: DataFrame, storage: DirectStorage | None) -> DataFrame:
    locations = filter_price_file_urls(toc.groupBy("location").count())
    return build_download_requests(locations, storage, F.sum("count").alias("toc_rows"))


def _locate_files(
    files: DataFrame, ledger: DataFrame, unzipped: DataFrame, landed: DataFrame
) -> DataFrame:
    """Add ``found_in``, the highest-priority location of each file. Joins only file names, not contents."""
    names_by_location = {
        "tables": ledger.filter(F.col("status") == COMPLETED)
        .select("kind", F.col("fn").alias("source"))
        .distinct(),
        "unzipped": unzipped.select(F.col("file_name").alias("source")),
        "landing": landed.select("file_name"),
    }
    for location, names in names_by_location.items():
        files = files.join(
            names.withColumn(location, F.lit(location)), names.columns, "left"
        )
    return files.withColumn(
        "found_in", F.coalesce(*names_by_location, F.lit("host"))
    ).drop(*names_by_location)


def _build_report(listed_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report each file's outcome from the ledger, which is stable across restarts and avoids a table scan."""
    entries = ledger.withColumnsRenamed({"fn": "source", "file_name": "logged_name"})
    matches_file = F.coalesce(
        F.col("logged_name").isin(F.col("file_name"), F.col("source")), F.lit(True)
    )
    is_completed = F.col("status") == COMPLETED
    status = (
        F.when(is_completed, "loaded")
        .when(F.col("error").isin(CORRUPT_STATUSES), "damaged")
        .otherwise(F.col("error"))
    )
    outcome = F.max_by(
        F.struct(status.alias("status"), "price_rows", "provider_rows"),
        F.struct(matches_file, is_completed, "entry_id"),
    )
    return (
        listed_files.join(entries, ["kind", "source"])
        .groupBy("kind", "source", "file_name", "toc_rows")
        .agg(outcome.alias("outcome"))
        .select(
            "kind",
            "file_name",
            "outcome.status",
            "toc_rows",
            F.zeroifnull("outcome.price_rows").alias("price_rows"),
            F.zeroifnull("outcome.provider_rows").alias("provider_rows"),
        )
    )
