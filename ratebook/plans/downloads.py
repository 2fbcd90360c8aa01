"""Download price files that are listed in the table of contents but not yet in the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.joins import Lookup
from ratebook.operators.ledger import get_completed_sources
from ratebook.operators.selection import (
    DirectStorage,
    get_pending_allowed_amount_requests,
    get_pending_in_network_requests,
)
from ratebook.plans.warehouse import Warehouse
from ratebook.sources.hosts import Host, fetch_files

log = logging.getLogger(__name__)


def download_in_network_files(
    warehouse: Warehouse, host: Host, storage: DirectStorage | None = None
) -> DataFrame:
    """Fetch the in-network files that are neither landed, unzipped nor loaded; return one outcome each."""
    pending = get_pending_in_network_requests(
        warehouse.toc.read(),
        warehouse.landed_files(),
        get_processed_sources(warehouse),
        storage,
    )
    return download_to_landing(pending, warehouse, host)


def download_allowed_amount_files(
    warehouse: Warehouse, host: Host, storage: DirectStorage | None = None
) -> DataFrame:
    """Download allowed-amount files that are not yet landed or loaded, and return one result per file."""
    completed_sources = get_completed_sources(warehouse.ledger.read())
    pending = get_pending_allowed_amount_requests(
        warehouse.toc.read(), warehouse.landed_files(), completed_sources, storage
    )
    return download_to_landing(pending, warehouse, host)


def get_processed_sources(warehouse: Warehouse) -> DataFrame:
    """Return the keys of files that have already been unzipped or loaded."""
    unzipped = warehouse.unzipped_files().select(F.col("file_name").alias("source"))
    return unzipped.unionByName(get_completed_sources(warehouse.ledger.read()))


def download_to_landing(
    requests: DataFrame, warehouse: Warehouse, host: Host
) -> DataFrame:
    """Download the requested files to the landing folder and append the results to the downloads table."""
    pending = Lookup(requests)
    log.info("%d files to download", pending.count)
    results = fetch_files(pending.rows, warehouse.landing_folder, host)
    warehouse.downloads.append(results)
    return results
