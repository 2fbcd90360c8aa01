"""Jobs that unzip and archive raw landed files. The landing folder itself is never modified."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.names import ALLOWED_AMOUNTS
from ratebook.operators.joins import Lookup, join_lookup
from ratebook.operators.ledger import bad_files, get_completed_files
from ratebook.operators.selection import get_employer_files
from ratebook.plans.warehouse import Warehouse
from ratebook.scratch import materialize
from ratebook.sources import storage
from ratebook.sources.documents import MISSING, read_allowed_amounts
from ratebook.sources.files import (
    GZIP_ERRORS,
    flat_map_files,
    open_stored,
    open_unzipped,
)
from ratebook.sources.pieces import BAD_GZIP

UNZIPPED = "unzipped"
ARCHIVED = "archived"


def unzip_employer_files(employer: str, warehouse: Warehouse) -> DataFrame:
    """Decompress one employer's in-network files into the unzipped folder, under their file keys.

    The loads read gzip directly; this is for tools that cannot.
    """
    employer_files = Lookup(get_employer_files(warehouse.toc.read(), employer))
    landed = join_lookup(warehouse.landed_files(), employer_files, ["file_name"])
    unzip = partial(_unzip, folder=warehouse.unzipped_folder)
    results = flat_map_files(
        landed,
        unzip,
        "file_name STRING, status STRING, unzipped_bytes BIGINT, sha256 STRING",
    )
    return employer_files.rows.join(materialize(results), "file_name", "left").fillna(
        {"status": MISSING}
    )


def archive_allowed_amount_files(warehouse: Warehouse) -> DataFrame:
    """Copy valid allowed-amount files to the archive folder and report the rest as rejected.

    Validation and copying share one file listing, so a file that lands mid-run is not archived unvalidated.
    """
    files = warehouse.landed_files(ALLOWED_AMOUNTS)
    file_statuses = read_allowed_amounts(files, keep={}).files
    warehouse.reject("archive_allowed_amount_files", bad_files(file_statuses))

    archive = partial(_archive, folder=warehouse.archive_folder)
    archived = flat_map_files(
        get_completed_files(files, bad_files(file_statuses)),
        archive,
        "file_name STRING, archived STRING",
    )
    return file_statuses.join(materialize(archived), "file_name", "left").select(
        F.col("source").alias("fn"),
        F.coalesce("archived", "status").alias("status"),
        F.col("price_rows").alias("row_count"),
    )


def _unzip(file: dict, folder: str) -> Iterator[tuple]:
    try:
        yield file["file_name"], UNZIPPED, *storage.sync_file(
            partial(open_unzipped, file), folder, file["source"]
        )
    except GZIP_ERRORS:
        yield file["file_name"], BAD_GZIP, None, None


def _archive(file: dict, folder: str) -> Iterator[tuple]:
    storage.sync_file(partial(open_stored, file), folder, file["file_name"])
    yield file["file_name"], ARCHIVED
