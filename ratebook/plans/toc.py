"""Load the tables of contents (TOCs) listed in the latest manifest."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.urls import url_file_name
from ratebook.operators.joins import Lookup, join_lookup
from ratebook.operators.ledger import bad_files
from ratebook.operators.manifests import get_manifest_urls
from ratebook.operators.toc import flatten_toc
from ratebook.plans.warehouse import Warehouse
from ratebook.scratch import materialize
from ratebook.sources.documents import MISSING, OK, ParsedDocuments, read_toc
from ratebook.sources.hosts import DocumentSource, fetch_documents


class ListedTocs(NamedTuple):
    """The fetched documents, plus ``times_listed`` and ``status`` for every listed URL (``file_name``)."""

    documents: ParsedDocuments
    outcomes: DataFrame


class LoadedTocs(NamedTuple):
    """The loaded rows, the ``filename`` of each valid document (even if it has no rows), and each URL's outcome."""

    rows: DataFrame
    filenames: DataFrame
    outcomes: DataFrame


def read_listed_tocs(
    manifest_lines: DataFrame,
    document_source: DocumentSource,
    keep: Mapping[str, Column] | None = None,
) -> ListedTocs:
    """Fetch and parse each distinct URL in the latest manifest once."""
    urls = materialize(
        get_manifest_urls(manifest_lines)
        .groupBy("url")
        .agg(F.count("*").alias("times_listed"))
    )
    documents = read_toc(fetch_documents(urls, document_source), keep)
    statuses = documents.files.select("file_name", "status")
    outcomes = urls.withColumnRenamed("url", "file_name").join(
        statuses, "file_name", "left"
    )
    return ListedTocs(documents, outcomes.fillna({"status": MISSING}))


def load_toc(
    manifest_lines: DataFrame, document_source: DocumentSource, warehouse: Warehouse
) -> LoadedTocs:
    """Upsert the listed TOCs into the warehouse, and record missing and corrupt ones as rejects.

    New documents are appended. Republished documents replace their existing rows in the same
    write, and unchanged documents are skipped.
    """
    documents, outcomes = read_listed_tocs(manifest_lines, document_source)
    toc = flatten_toc(documents.parts(), documents.fans_out)
    filenames = documents.files.filter(F.col("status") == OK).select(
        url_file_name("file_name").alias("filename")
    )
    warehouse.toc.put_files(toc, filenames)
    warehouse.reject("load_toc", bad_files(outcomes))
    return LoadedTocs(toc, filenames.distinct(), outcomes)


def merge_republished_toc(
    manifest_lines: DataFrame, document_source: DocumentSource, warehouse: Warehouse
) -> DataFrame:
    """Run :func:`load_toc` and return the whole table, with each row's ``origin``: stored, replaced or inserted."""
    warehouse.toc.recover()
    existing_files = materialize(
        warehouse.toc.read()
        .select("filename", F.lit("replaced").alias("origin"))
        .distinct()
    )
    loaded = load_toc(manifest_lines, document_source, warehouse)
    origins = loaded.filenames.join(existing_files, "filename", "left").fillna(
        {"origin": "inserted"}
    )
    return join_lookup(warehouse.toc.read(), origins, ["filename"], "left").fillna(
        {"origin": "stored"}
    )


def reload_toc(
    manifest_lines: DataFrame, document_source: DocumentSource, warehouse: Warehouse
) -> DataFrame:
    """Run :func:`load_toc` and report the table changes for each stored or listed ``filename``.

    The ``action`` is kept (not listed), rejected, inserted, unchanged or replaced. ``rows_added``, ``rows_removed`` and
    ``row_count`` are computed by reading the table before and after the load.
    """
    table = warehouse.toc
    table.recover()
    filenames = (
        get_manifest_urls(manifest_lines)
        .select(url_file_name("url").alias("filename"))
        .distinct()
    )
    listed_files = Lookup(filenames.withColumn("listed", F.lit(True)))
    before = materialize(
        join_lookup(table.read(), listed_files, ["filename"], "left_semi")
    )
    valid_files = load_toc(
        manifest_lines, document_source, warehouse
    ).filenames.withColumn("sound", F.lit(True))

    after = join_lookup(table.read(), listed_files, ["filename"], "left_semi")
    signed_rows = before.withColumn("gain", F.lit(-1)).unionByName(
        after.withColumn("gain", F.lit(1))
    )
    row_deltas = signed_rows.groupBy(*table.columns).agg(
        F.sum("gain").alias("gain"), (F.min("gain") < 0).alias("known")
    )
    changes = row_deltas.groupBy("filename").agg(
        F.sum(F.greatest("gain", F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-F.col("gain"), F.lit(0))).alias("rows_removed"),
        F.max("known").alias("known"),
    )
    action = (
        F.when(~F.col("listed"), "kept")
        .when(~F.col("sound"), "rejected")
        .when(~F.col("known"), "inserted")
        .when(F.col("rows_added") + F.col("rows_removed") == 0, "unchanged")
        .otherwise("replaced")
    )
    files = (
        table.read()
        .groupBy("filename")
        .agg(F.count("*").alias("row_count"))
        .join(listed_files.rows, "filename", "full")
    )
    report = (
        files.join(valid_files, "filename", "left")
        .join(changes, "filename", "left")
        .fillna(0)
        .fillna(False)
    )
    return report.select(
        "filename", action.alias("action"), "rows_added", "rows_removed", "row_count"
    )
