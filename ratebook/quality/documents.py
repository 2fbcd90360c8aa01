"""Pre-load file validation. Files are read in full, but only summary counts are retained."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions import elements
from ratebook.functions.fields import (
    count_where,
    field_or_default,
    list_length,
    sum_over,
)
from ratebook.operators.prices import with_network_and_file_date
from ratebook.plans.toc import read_listed_tocs
from ratebook.plans.warehouse import Warehouse
from ratebook.scratch import materialize
from ratebook.sources import storage
from ratebook.sources.documents import CORRUPT_STATUSES, OK, read_in_network
from ratebook.sources.files import (
    GZIP_ERRORS,
    NotGzipError,
    flat_map_files,
    open_unzipped,
    union_batches,
)
from ratebook.sources.hosts import DocumentSource
from ratebook.sources.pieces import is_covered_by_other_chunks


def validate_toc_documents(
    manifest_lines: DataFrame, document_source: DocumentSource
) -> DataFrame:
    """Report each latest-manifest URL as missing, damaged or sound, with record and missing-field counts if valid."""

    def count_missing(objects: Column, key: str) -> Column:
        return count_where(objects, lambda obj: obj[key].isNull())

    def count_once_across_chunks(
        key: str, count_fn: Callable[[Column], Column]
    ) -> Column:
        return F.when(is_covered_by_other_chunks(key), 0).otherwise(
            sum_over("reporting_structure", count_fn)
        )

    counts = {
        "structures": count_once_across_chunks(
            "reporting_structure", lambda _: F.lit(1)
        ),
        "plan_file_rows": sum_over("reporting_structure", elements.plan_file_rows),
        "plans_without_id": count_once_across_chunks(
            "reporting_plans", lambda x: count_missing(x["reporting_plans"], "plan_id")
        ),
        "files_without_location": count_once_across_chunks(
            "in_network_files",
            lambda x: count_missing(elements.get_structure_files(x), "location"),
        ),
    }
    documents, outcomes = read_listed_tocs(manifest_lines, document_source, keep=counts)
    totals = (
        documents.parts()
        .groupBy("file_name")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    return outcomes.join(totals, "file_name", "left").select(
        F.col("file_name").alias("url"),
        "times_listed",
        _status_column(ok_as="sound"),
        *counts,
    )


def validate_in_network_documents(files: DataFrame) -> DataFrame:
    """Per in-network file: whether it can be loaded, how many rows it would give, and what would not resolve."""

    def count_unreferenced_prices(rate: Column) -> Column:
        has_no_provider = (
            list_length(rate["provider_references"]) == 0
        ) & ~is_covered_by_other_chunks("negotiated_prices")
        return F.when(
            has_no_provider, list_length(rate["negotiated_prices"])
        ).otherwise(0)

    rates = F.flatten(F.array_compact("in_network.negotiated_rates"))
    summary = {
        "items": list_length("in_network"),
        "largest_item_rows": F.zeroifnull(
            F.array_max(F.transform("in_network", elements.item_rate_rows))
        ),
        "unreferenced_prices": sum_over(rates, count_unreferenced_prices),
        "used": F.array_distinct(
            F.flatten(F.array_compact(rates["provider_references"]))
        ),
        "defined": field_or_default("provider_references.provider_group_id", []),
    }
    documents = read_in_network(files, keep=summary)
    parts = documents.parts()
    # Chunks of an oversized item share a position and count as a single item.
    by_position = parts.groupBy("file_name", "position").agg(
        F.max("items").alias("items"),
        F.sum("largest_item_rows").alias("item_rows"),
        F.sum("unreferenced_prices").alias("unreferenced"),
    )
    totals = by_position.groupBy("file_name").agg(
        F.sum("items").alias("items"),
        F.max("item_rows").alias("largest_item_rows"),
        F.sum("unreferenced").alias("unreferenced_prices"),
    )
    referenced_ids = parts.select(
        "file_name", F.explode(F.array_except("used", "defined")).alias("id")
    ).distinct()
    defined_ids = parts.select("file_name", F.explode("defined").alias("id"))
    unresolved_ids = referenced_ids.join(defined_ids, ["file_name", "id"], "left_anti")
    unresolved_counts = unresolved_ids.groupBy("file_name").agg(
        F.count("id").alias("ids")
    )
    return (
        documents.files.join(totals, "file_name", "left")
        .join(unresolved_counts, "file_name", "left")
        .select(
            "source",
            _status_column(ok_as=OK),
            "items",
            "provider_rows",
            F.col("price_rows").alias("rate_rows"),
            "largest_item_rows",
            "unreferenced_prices",
            F.when(F.isnotnull("items"), F.zeroifnull("ids")).alias(
                "undefined_references"
            ),
        )
    )


def check_load_drift(
    files: DataFrame, rates: DataFrame, providers: DataFrame, factor: int = 2
) -> DataFrame:
    """Compare each loadable file's row count with that of the preceding stored file for the same network.

    The ``verdict`` is shrunk or grown if the counts differ by more than ``factor`` times, steady if they do not,
    and first if there is no preceding file.
    """
    incoming = read_in_network(files, keep={}).files.filter(F.col("status") == OK)
    existing = (
        rates.groupBy("source")
        .agg(F.count("*").alias("previous_rate_rows"))
        .join(providers.groupBy("source").count(), "source", "left")
    )
    candidate = F.struct(
        "file_date",
        F.col("source").alias("previous_source"),
        "previous_rate_rows",
        F.zeroifnull("count").alias("previous_provider_rows"),
    )
    timeline = union_batches(
        with_network_and_file_date(incoming),
        with_network_and_file_date(existing).withColumn("candidate", candidate),
    )
    network_window = Window.partitionBy("network").orderBy(F.unix_date("file_date"))
    preceding_window = network_window.rangeBetween(Window.unboundedPreceding, -1)
    baselines = timeline.select(
        "file_name", F.max("candidate").over(preceding_window).alias("previous")
    )

    current_count = F.col("price_rows")
    previous_count = F.col("previous.previous_rate_rows")
    drift_status = (
        F.when(previous_count.isNull(), "first")
        .when(current_count * factor < previous_count, "shrunk")
        .when(current_count > previous_count * factor, "grown")
        .otherwise("steady")
    )
    return incoming.join(baselines, "file_name", "left").select(
        "source",
        current_count.alias("rate_rows"),
        "provider_rows",
        "previous.previous_source",
        "previous.previous_rate_rows",
        "previous.previous_provider_rows",
        drift_status.alias("verdict"),
    )


def check_landing_integrity(warehouse: Warehouse) -> DataFrame:
    """Check the gzip integrity of every landed ``.gz`` file, and publish the list of files to download again."""
    gzip_files = warehouse.landed_files().filter(F.col("file_name").endswith(".gz"))
    schema = (
        "file_name STRING, status STRING, packed_bytes BIGINT, unzipped_bytes BIGINT"
    )
    results = materialize(flat_map_files(gzip_files, _check_gzip_integrity, schema))
    warehouse.publish(
        "files_to_fetch_again",
        results.filter(F.col("status") != OK).select("file_name", "status"),
    )
    return results


def _check_gzip_integrity(file: dict) -> Iterator[tuple]:
    compressed_bytes = (
        file["size_bytes"] if file["content"] is None else len(file["content"])
    )
    status, uncompressed_bytes = OK, None
    try:
        with open_unzipped(file) as stream:
            uncompressed_bytes = sum(map(len, storage.blocks(stream)))
    except NotGzipError:
        status = "not_gzip" if compressed_bytes else "empty"
    except GZIP_ERRORS:
        status = "corrupt"
    yield file["file_name"], status, compressed_bytes, uncompressed_bytes


def _status_column(ok_as: str) -> Column:
    status = F.col("status")
    return (
        F.when(status == OK, ok_as)
        .when(status.isin(CORRUPT_STATUSES), "damaged")
        .otherwise(status)
        .alias("status")
    )
