"""Select price files from the table of contents, for download or by employer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions import urls
from ratebook.functions.fields import evaluate_once
from ratebook.functions.names import ALLOWED_AMOUNTS, IN_NETWORK, file_stem
from ratebook.operators.toc import filter_by_employer

# Substring in the file key of every compressed in-network file, regardless of compression format.
IN_NETWORK_KEY_MARKER = "_in-network-rates.json"


@dataclass(frozen=True)
class DirectStorage:
    """Settings for reading directly from the insurer's file storage, bypassing its download service."""

    base_url: str
    query: str = ""


def get_distinct_locations(toc: DataFrame) -> DataFrame:
    """Return the distinct non-null file URLs across all plans."""
    return toc.filter(F.isnotnull("location")).select("location").distinct()


def filter_in_network_urls(locations: DataFrame) -> DataFrame:
    return locations.filter(
        urls.matches_file_kind(F.col("location"), IN_NETWORK)
    ).withColumn("kind", F.lit(IN_NETWORK))


def filter_allowed_amount_urls(locations: DataFrame) -> DataFrame:
    matched = locations.filter(
        urls.matches_file_kind(F.col("location"), ALLOWED_AMOUNTS)
    )
    return matched.withColumn("kind", F.lit(ALLOWED_AMOUNTS))


def filter_price_file_urls(locations: DataFrame) -> DataFrame:
    """Keep in-network and allowed-amount file URLs and add their ``kind``."""
    location = F.col("location")
    matched = locations.filter(
        urls.matches_file_kind(location, IN_NETWORK)
        | urls.matches_file_kind(location, ALLOWED_AMOUNTS)
    )
    return matched.withColumn("kind", urls.location_kind(location))


def with_file_names(locations: DataFrame) -> DataFrame:
    """Add each location's ``remote_name``, local name (``file_name``) and file key (``source``)."""
    return (
        locations.withColumn("remote_name", evaluate_once(urls.remote_name("location")))
        .withColumn("file_name", urls.local_name("remote_name"))
        .withColumn("source", file_stem("file_name"))
    )


def filter_in_network_files(files: DataFrame) -> DataFrame:
    """The files whose key (``source``) is that of a compressed in-network file."""
    return files.filter(F.col("source").contains(IN_NETWORK_KEY_MARKER))


def get_employer_files(toc: DataFrame, employer: str) -> DataFrame:
    """``file_name`` and ``source`` of the in-network files of the employers whose name contains the text."""
    files = with_file_names(get_distinct_locations(filter_by_employer(toc, employer)))
    return filter_in_network_files(files).select("file_name", "source").distinct()


def build_download_requests(
    locations: DataFrame, storage: DirectStorage | None, *extra_aggs: Column
) -> DataFrame:
    """Build one request per ``kind`` and local file name, computing any ``extra_aggs`` over its URL variants."""
    by_file = with_file_names(locations).groupBy("kind", "file_name", "source")
    return by_file.agg(
        F.min(build_request_url(storage)).alias("url"),
        F.min("remote_name").alias("remote_name"),
        (F.min("remote_name") != F.max("remote_name")).alias("conflict"),
        *extra_aggs,
    )


def build_request_url(storage: DirectStorage | None) -> Column:
    """Build the download URL for a row's ``location``.

    When ``storage`` is given, in-network files always use it because of their size. Allowed-amount files
    use it only for non-ASCII names, which the download service cannot handle.
    """
    location = F.col("location")
    if storage is None:
        return location
    direct_urls = {
        force: urls.direct_url(location, storage.base_url, storage.query, force)
        for force in (True, False)
    }
    return F.when(F.col("kind") == IN_NETWORK, direct_urls[True]).otherwise(
        direct_urls[False]
    )


def find_missing_files(
    requested: DataFrame, landed: DataFrame, processed_sources: DataFrame
) -> DataFrame:
    """Return the requested files that have not landed and whose key is not in ``processed_sources``.

    Empty files count as missing, since failed downloads leave them behind.
    """
    non_empty = landed.filter(F.col("size_bytes") > 0).select("file_name")
    return requested.join(non_empty, "file_name", "left_anti").join(
        processed_sources.select("source"), "source", "left_anti"
    )


def get_pending_in_network_requests(
    toc: DataFrame,
    landed: DataFrame,
    processed_sources: DataFrame,
    storage: DirectStorage | None,
) -> DataFrame:
    """The requests for the listed in-network files that are still missing."""
    return find_missing_files(
        build_download_requests(
            filter_in_network_urls(get_distinct_locations(toc)), storage
        ),
        landed,
        processed_sources,
    )


def get_pending_allowed_amount_requests(
    toc: DataFrame,
    landed: DataFrame,
    processed_sources: DataFrame,
    storage: DirectStorage | None,
) -> DataFrame:
    """Return download requests for the allowed-amount files in ``toc`` that are still missing."""
    return find_missing_files(
        build_download_requests(
            filter_allowed_amount_urls(get_distinct_locations(toc)), storage
        ),
        landed,
        processed_sources,
    )


def pending_count(requests: DataFrame) -> DataFrame:
    return requests.agg(F.count("*").alias("pending_files"))
