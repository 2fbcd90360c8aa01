"""Read manifests: text files that list one table-of-contents URL per line."""

from __future__ import annotations

import io
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.names import file_stem
from ratebook.functions.urls import url_file_name
from ratebook.sources.files import flat_map_files, list_files, open_stored

# Length of the snapshot date at the end of a manifest's file name, before the extension.
STAMP_LENGTH = 10


def get_latest_manifests(paths: DataFrame, count: int) -> DataFrame:
    """Return ``stamp`` and ``manifest_path`` for the ``count`` latest date stamps.

    Stamps are compared lexicographically, with ties broken by the greatest path. Modification times are
    ignored because copying a folder changes them.
    """
    stamp = F.right(
        file_stem(url_file_name("manifest_path")), F.lit(STAMP_LENGTH)
    ).alias("stamp")
    by_stamp = paths.select("manifest_path").distinct().groupBy(stamp)
    return (
        by_stamp.agg(F.max("manifest_path").alias("manifest_path"))
        .orderBy(F.desc("stamp"))
        .limit(count)
    )


def get_latest_manifest(paths: DataFrame) -> DataFrame:
    return get_latest_manifests(paths, 1)


def get_manifest_urls(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines of the latest manifest as ``url``, without trimming or deduplicating them."""
    latest_lines = lines.join(
        F.broadcast(get_latest_manifest(lines)), "manifest_path", "left_semi"
    )
    return latest_lines.filter(F.trim("line") != "").select(F.col("line").alias("url"))


def read_latest_manifests(
    spark: SparkSession, folder: str, count: int = 1
) -> DataFrame:
    """Read the lines of a folder's latest manifests. They are selected by file name, so the others are never opened."""
    listing = list_files(spark, folder).withColumn("manifest_path", F.col("path"))
    if listing.isEmpty():
        raise FileNotFoundError(f"There is no manifest in {folder}.")
    return read_manifest(
        listing.join(
            F.broadcast(get_latest_manifests(listing, count)),
            "manifest_path",
            "left_semi",
        )
    )


def read_manifest(files: DataFrame) -> DataFrame:
    """Read every manifest in a file listing into ``manifest_path`` and ``line`` columns.

    An empty manifest produces one blank line so that it can still be selected as the latest.
    """
    return flat_map_files(files, _read_lines, "manifest_path STRING, line STRING")


def _read_lines(file: dict) -> Iterator[tuple[str, str]]:
    with io.TextIOWrapper(
        open_stored(file), encoding="utf-8-sig", errors="replace"
    ) as reader:
        yield file["path"], reader.readline().removesuffix("\n")
        for line in reader:
            yield file["path"], line.removesuffix("\n")
