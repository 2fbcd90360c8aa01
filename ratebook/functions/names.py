"""Parse metadata from file names.

Names look like ``2024-05-01_INSURER_NETWORK_in-network-rates.json.gz`` for a price file and
``2024-05-01_EMPLOYER_index.json`` for a table of contents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.functions.fields import dashed_date

TOC = "toc"
IN_NETWORK = "in_network"
ALLOWED_AMOUNTS = "allowed_amounts"
OTHER = "other"

# File name suffix for each kind of price file.
FILE_SUFFIXES = {
    IN_NETWORK: "in-network-rates.json.gz",
    ALLOWED_AMOUNTS: "allowed-amounts.json.gz",
}


def last_segment(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def ascii_name(name: Column | str) -> Column:
    """Remove non-ASCII characters from the name."""
    return F.regexp_replace(name, r"\P{ASCII}", "")


def file_stem(path: Column | str) -> Column:
    """Return the base name without its last extension. A leading dot does not start an extension."""
    return F.regexp_replace(last_segment(path), r"\.(?<!^\.)[^.]++\z", "")


def file_date(name: Column | str) -> Column:
    """Parse the first ``_``-separated token as ``yyyy-M-d`` or ``yyyyMMdd``, returning null on failure."""
    token = F.substring_index(name, "_", 1)
    return dashed_date(
        F.regexp_replace(token, r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    )


def file_employer(name: Column | str) -> Column:
    """Extract the employer, the second ``_``-separated token of a table-of-contents file name."""
    return F.get(F.split(name, "_"), 1)


def file_network(key: Column | str) -> Column:
    """Extract the network: everything after the date in a file key. A network publishes one file a month."""
    return F.get(F.split(key, "_", 2), 1)


def file_kind(name: Column) -> Column:
    """Classify a downloaded file by its suffix."""
    suffix_cases = (
        F.when(name.endswith(suffix), kind) for kind, suffix in FILE_SUFFIXES.items()
    )
    return F.coalesce(*suffix_cases, F.lit(OTHER))
