"""Derive a price file's names and download URL from its published location.

A location usually has the publication folder in its ``fd`` parameter and the file name in ``fn``.
Each file has three names:

* the *remote name*, used on the insurer's host;
* the *local name*, the ASCII-only name it is saved under;
* the *file key*, the local name without ``.gz``, which is stored on the loaded rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.functions.names import (
    FILE_SUFFIXES,
    OTHER,
    ascii_name,
    file_stem,
    last_segment,
)

# Characters that form encoding escapes but that stay unescaped in a storage URL.
URL_SAFE_CHARS = "~?=/:&"


def url_file_name(url: Column | str) -> Column:
    """Take the text after the last ``/`` and truncate it at the first ``?``, without URL-decoding."""
    return F.substring_index(last_segment(url), "?", 1)


def query_param(url: Column | str, key: str) -> Column:
    """Return the first non-empty value of a query parameter, URL-decoded. An unescaped ``%`` is preserved."""
    prefix_pattern = r"^[^?#]*+\?(?:[^#]*?&)??"
    value = F.get(
        F.regexp_extract_all(url, F.lit(rf"{prefix_pattern}\Q{key}\E=([^&#]+)"), 1), 0
    )
    return F.url_decode(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25"))


def percent_encode(text: Column | str) -> Column:
    """UTF-8 percent-encode everything but ASCII letters, digits, ``_.-`` and ``URL_SAFE_CHARS``."""
    replacements = {"+": "%20", "*": "%2A"} | {
        f"%{ord(char):02X}": char for char in URL_SAFE_CHARS
    }
    encoded = F.url_encode(text)
    for form_encoded, replacement in replacements.items():
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(replacement))
    return encoded


def direct_url(location: Column, base_url: str, query: str, always: bool) -> Column:
    """Build the file's URL on the insurer's storage, ``base_url/fd/fn?query``.

    Falls back to ``location`` if ``fd`` or ``fn`` is missing, or if the file name is ASCII and ``always`` is false.
    """
    file_name = query_param(location, "fn")
    storage_url = F.concat(
        F.lit(f"{base_url.rstrip('/')}/"),
        query_param(location, "fd"),
        F.lit("/"),
        percent_encode(file_name),
        F.lit(f"?{query}" if query else ""),
    )
    return F.coalesce(
        storage_url if always else F.when(file_name.rlike(r"\P{ASCII}"), storage_url),
        location,
    )


def remote_name(location: Column | str) -> Column:
    return F.coalesce(query_param(location, "fn"), url_file_name(location))


def local_name(remote_file_name: Column | str) -> Column:
    return ascii_name(last_segment(remote_file_name))


def file_key(location: Column | str) -> Column:
    return file_stem(local_name(remote_name(location)))


def matches_file_kind(location: Column, kind: str) -> Column:
    """Check whether the location refers to a gzipped price file of this kind, in its path or a query parameter."""
    return location.contains(f"_{FILE_SUFFIXES[kind]}")


def location_kind(location: Column) -> Column:
    return F.coalesce(
        *(F.when(matches_file_kind(location, kind), kind) for kind in FILE_SUFFIXES),
        F.lit(OTHER),
    )
