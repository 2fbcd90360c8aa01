"""Distributed downloads: executors fetch files directly to shared storage."""

from __future__ import annotations

import io
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from typing import BinaryIO, Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook import __version__, schemas
from ratebook.functions.names import OTHER
from ratebook.functions.urls import url_file_name
from ratebook.scratch import materialize, new_scratch_path
from ratebook.session import qualify_path
from ratebook.sources import storage
from ratebook.sources.files import flat_map_files, open_stored

DOWNLOADED = "downloaded"
FAILED = "failed"
# Several remote files would be saved under one local name, so none of them is fetched.
CONFLICT = "conflict"

# Retryable client errors; any other 4xx response is permanent.
_TRANSIENT_CLIENT_ERRORS = {HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS}
# Reserved URL characters, plus the percent sign used for escapes.
_URL_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"
_HEADERS = {"User-Agent": f"ratebook/{__version__}"}

Opener = Callable[[dict], BinaryIO]


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per file and the initial backoff delay, which doubles after each failure."""

    attempts: int = 5
    pause_seconds: float = 4.0


class Host(Protocol):
    """A source that files are downloaded from."""

    retries: RetryPolicy
    # Maximum concurrent requests, regardless of cluster size.
    connections: int | None

    def connect(self, requests: DataFrame) -> tuple[DataFrame, Opener]:
        """Return the requests with any columns the opener needs, and the opener that tasks call for each request."""


@dataclass(frozen=True)
class WebHost:
    """A live web host. Certificates are verified, and URLs must use one of ``schemes`` since they come from data."""

    retries: RetryPolicy = RetryPolicy()
    connections: int | None = 256
    timeout_seconds: float = 120.0
    schemes: tuple[str, ...] = ("https", "http")

    def connect(self, requests: DataFrame) -> tuple[DataFrame, Opener]:
        return requests, self._open

    def _open(self, request: dict) -> BinaryIO:
        url = quote(request["url"].strip(), safe=_URL_SAFE_CHARS)
        if urlsplit(url).scheme not in self.schemes:
            raise ValueError(f"only {', '.join(self.schemes)} URLs are fetched")
        return urlopen(Request(url, headers=_HEADERS), timeout=self.timeout_seconds)


@dataclass(frozen=True)
class RecordedHost:
    """A host that replays recorded responses from a table of ``remote_name``, ``http_status`` and ``content``."""

    responses: DataFrame
    retries: RetryPolicy = RetryPolicy(pause_seconds=0.0)
    connections: int | None = None

    def connect(self, requests: DataFrame) -> tuple[DataFrame, Opener]:
        return (
            requests.join(self.responses.hint("merge"), "remote_name", "left"),
            _open_recorded_response,
        )


# Source of small linked documents: a host to fetch them from, or a DataFrame of recorded ``url`` and ``body``.
DocumentSource = Host | DataFrame


def fetch_documents(urls: DataFrame, source: DocumentSource) -> DataFrame:
    """Return a file DataFrame of the documents available for each distinct ``url``, with the URL as ``file_name``.

    Downloads go to a new directory, since a URL's content may change, and are named by URL hash to avoid collisions.
    """
    if isinstance(source, DataFrame):
        return source.join(urls, "url", "left_semi").withColumnRenamed(
            "url", "file_name"
        )
    folder = new_scratch_path(urls.sparkSession, "documents")
    requests = urls.select(
        F.lit(OTHER).alias("kind"),
        F.concat(F.sha2("url", 256), F.lit(".json")).alias("file_name"),
        "url",
        url_file_name("url").alias("remote_name"),
        F.lit(False).alias("conflict"),
    )
    return get_downloaded_files(fetch_files(requests, folder, source), folder).select(
        F.col("url").alias("file_name"), "path"
    )


def fetch_files(requests: DataFrame, folder: str, host: Host) -> DataFrame:
    """Download each requested file to ``folder`` and return one result row per request.

    A request has ``kind``, ``file_name``, ``url``, ``remote_name`` and ``conflict``. Files are written
    atomically and existing files are kept, so tasks are idempotent.
    A failed download affects only its own row.
    """
    prepared_requests, opener = host.connect(requests)
    folder = qualify_path(requests.sparkSession, folder)
    fetch = partial(_fetch_file, folder=folder, opener=opener, retries=host.retries)
    return materialize(
        flat_map_files(prepared_requests, fetch, schemas.DOWNLOADS, host.connections)
    )


def get_downloaded_files(results: DataFrame, folder: str) -> DataFrame:
    """Return the successful downloads from :func:`fetch_files` as a file DataFrame."""
    path = F.concat(
        F.lit(qualify_path(results.sparkSession, f"{folder.rstrip('/')}/")), "file_name"
    )
    downloaded = results.filter(F.col("status") == DOWNLOADED)
    return downloaded.select(
        "kind", "file_name", "url", "size_bytes", path.alias("path")
    )


class _ValidatedResponse(io.RawIOBase):
    """A response wrapper that raises if the body is partial, empty or shorter than its Content-Length."""

    def __init__(self, response: BinaryIO):
        if getattr(response, "status", None) not in (None, HTTPStatus.OK):
            raise ConnectionError(f"the response had status {response.status}")
        content_length = getattr(response, "headers", {}).get("Content-Length", "")
        self._response = response
        self._missing = max(int(content_length) if content_length.isdigit() else 0, 1)

    def read(self, size: int = -1) -> bytes:
        block = self._response.read(size)
        self._missing -= len(block)
        if not block and self._missing > 0:
            raise ConnectionError("the response was empty or cut short")
        return block


def _open_recorded_response(request: dict) -> BinaryIO:
    status = request["http_status"] or HTTPStatus.NOT_FOUND.value
    if status != HTTPStatus.OK:
        raise HTTPError(request["url"], status, "recorded answer", None, None)
    return open_stored(request)


def _fetch_file(
    request: dict, folder: str, opener: Opener, retries: RetryPolicy
) -> Iterator[tuple]:
    identifiers = request["kind"], request["file_name"], request["url"]
    if request["conflict"]:
        yield *identifiers, CONFLICT, None, None, "several remote files share this local name"
        return
    try:
        digest = _download_with_retries(request, folder, opener, retries)
    except (OSError, HTTPException, ValueError) as error:
        yield *identifiers, FAILED, None, None, str(error)
    else:
        yield *identifiers, DOWNLOADED, *digest, None


def _download_with_retries(
    request: dict, folder: str, opener: Opener, retries: RetryPolicy
) -> storage.Digest:
    if storage.has_file(folder, request["file_name"]):
        with storage.open_file(
            storage.build_child_uri(folder, request["file_name"])
        ) as existing_file:
            return storage.digest(existing_file)
    failures = 0
    while True:
        try:
            with opener(request) as response:
                return storage.save_atomically(
                    _ValidatedResponse(response), folder, request["file_name"]
                )
        except (OSError, HTTPException) as error:
            failures += 1
            if failures >= retries.attempts or _is_permanent_error(error):
                raise
            time.sleep(retries.pause_seconds * 2 ** (failures - 1))


def _is_permanent_error(error: Exception) -> bool:
    return (
        isinstance(error, HTTPError)
        and error.code < 500
        and error.code not in _TRANSIENT_CLIENT_ERRORS
    )
