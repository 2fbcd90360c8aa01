"""File system utilities for local disks, HDFS and object stores, usable on both the driver and executors."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import batched
from typing import BinaryIO, NamedTuple

from pyarrow import fs

COPY_BUFFER_BYTES = 1 << 20
_LISTING_BATCH_SIZE = 10_000

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


class Digest(NamedTuple):
    size_bytes: int
    sha256: str


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a file system and path. As in Hadoop, the path is literal, not percent-encoded."""
    parts = _URI_PATTERN.fullmatch(uri)
    if parts is None or parts["scheme"] == "file":
        return fs.LocalFileSystem(), os.path.abspath(parts["path"] if parts else uri)
    root = f"{_HADOOP_SCHEMES.get(parts['scheme'], parts['scheme'])}://{parts['authority'] or ''}/"
    if root not in _connections:
        _connections[root] = fs.FileSystem.from_uri(root)
    filesystem, prefix = _connections[root]
    return filesystem, prefix.rstrip("/") + (parts["path"] or "")


def build_child_uri(folder: str, name: str) -> str:
    """Return the URI of ``name`` directly inside ``folder``.

    Names come from input data, so they are validated to prevent path traversal.
    """
    if name in ("", ".", "..") or "/" in name or "\0" in name:
        raise ValueError(f"{name!r} is not a file name")
    return f"{folder.rstrip('/')}/{name}"


def literal(uri: str) -> str:
    """Escape glob characters in a URI, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", uri)


def list_entries(folder: str) -> list[fs.FileInfo]:
    """List a folder non-recursively. Return an empty list if it does not exist."""
    filesystem, path = resolve_uri(folder)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def iter_entries(folder: str) -> Iterator[fs.FileInfo]:
    """Yield the entries of an existing folder, using constant memory on mounted file systems.

    Other file systems fall back to :func:`list_entries` because PyArrow cannot list them incrementally.
    """
    filesystem, path = resolve_uri(folder)
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from list_entries(folder)
        return
    with os.scandir(path) as entries:
        for batch in batched(entries, _LISTING_BATCH_SIZE):
            yield from filesystem.get_file_info([entry.path for entry in batch])


def get_file_sizes(folder: str, relative_paths: Sequence[str]) -> list[int | None]:
    """Return the size in bytes of each given file under ``folder``, or None for a missing file."""
    filesystem, path = resolve_uri(folder)
    file_infos = filesystem.get_file_info(
        [f"{path}/{relative_path}" for relative_path in relative_paths]
    )
    return [info.size if info.is_file else None for info in file_infos]


def has_file(folder: str, name: str) -> bool:
    """Return whether the folder contains a non-empty file with this name."""
    filesystem, path = resolve_uri(build_child_uri(folder, name))
    return bool(filesystem.get_file_info(path).size)


def is_folder(uri: str) -> bool:
    filesystem, path = resolve_uri(uri)
    return filesystem.get_file_info(path).type == fs.FileType.Directory


def open_file(uri: str) -> BinaryIO:
    """Open a file for binary reading without decompressing it, regardless of its extension."""
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_stream(path, compression=None)


def blocks(stream: BinaryIO, block_size: int = COPY_BUFFER_BYTES) -> Iterator[bytes]:
    while block := stream.read(block_size):
        yield block


def digest(stream: BinaryIO, copy_to: BinaryIO | None = None) -> Digest:
    """Compute a stream's size and SHA-256 in constant memory, optionally copying it to ``copy_to``."""
    size_bytes, checksum = 0, hashlib.sha256()
    for block in blocks(stream):
        size_bytes += len(block)
        checksum.update(block)
        if copy_to is not None:
            copy_to.write(block)
    return Digest(size_bytes, checksum.hexdigest())


def save_atomically(stream: BinaryIO, folder: str, name: str) -> Digest:
    """Write a stream to a temporary file in ``folder``, then rename it to ``name`` once complete."""
    filesystem, target_path = resolve_uri(build_child_uri(folder, name))
    parent = target_path.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(parent)
    sink = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with sink:
            file_digest = digest(stream, copy_to=sink)
        filesystem.move(temp_path, target_path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    return file_digest


def sync_file(
    open_source: Callable[[], AbstractContextManager[BinaryIO]], folder: str, name: str
) -> Digest:
    """Copy the source to ``name`` in ``folder``, unless an identical file is already there.

    An existing file with different content is archived under ``superseded/<its SHA-256>/``.
    """
    if has_file(folder, name):
        with open_source() as source, open_file(
            build_child_uri(folder, name)
        ) as existing_file:
            source_digest = digest(source)
            existing_digest = digest(existing_file)
        if source_digest == existing_digest:
            return existing_digest
        filesystem, archive_folder = resolve_uri(
            f"{folder}/superseded/{existing_digest.sha256}"
        )
        filesystem.create_dir(archive_folder)
        filesystem.move(
            resolve_uri(build_child_uri(folder, name))[1],
            build_child_uri(archive_folder, name),
        )
    with open_source() as source:
        return save_atomically(source, folder, name)
