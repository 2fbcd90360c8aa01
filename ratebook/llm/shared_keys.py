"""Find sketch keys that occur more than once.

There are nearly as many keys as words in the corpus, too many and too small to shuffle as individual rows. They are
instead packed by bucket, at about six bytes per key. If a task has too few keys to fill the required number of
buckets, fewer buckets are used and a second shuffle splits each one into parts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ratebook.llm.batches import (
    arrow_schema,
    rows_to_batches,
    chunk_rows_by_size,
    iter_rows,
    find_run_starts,
    slice_batch,
)
from ratebook.llm.parity_sketch import OWNER_DTYPE
from ratebook.llm.shingles import HASH_DTYPE, mix64

_PACKED_SCHEMA = "bucket BIGINT, part BIGINT, keys BINARY, owners BINARY, homes BINARY"
_SLICE_BYTES = 4 << 20
_MIN_KEYS_PER_ROW = 128
# A key is identified by its bucket plus this many of its bytes. Collisions only add extra candidates.
_KEY_BYTES = 5


class _Entries(NamedTuple):
    """Keys and their owners. ``homes`` holds the unsalted bucket for keys already known to be shared, otherwise 0."""

    keys: np.ndarray
    owners: np.ndarray
    homes: np.ndarray


def find_shared_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]],
    expected_keys: int,
    keys_per_task: int,
) -> DataFrame:
    """Return ``key`` and the ``OWNER_DTYPE`` fields for keys ``extract_keys`` emits more than once across all texts."""
    required_buckets = max(1, math.ceil(expected_keys / keys_per_task))
    num_buckets = min(required_buckets, math.ceil(keys_per_task / _MIN_KEYS_PER_ROW))
    schema = arrow_schema(_PACKED_SCHEMA)

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(batch, "text", _SLICE_BYTES):
                if keys_and_owners := list(extract_keys(batch_slice)):
                    yield from rows_to_batches(
                        _partition_keys(
                            *map(np.concatenate, zip(*keys_and_owners)), num_buckets
                        ),
                        schema,
                        "keys",
                    )

    packed_df = texts.mapInArrow(pack_keys, _PACKED_SCHEMA)
    if required_buckets > num_buckets:
        split_fn = partial(
            _split_buckets,
            parts=math.ceil(required_buckets / num_buckets),
            schema=schema,
        )
        packed_df = (
            packed_df.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(split_fn, _PACKED_SCHEMA)
        )
    return packed_df.groupBy("bucket", "part").applyInArrow(
        _filter_shared_keys, "key BIGINT, doc_id BIGINT, band INT, spare INT"
    )


def _partition_keys(
    keys: np.ndarray, owners: np.ndarray, num_buckets: int
) -> Iterator[dict]:
    """Hash-partition keys into buckets numbered from 1, yielding one packed row per bucket.

    For a locally duplicated key, only the first occurrence goes to the unsalted bucket, where it matches occurrences
    from other batches. The rest are salted with their document id so that a hot key does not skew any bucket.
    """
    key_series = pd.Series(keys)
    home_buckets = np.where(
        key_series.duplicated(keep=False), _assign_buckets(keys, num_buckets), 0
    ).astype("<u4")
    salted_keys = (
        keys + owners["doc_id"].astype(HASH_DTYPE) * key_series.duplicated().to_numpy()
    )
    for bucket, packed in _pack_entries(
        _Entries(keys, owners, home_buckets), _assign_buckets(salted_keys, num_buckets)
    ):
        yield {"bucket": bucket, "part": 1, **packed}


def _split_buckets(
    batches: Iterator[pa.RecordBatch], parts: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for bucket, rows in groupby(iter_rows(batches, "keys"), itemgetter("bucket")):
        for entries in map(_unpack_entries, chunk_rows_by_size(rows, "keys")):
            packed_parts = _pack_entries(entries, _assign_buckets(entries.keys, parts))
            yield from rows_to_batches(
                (
                    {"bucket": bucket, "part": part, **packed}
                    for part, packed in packed_parts
                ),
                schema,
                "keys",
            )


def _filter_shared_keys(rows: pa.Table) -> pa.Table:
    truncated_keys, owners, home_buckets = _unpack_entries(rows.to_pylist())
    bucket_ids = np.where(home_buckets, home_buckets, rows["bucket"][0].as_py()).astype(
        np.int64
    )
    keys = truncated_keys.view("<i8") | bucket_ids << 8 * _KEY_BYTES
    is_shared = (home_buckets > 0) | pd.Series(keys).duplicated(keep=False).to_numpy()
    return pa.table(
        {
            "key": keys[is_shared],
            **{name: owners[name][is_shared] for name in OWNER_DTYPE.names},
        }
    )


def _assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (mix64(hashes) % num_buckets + 1).astype(np.min_scalar_type(num_buckets))


def _pack_entries(
    entries: _Entries, bucket_ids: np.ndarray
) -> Iterator[tuple[int, dict]]:
    """Serialize entries by bucket.

    Consecutive owner records are similar, so they are XOR-delta encoded and byte-transposed before compression.
    """
    order = np.argsort(bucket_ids, kind="stable")
    compressor = zstandard.ZstdCompressor(level=1)
    for indices in np.split(order, find_run_starts(bucket_ids[order])[1:]):
        keys, owners, home_buckets = (
            _as_byte_matrix(values.take(indices)) for values in entries
        )
        owners[1:] = owners[1:] ^ owners[:-1]
        packed = (
            keys[:, :_KEY_BYTES].copy().tobytes(),
            compressor.compress(owners.T.copy()),
            home_buckets.tobytes(),
        )
        yield int(bucket_ids[indices[0]]), dict(zip(_Entries._fields, packed))


def _unpack_entries(rows: Sequence[dict]) -> _Entries:
    def decode_owners(row: dict) -> np.ndarray:
        deltas = (
            np.frombuffer(zstandard.decompress(row["owners"]), np.uint8)
            .reshape(OWNER_DTYPE.itemsize, -1)
            .T.copy()
        )
        return np.bitwise_xor.accumulate(deltas.view(HASH_DTYPE))

    key_bytes = np.frombuffer(b"".join(row["keys"] for row in rows), np.uint8).reshape(
        -1, _KEY_BYTES
    )
    return _Entries(
        np.pad(key_bytes, [(0, 0), (0, HASH_DTYPE.itemsize - _KEY_BYTES)])
        .view(HASH_DTYPE)
        .ravel(),
        np.concatenate([decode_owners(row) for row in rows]).view(OWNER_DTYPE).ravel(),
        np.frombuffer(b"".join(row["homes"] for row in rows), "<u4"),
    )


def _as_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(len(values), -1)
