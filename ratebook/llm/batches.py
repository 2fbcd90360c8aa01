"""Apply Python functions to a text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
_ROW_BYTES = 200


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of several texts, in order: ``vocabulary[codes[i]]`` belongs to text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(name).cast("string"), F.lit("")))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def derive_columns(
    df: DataFrame,
    text_col: str,
    keep_cols: Sequence[str],
    schema: str,
    derive_fn: Callable[[pa.Array], Mapping[str, Sequence]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``keep_cols`` followed by the ``schema`` columns, computed by ``derive_fn`` on slices of ``text_col``.

    Null text is treated as empty. A derived column replaces a passthrough column of the same name.
    """
    derived_schema = arrow_schema(schema)
    passthrough_cols = [
        name for name in keep_cols if name.lower() not in derived_schema.names
    ]
    aliases = [f"kept_{i}" for i in range(len(passthrough_cols))]
    input_df = df.select(*map(named, passthrough_cols), text_or_empty(text_col)).toDF(
        *aliases, "text"
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, "text", slice_bytes):
                columns = pa.RecordBatch.from_pydict(
                    derive_fn(chunk["text"]), derived_schema
                ).columns
                yield pa.record_batch(
                    [*chunk.columns[:-1], *columns], [*aliases, *derived_schema.names]
                )

    output_schema = StructType(
        [*input_df.schema.fields[:-1], *StructType.fromDDL(schema).fields]
    )
    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough_cols, *derived_schema.names
    )


def slice_batch(
    batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield contiguous slices holding at most ``max_bytes`` of ``column``, plus one value."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // max_bytes)
    for start, end in pairwise([*starts, len(sizes)]):
        yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch], payload_col: str) -> Iterator[dict]:
    """Iterate over rows as dicts, converting one slice at a time. Slices are sized by ``payload_col``."""
    return (
        row
        for batch in batches
        for chunk in slice_batch(batch, payload_col)
        for row in chunk.to_pylist()
    )


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_col: str
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in chunk_rows_by_size(rows, payload_col)
    )


def chunk_rows_by_size(
    rows: Iterable[dict], payload_col: str, target_size: int = SLICE_BYTES
) -> Iterator[list[dict]]:
    """Chunk consecutive rows, flushing once ``payload_col`` lengths plus per-row overhead reach ``target_size``."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        if (size := size + len(row[payload_col] or "") + _ROW_BYTES) >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def split_words(texts: pa.Array) -> EncodedWords:
    """Tokenize on ASCII whitespace (space and U+0009 to U+000D)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(token_lists).to_numpy()
    )
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty],
        text_indices[non_empty],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
