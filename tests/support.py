"""Helpers for loading test datasets and comparing results as multisets of rows."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cache
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratebook.operators.joins import join_partners
from ratebook.queries.dataset import TABLE_SCHEMAS
from ratebook.sources.tables import FolderTable

# Low thresholds make small datasets exercise the same code paths as large datasets on a cluster.
CLUSTER_LIKE_SETTINGS = {
    "spark.ratebook.pieceBytes": "700",
    "spark.ratebook.broadcastBytes": "-1",
    "spark.ratebook.partnersPerTask": "2",
    "spark.ratebook.rowsPerTask": "3",
    "spark.ratebook.tableBuckets": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_dataset_path(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@cache
def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in (name for name in TABLE_SCHEMAS if name in statement):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(statement))


def create_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are set to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_before_write(table_path: str, earlier_writes: int = 0):
    """Allow ``earlier_writes`` writes to the table, then raise ``Stopped`` before the next one."""
    original_write = FolderTable._write
    write_counter = count()

    def write_or_raise(table: FolderTable, *args) -> None:
        if table.path == table_path and next(write_counter) >= earlier_writes:
            raise Stopped
        original_write(table, *args)

    with patch.object(FolderTable, "_write", write_or_raise):
        yield


@contextmanager
def counting_pairings(module: str):
    """Yield a list that records the output row count of each many-to-many join in ``module``."""
    row_counts = []

    def join_and_count(*args) -> DataFrame:
        joined_df = join_partners(*args)
        row_counts.append(joined_df.count())
        return joined_df

    with patch(f"{module}.join_partners", join_and_count):
        yield row_counts


def collect_records(rows: DataFrame | pa.Table | Iterable) -> list:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    normalized_rows = (
        tuple(map(_normalize_value, row.values() if isinstance(row, dict) else row))
        for row in collect_records(rows)
    )
    return sorted(normalized_rows, key=_row_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert multiset equality, tolerating float rounding in sums. Column names must match if both sides have them."""
    actual = collect_records(actual)
    expected = collect_records(expected)
    if (
        actual
        and expected
        and isinstance(actual[0], dict)
        and isinstance(expected[0], dict)
    ):
        assert list(actual[0]) == list(expected[0])
    for actual_row, expected_row in zip(tuples(actual), tuples(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (True, 0.0) if math.isnan(value) else (False, value)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
