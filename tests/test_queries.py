"""Check every exact-result query against its reference SQL or a brute-force implementation.

Each query runs on two datasets: a standard one with the default settings, and an edge-case one with thresholds
so low that documents are chunked, nothing is broadcast and skewed keys are split.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from ratebook.queries.dataset import TABLE_SCHEMAS
from ratebook.queries.registry import get_all_queries, get_reference_sql
from tests.brute_force import Expected
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    create_arrow_table,
    assert_same_rows,
    get_dataset_path,
    run_sql,
    settings,
    tuples,
)

QUERIES = get_all_queries()
EXACT_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if get_reference_sql(query) or hasattr(Expected, name)
]


def run_queries(spark, data_dir: str, query_names: Iterable[str]) -> dict[str, Future]:
    """Run the given queries and return their completed futures, keyed by query name.

    Small jobs spend most of their time waiting, so batch queries run concurrently.
    Streaming queries run sequentially.
    """
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as streaming_pool:
        return {
            name: (streaming_pool if name.startswith("stream_") else batch_pool).submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module", params=["usual", "odd"])
def run(request, spark, odd_dir):
    """Run the queries selected for this test session and return the dataset path and their futures."""
    data_dir, overrides = (
        (get_dataset_path("sf0.01"), {})
        if request.param == "usual"
        else (odd_dir, CLUSTER_LIKE_SETTINGS)
    )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_result
    ]
    query_names = [case["name"] for case in cases if case["run"] == request.param]
    with settings(spark, overrides):
        return data_dir, run_queries(spark, data_dir, query_names)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_result(run, name):
    data_dir, futures = run
    reference_sql = get_reference_sql(QUERIES[name])
    expected = (
        run_sql(data_dir, reference_sql)
        if reference_sql
        else getattr(Expected(data_dir), name)()
    )
    actual = futures[name].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, expected)


def test_empty_tables_give_empty_results(spark, tmp_path):
    for table, schema in TABLE_SCHEMAS.items():
        pq.write_table(create_arrow_table(schema, []), tmp_path / f"{table}.parquet")
    results = {
        name: tuples(future.result())
        for name, future in run_queries(spark, str(tmp_path), QUERIES).items()
    }
    assert {name: rows for name, rows in results.items() if rows} == {
        "pending_count": [(0,)]
    }
