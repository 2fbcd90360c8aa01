from __future__ import annotations

import math

import duckdb
import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratebook.llm import bit_slices, queries
from ratebook.llm.top_k import build_index, quantise, search
from tests.support import assert_same_rows, get_dataset_path, create_df

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
NUMBERS = st.integers(-3, 3) | st.integers(-(2**30), 2**30)


@given(
    st.lists(NUMBERS, min_size=1, max_size=150),
    st.lists(NUMBERS, min_size=1, max_size=4),
    st.integers(1, 70),
)
def test_bit_sliced_multiplication_and_top_k_selection(values, factors, k):
    products = bit_slices.multiply_by_factors(
        bit_slices.resize_slices(bit_slices.to_slices(np.array(values)), 64),
        np.array(factors),
    )
    eligible_mask = bit_slices.pack_bits(np.ones((len(factors), len(values)), bool))
    columns, rows = bit_slices.select_top_k(products, eligible_mask, k)
    for column, factor in enumerate(factors):
        expected = sorted(
            sorted(range(len(values)), key=lambda row: -factor * values[row])[:k]
        )
        assert rows[columns == column].tolist() == expected
    assert bit_slices.values_at(products, columns, rows).tolist() == [
        factors[c] * values[r] for c, r in zip(columns, rows)
    ]


def test_sharded_search_matches_brute_force_with_ties_and_edge_case_vectors(spark):
    valid_vectors = np.random.default_rng(3).normal(0, 0.3, (300, 6)).tolist()
    valid_vectors[100:200] = [valid_vectors[0]] * 100
    valid_vectors += [[], [0.0] * 6, [1e12, -1e12], [0.5] * 9]
    invalid_vectors = [None, [None, 1.0], [math.nan], [-math.inf], [1e300]]
    rows = [
        *enumerate(valid_vectors + invalid_vectors),
        (None, [1.0]),
        (7, valid_vectors[7]),
    ]
    vectors_df = quantise(
        create_df(spark, VECTORS_SCHEMA, rows).withColumns(
            {"levels": F.lit(1), "shard": F.lit(1)}
        )
    )
    result = search(
        build_index(vectors_df, shard_rows=90),
        vectors_df.filter("vec_id != 7"),
        k=5,
        block_queries=100,
    )

    quantized = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in [*enumerate(valid_vectors), (7, valid_vectors[7])]
    ]
    expected = []
    for query_id, query_vector in quantized:
        scores = sorted(
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in quantized
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:5], 1)
            if query_id != 7
        ]
    assert_same_rows(result, expected)


def test_search_handles_fewer_than_k_candidates_and_empty_index(spark):
    vectors_df = quantise(create_df(spark, VECTORS_SCHEMA, [(1, [1.0]), (2, [-1.0])]))
    assert_same_rows(
        search(build_index(vectors_df), vectors_df),
        [(1, 1, 2, -4096), (2, 1, 1, -4096)],
    )
    assert search(build_index(vectors_df.limit(0)), vectors_df).count() == 0


def test_scores_are_clamped_to_int64_range(spark):
    vectors_df = quantise(
        create_df(spark, VECTORS_SCHEMA, [(1, [1e15]), (2, [-1e15]), (3, [1e15])])
    )
    result = search(build_index(vectors_df), vectors_df.filter("vec_id = 1"))
    assert_same_rows(result, [(1, 1, 3, 2**63 - 1), (1, 2, 2, -(2**63))])


def test_nearest_vectors_query_matches_duckdb(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{get_dataset_path('sf0.1')}/embeddings.parquet"
        ).create_view("embeddings")
        expected = pa.table(connection.sql(queries.NEAREST_VECTORS_SQL))
    assert_same_rows(
        queries.nearest_vectors(spark, get_dataset_path("sf0.1")), expected
    )
