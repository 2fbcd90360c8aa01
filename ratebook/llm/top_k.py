"""Exact top-k search by inner product over a bit-sliced index of quantised vectors.

The index is a table with one row per shard of vectors. Queries travel in blocks, and each block meets each shard
in one task, which scores 64 rows per machine word and returns only k rows per query. Nothing is broadcast or
collected, and shards and blocks are dealt by id, so a very common vector makes no task larger.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm import bit_slices
from ratebook.operators.partitioning import spread
from ratebook.scratch import materialize

INDEX = "shard BIGINT, ids BINARY, dimensions BIGINT, slices BINARY"

_MAX_LEVEL = 2.0**63
# Queries are scored so many at a time that a slice of their sums has this many words and stays in the CPU's cache.
_WORDS_AT_ONCE = 1024
_PRODUCT_BYTES = 16 << 20
_FOUND = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


def quantise(
    vectors: DataFrame,
    scale: float = 64,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``vec_id`` and ``levels``, the list of floor(scale * x).

    A row takes no part if its id or vector is null, or if a component is null, not finite, or too large for a 64-bit
    level. Other columns are ignored.
    """
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: x * scale)
    return (
        vectors.select(
            F.col(id_column).cast("long").alias("vec_id"), scaled.alias("scaled")
        )
        .filter(
            F.isnotnull("vec_id") & F.forall("scaled", lambda x: F.abs(x) < _MAX_LEVEL)
        )
        .select("vec_id", F.transform("scaled", lambda x: F.floor(x)).alias("levels"))
    )


def build_index(quantised: DataFrame, shard_rows: int = 8192) -> DataFrame:
    """Index every row. The result is an ordinary table that can be stored and searched many times."""
    shards = max(1, math.ceil(quantised.count() / shard_rows))
    dealt = spread(quantised.withColumn("shard", _dealt(shards)), "shard")
    return materialize(dealt.groupBy("shard").applyInArrow(_index_shard, INDEX))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    exclude_self: bool = True,
    block_queries: int = 1024,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the k best rows for each of the quantised queries.

    Ties go to the smaller id, and a query with fewer than k candidates gets them all. Shorter vectors count as
    padded with zeros. Repeated rows of the index each take a rank; queries that share an id share one ranking.
    With ``exclude_self`` a query never finds its own id. An empty index or query set gives no rows.
    A score beyond 64 bits is given as the nearest that fits.
    """
    blocks = max(1, math.ceil(queries.count() / block_queries))
    shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    asked = queries.select(
        _each_of(shards).alias("shard"),
        _dealt(blocks).alias("block"),
        "vec_id",
        "levels",
    )
    stored = index.withColumn("block", _each_of(blocks))

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(block) and len(shard)):
            return _FOUND.empty_table()
        return _search_shard(shard.to_pylist()[0], block, k, exclude_self)

    asked, stored = (
        spread(side, "shard", "block").groupBy("shard", "block")
        for side in (asked, stored)
    )
    best = asked.cogroup(stored).applyInArrow(
        search_tile, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _dealt(parts: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts))


def _each_of(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1).cast("long")))


def _index_shard(rows: pa.Table) -> pa.Table:
    """Rows are stored by id, so that the first of several tied rows is the one that wins."""
    rows = rows.sort_by("vec_id")
    levels = _matrix(rows["levels"])
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "ids": [rows["vec_id"].to_numpy().astype("<i8").tobytes()],
            "dimensions": [levels.shape[1]],
            "slices": [bit_slices.to_slices(levels.T).tobytes()],
        }
    )


def _search_shard(shard: dict, block: pa.Table, k: int, exclude_self: bool) -> pa.Table:
    ids = np.frombuffer(shard["ids"], "<i8")
    query_ids = block["vec_id"].to_numpy()
    words = math.ceil(len(ids) / 64)
    slices = np.frombuffer(shard["slices"], bit_slices.WORD).reshape(
        -1, shard["dimensions"], words
    )
    scores = _inner_products(slices, _matrix(block["levels"])[:, : shard["dimensions"]])
    eligible = bit_slices.pack((ids != query_ids[:, None]) | (not exclude_self))
    query, row = bit_slices.highest(scores, eligible, k)
    return pa.table(
        [query_ids[query], ids[row], bit_slices.values_at(scores, query, row)],
        schema=_FOUND,
    )


def _inner_products(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sliced scores of all rows, with one column for each row of weights."""
    width = len(slices) + np.abs(weights).sum(axis=1, dtype=object).max().bit_length()
    words = slices.shape[-1]
    scores = np.zeros((width, len(weights), words), bit_slices.WORD)
    step = max(1, _WORDS_AT_ONCE // words)
    for products in _product_tables(bit_slices.resized(slices, width), weights):
        for first in range(0, len(weights), step):
            sums = scores[:, first : first + step]
            terms = (
                table.take(choices[first : first + step], axis=1)
                for table, choices in products
            )
            sums[:] = bit_slices.add_all(chain([sums], terms), sums.shape)
    return scores


def _product_tables(
    slices: np.ndarray, weights: np.ndarray
) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """For a few attributes at a time: their multiples by every weight that occurs, and which one each query needs."""
    products, held = [], 0
    for attribute, column in enumerate(weights.T):
        factors, choices = np.unique(column, return_inverse=True)
        products.append(
            (table := bit_slices.multiples(slices[:, attribute], factors), choices)
        )
        if (held := held + table.nbytes) >= _PRODUCT_BYTES:
            yield products
            products, held = [], 0
    yield products


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix
