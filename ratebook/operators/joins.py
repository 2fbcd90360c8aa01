"""Joins between a large fact table and a lookup side whose size is not known in advance.

The lookup side is materialized and measured first. If it is small, it is broadcast to avoid shuffling the
fact table. Otherwise both sides go through a plain shuffle, which lets adaptive query execution (AQE)
split skewed partitions. AQE cannot do this when a join input comes directly from an aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ratebook.functions.hashing import row_hash
from ratebook.operators.partitioning import repartition_by_keys
from ratebook.scratch import materialize
from ratebook.session import BROADCAST_BYTES, PARTNERS_PER_TASK, ROWS_PER_TASK

_SORT_KEY = "_sort_key"
_FIELD_BYTES = 12
_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp"}


class Lookup:
    """A materialized join input with size statistics, reusable across joins."""

    def __init__(self, rows: DataFrame):
        metrics = Observation()
        self.rows = materialize(
            rows.observe(
                metrics, F.count("*").alias("rows"), _total_bytes(rows).alias("bytes")
            )
        )
        self.count: int = metrics.get["rows"]
        self.small: bool = metrics.get["bytes"] <= BROADCAST_BYTES.of(rows.sparkSession)

    def narrowed(self, *columns: Column | str) -> Lookup:
        """Return a projection of this lookup without materializing or measuring it again."""
        projected = copy(self)
        projected.rows = self.rows.select(*columns)
        return projected


def _total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate for the total uncompressed size, based on actual values rather than optimizer estimates."""
    length_exprs = [
        f"zeroifnull(octet_length(CAST(`{name}` AS {'BINARY' if dtype == 'binary' else 'STRING'})))"
        for name, dtype in rows.dtypes
        if dtype not in _FIXED_WIDTH_TYPES
    ]
    row_bytes = " + ".join([f"{_FIELD_BYTES * len(rows.columns)}L", *length_exprs])
    return F.expr(f"zeroifnull(sum({row_bytes}))")


def join_lookup(
    facts: DataFrame,
    side: DataFrame | Lookup,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``facts`` with a lookup that has at most a few rows per join key."""
    lookup = _as_lookup(side)
    join_fn = join_groups if nulls_match else DataFrame.join
    if lookup.small:
        return join_fn(facts, F.broadcast(lookup.rows), list(keys), how)
    sort_merge_side = _with_sort_key(lookup.rows, keys).hint("merge")
    return join_fn(
        _with_sort_key(facts, keys), sort_merge_side, [_SORT_KEY, *keys], how
    ).drop(_SORT_KEY)


def join_partners(
    facts: DataFrame, side: DataFrame | Lookup, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``facts`` with a lookup that may have a very large number of rows per join key.

    AQE only sees input sizes, so it misses skew caused by join fan-out. If a key is skewed and the lookup can
    be broadcast, the facts are first repartitioned evenly. If it cannot be broadcast, that key's lookup rows
    are salted and its fact rows are replicated for each salt value to spread the work across tasks.
    """
    lookup = _as_lookup(side)
    num_slices = F.ceil(F.count("*") / PARTNERS_PER_TASK.of(facts.sparkSession))
    skewed_keys = (
        lookup.rows.groupBy(*keys)
        .agg(num_slices.alias("_slices"))
        .filter(F.col("_slices") > 1)
    )
    if skewed_keys.isEmpty():
        return join_lookup(facts, lookup, keys, how)
    if lookup.small:
        return join_lookup(
            repartition_by_keys(facts, *facts.columns), lookup, keys, how
        )
    return _sliced_join(facts, lookup, Lookup(skewed_keys), keys, how)


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on grouping keys using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def deduplicate_join_output(rows: DataFrame) -> DataFrame:
    """Deduplicate the output of a many-to-many join, scaling the partition count with the row count.

    A plain ``distinct`` would first aggregate each join task's entire output in that task's memory.
    """
    materialized = Lookup(rows)
    num_tasks = math.ceil(materialized.count / ROWS_PER_TASK.of(rows.sparkSession))
    return repartition_by_keys(
        materialized.rows, *rows.columns, min_tasks=num_tasks
    ).distinct()


def _sliced_join(
    facts: DataFrame, lookup: Lookup, skewed_keys: Lookup, keys: Sequence[str], how: str
) -> DataFrame:
    num_slices = F.coalesce("_slices", F.lit(1))
    salted_lookup = join_lookup(lookup.rows, skewed_keys, keys, "left").select(
        *lookup.rows.columns,
        F.pmod(row_hash(lookup.rows.columns), num_slices).alias("_slice"),
        F.lit(True).alias("_matched"),
    )
    return (
        _with_sort_key(join_lookup(facts, skewed_keys, keys, "left"), keys)
        .withColumn("_slice", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .join(
            _with_sort_key(salted_lookup, keys).hint("merge"),
            [_SORT_KEY, *keys, "_slice"],
            how,
        )
        .filter(F.col("_matched") | F.isnull("_slices"))
        .drop(_SORT_KEY, "_slices", "_slice", "_matched")
    )


def _with_sort_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hash of the join keys as the leading sort key. Long file names with common prefixes are slow to sort."""
    # Cast to string so that equal keys get the same hash even if the two sides use different integer types.
    return rows.withColumn(
        _SORT_KEY, F.xxhash64(*(F.col(key).cast("string") for key in keys))
    )


def _as_lookup(side: DataFrame | Lookup) -> Lookup:
    return side if isinstance(side, Lookup) else Lookup(side)
