"""Repartitioning helpers for rows that are expensive to process relative to their size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.fields import list_length
from ratebook.session import ROWS_PER_TASK


def repartition_by_keys(
    df: DataFrame, *keys: Column | str, max_tasks: int | None = None, min_tasks: int = 1
) -> DataFrame:
    """Repartition by ``keys``, defaulting to the larger of the core count and the configured shuffle partitions.

    A row that references a file is tiny but can represent minutes of work. The partition count is explicit
    because adaptive query execution coalesces by byte size and would put all such rows in one task.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    num_tasks = max(
        spark.sparkContext.defaultParallelism, shuffle_partitions, min_tasks
    )
    return df.repartition(min(num_tasks, max_tasks or num_tasks), *keys)


def repartition_for_explode(
    df: DataFrame, sliced_col: str, replicated_col: str
) -> DataFrame:
    """Split and repartition oversized rows before exploding two array columns into their Cartesian product.

    A row whose product exceeds the per-task row limit is split into several rows, each with a slice of
    ``sliced_col`` and a full copy of ``replicated_col``. Only those rows are shuffled.
    """
    max_rows = ROWS_PER_TASK.of(df.sparkSession)
    is_oversized = list_length(sliced_col) * list_length(replicated_col) > max_rows
    slice_length = F.ceil(
        max_rows / F.greatest(list_length(replicated_col), F.lit(1))
    ).cast("int")
    slices = (
        df.filter(is_oversized)
        .withColumn("_row", F.xxhash64(replicated_col, F.array_size(sliced_col)))
        .withColumn(
            "_start",
            F.explode(F.sequence(F.lit(1), F.array_size(sliced_col), slice_length)),
        )
        .withColumn(sliced_col, F.slice(sliced_col, F.col("_start"), slice_length))
    )
    return df.filter(~is_oversized).unionByName(
        repartition_by_keys(slices, "_start", "_row").drop("_start", "_row")
    )
