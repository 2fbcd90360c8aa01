"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.joins import Lookup, join_groups, join_lookup
from ratebook.session import ROWS_PER_TASK

MEDIAN = Fraction(1, 2)

# Values are bucketed into log-scale bands, each about 2% wide.
_BANDS_PER_DOUBLING = 32


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's row count n (``rows``) and, for each named quantile q, its ceil(q * n)-th smallest value.

    Values must not be null or negative. ``weight`` optionally names a column of frequency weights.

    Unlike Spark's ``percentile``, this never collects all of a group's values in one task. It counts each
    distinct value, builds a histogram of narrow bands to locate each target rank, and sorts only the
    distinct values in the bands that contain one.
    """
    count = F.count("*") if weight is None else F.sum(weight)
    band = F.floor(F.log2(F.greatest(value_col, F.lit(5e-324))) * _BANDS_PER_DOUBLING)
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(count.alias("_count"))
        .withColumn("_band", band)
    )

    band_window = Window.partitionBy(*keys).orderBy("_band")
    histogram = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_size"))
        .withColumns(
            {
                "_below": F.sum("_size").over(
                    band_window.rowsBetween(Window.unboundedPreceding, 0)
                )
                - F.col("_size"),
                "rows": F.sum("_size").over(
                    band_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
    )
    ranks_in_band = {
        name: _quantile_rank(quantile) - F.col("_below")
        for name, quantile in quantiles.items()
    }
    has_target_rank = F.greatest(
        F.lit(False),
        *(rank.between(1, F.col("_size")) for rank in ranks_in_band.values()),
    )

    value_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = join_groups(
        value_counts, histogram.filter(has_target_rank), [*keys, "_band"]
    ).withColumn("_last", F.sum("_count").over(value_window))
    first_rank = F.col("_last") - F.col("_count") + 1
    return ranked.groupBy(*keys).agg(
        F.max("rows").alias("rows"),
        *(
            F.max(
                F.when(rank.between(first_rank, F.col("_last")), F.col(value_col))
            ).alias(name)
            for name, rank in ranks_in_band.items()
        ),
    )


def skew_aware_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the same medians as :func:`exact_quantiles`, at lower cost when most groups are small.

    Rows are first counted by group key hash. Groups that fit in a task need one shuffle and a sort;
    only the skewed groups use the histogram approach.
    """
    hashed = df.select(*keys, value_col, F.xxhash64(*keys).alias("_group"))
    skewed_groups = Lookup(
        hashed.groupBy("_group")
        .count()
        .filter(F.col("count") > ROWS_PER_TASK.of(df.sparkSession))
    )
    if not skewed_groups.count:
        return sort_based_medians(df, keys, value_col, output_col)
    skewed_rows, other_rows = (
        join_lookup(hashed, skewed_groups, ["_group"], how)
        for how in ("left_semi", "left_anti")
    )
    skewed_medians = exact_quantiles(skewed_rows, keys, value_col, {output_col: MEDIAN})
    return skewed_medians.unionByName(
        sort_based_medians(other_rows, keys, value_col, output_col)
    )


def sort_based_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute group medians with one shuffle and one sort. Each group must fit in a single task."""
    # Leading with the hash lets the sort compare integers and rarely the full keys.
    count = F.lit(1) if weight is None else F.col(weight)
    hashed = df.select(
        *keys, value_col, count.alias("_count"), F.xxhash64(*keys).alias("_group")
    )
    window = Window.partitionBy("_group", *keys).orderBy(value_col)
    full_window, running_window = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (Window.unboundedFollowing, 0)
    )
    ranked = hashed.withColumns(
        {
            "rows": F.sum("_count").over(full_window),
            "_last": F.sum("_count").over(running_window),
        }
    )
    is_median = _quantile_rank(MEDIAN).between(
        F.col("_last") - F.col("_count") + 1, F.col("_last")
    )
    return ranked.filter(is_median).select(
        *keys, "rows", F.col(value_col).alias(output_col)
    )


def _quantile_rank(quantile: Fraction) -> Column:
    """Return max(ceil(quantile * rows), 1), using integer arithmetic to avoid floating-point error."""
    rounded_up = F.expr(
        f"(`rows` * {quantile.numerator} + {quantile.denominator - 1}) DIV {quantile.denominator}"
    )
    return F.greatest(rounded_up, F.lit(1))
