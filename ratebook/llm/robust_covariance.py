"""Distributed minimum covariance determinant (MCD) estimation for any number of groups of any size.

The MCD estimate is the mean and covariance of a group's most concentrated majority. It is computed by concentration
steps (Rousseeuw and Van Driessen, 1999) starting from the coordinate-wise median: select the points nearest to the
current estimate, then refit on them. Each step uses all points without collecting or sorting a group. Moments are
pre-aggregated into narrow distance bins (shells) before the shuffle, and the innermost bins are then summed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import arrow_schema
from ratebook.operators.joins import Lookup, join_lookup

ESTIMATES_SCHEMA = "group BIGINT, center ARRAY<DOUBLE>, whitening ARRAY<DOUBLE>, log_determinant DOUBLE, settled BOOLEAN"

# Round coordinates to a power-of-two grid so that sums are exact in any order and medians see few distinct values.
_GRID = 32
_SHELLS_PER_DOUBLING = 16


def fit_mcd(
    points: DataFrame,
    dimensions: int,
    support_fraction: float = 0.6,
    min_points: int = 30,
    tolerance: float = 1e-3,
    max_steps: int = 20,
) -> Lookup:
    """Fit an MCD estimate to the ``point`` arrays of each ``group`` with at least ``min_points`` rows.

    ``support_fraction`` is the fraction of a group used for the estimate; the rest may be outliers. Coordinates must
    be scaled so that the smallest meaningful spread is 1, because the identity is added to each covariance matrix to
    keep it invertible even if most points are identical. A group has converged (``settled``) once a step lowers its
    log-determinant by less than ``tolerance``.
    """
    coordinates = [f"x{axis}" for axis in range(dimensions)]
    rounded_columns = (
        F.rint(F.col("point")[axis] * _GRID) / _GRID for axis in range(dimensions)
    )
    points = points.select("group", *rounded_columns).toDF("group", *coordinates)

    medians_df = points.groupBy("group").agg(
        F.count("*").alias("n"), F.array(*map(F.median, coordinates)).alias("center")
    )
    initial_values = (
        F.lit(np.eye(dimensions).ravel().tolist()),
        F.lit(math.inf),
        F.lit(False),
    )
    columns = arrow_schema(ESTIMATES_SCHEMA).names
    estimates = Lookup(
        medians_df.filter(F.col("n") >= min_points)
        .select("group", "center", *initial_values)
        .toDF(*columns)
    )
    for _ in range(max_steps):
        if estimates.rows.filter(~F.col("settled")).count() == 0:
            break
        unconverged_df = join_lookup(points, estimates, ["group"]).filter(
            ~F.col("settled")
        )
        updated_df = _run_concentration_step(
            unconverged_df, coordinates, support_fraction, tolerance
        )
        estimates = Lookup(
            updated_df.unionByName(estimates.rows.filter("settled")).hint("rebalance")
        )
    return estimates


def squared_mahalanobis_distance(coordinates: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance from a point, given as SQL expressions, to the estimate in its row."""
    dimensions = len(coordinates)
    deviations = [
        f"({coordinate} - center[{axis}])"
        for axis, coordinate in enumerate(coordinates)
    ]
    row_terms = (
        [
            f"whitening[{row * dimensions + axis}] * {deviations[axis]}"
            for axis in range(row + 1)
        ]
        for row in range(dimensions)
    )
    whitened = map(" + ".join, row_terms)
    return F.expr(" + ".join(f"pow({value}, 2)" for value in whitened))


def chi_square_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the normal approximation to the cube root of ``X / dof`` (Wilson and Hilferty, 1931).

    ``X`` is a chi-square variable with ``dof`` degrees of freedom.
    """
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance))


def _run_concentration_step(
    points_with_estimates: DataFrame,
    coordinates: Sequence[str],
    support_fraction: float,
    tolerance: float,
) -> DataFrame:
    factors = ["1D", *coordinates]
    moment_exprs = [
        f"sum({factors[row]} * {factors[column]})"
        for row, column in zip(*np.tril_indices(len(factors)))
    ]
    distance_bin = F.floor(
        F.log2(1 + squared_mahalanobis_distance(coordinates)) * _SHELLS_PER_DOUBLING
    )
    binned_df = (
        points_with_estimates.groupBy(
            "group", "log_determinant", distance_bin.alias("shell")
        )
        .agg(F.expr(f"array({', '.join(moment_exprs)})").alias("moments"))
        .groupBy("group", "log_determinant")
        .agg(
            F.sort_array(F.collect_list(F.struct("shell", "moments")))["moments"].alias(
                "shells"
            )
        )
    )
    schema = arrow_schema(ESTIMATES_SCHEMA)

    def fit_group(
        group: pa.Scalar, previous_log_determinant: pa.Scalar, moments: pa.Scalar
    ) -> dict:
        center, covariance = _compute_trimmed_moments(
            np.array(moments.as_py()), len(coordinates), support_fraction
        )
        cholesky_factor = np.linalg.cholesky(covariance + np.eye(len(coordinates)))
        log_determinant = 2 * float(np.log(cholesky_factor.diagonal()).sum())
        converged = previous_log_determinant.as_py() - log_determinant < tolerance
        return dict(
            zip(
                schema.names,
                (
                    group.as_py(),
                    center,
                    np.linalg.inv(cholesky_factor).ravel(),
                    log_determinant,
                    converged,
                ),
            )
        )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(fit_group, *batch.columns)), schema
            )

    return binned_df.mapInArrow(fit_batches, ESTIMATES_SCHEMA)


def _compute_trimmed_moments(
    bin_moments: np.ndarray, dimensions: int, support_fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance of the innermost points. Points in the boundary bin get equal partial weight."""
    counts = bin_moments[:, 0]
    remaining_support = support_fraction * counts.sum() - (counts.cumsum() - counts)
    moments = np.zeros((dimensions + 1, dimensions + 1))
    moments[np.tril_indices(dimensions + 1)] = (
        np.clip(remaining_support / counts, 0, 1) @ bin_moments
    )
    moments = (moments + np.tril(moments, -1).T) / moments[0, 0]
    center = moments[0, 1:]
    # Consistency correction: a trimmed normal retains only this fraction of its variance (Croux and Haesbroeck, 1999).
    cutoff = chi_square_quantile(support_fraction, dimensions) / (dimensions + 2)
    variance_ratio = (
        _wilson_hilferty_distribution(dimensions + 2).cdf(cutoff ** (1 / 3))
        / support_fraction
    )
    return center, (moments[1:, 1:] - np.outer(center, center)) / variance_ratio
