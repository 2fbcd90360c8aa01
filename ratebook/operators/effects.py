"""Two-way additive models, ``y = row effect + column effect``, with all vectors stored in DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.joins import Lookup, join_lookup
from ratebook.scratch import materialize


def fit_ridge_row_effects(
    cells: DataFrame,
    row_key: str,
    column_keys: Sequence[str],
    tolerance: float,
    max_steps: int = 1_000,
) -> DataFrame:
    """Minimize the sum of (y - a - b)^2 over ``cells`` plus the sum of b^2, for column effects a and row effects b.

    Returns each ``row_key`` with its ``cells`` count and its ``effect``, within ``tolerance`` of the
    optimum. The ``cells`` DataFrame is scanned twice per iteration and should be materialized.

    Eliminating a gives (I + L) b = r, where L is a graph Laplacian. This is solved by conjugate gradients
    with a diagonal preconditioner, using the single-reduction variant (Chronopoulos and Gear, 1989).
    The inverse of I + L is non-negative and its rows sum to 1, so the maximum absolute residual bounds the
    error of every effect and serves as the convergence criterion.
    """
    initial_residuals = _sum_row_deviations(
        cells, row_key, column_keys
    ).withColumnRenamed("deviation", "residual")
    state = initial_residuals.withColumns(
        dict.fromkeys(["effect", "direction", "image"], F.lit(0.0))
    )
    residual = F.col("residual")
    preconditioned = residual / (F.col("cells") + 1)
    prev_norm = alpha = None
    for _ in range(max_steps):
        current = Lookup(state)
        max_residual, mean = current.rows.agg(
            F.max(F.abs(residual)), F.avg(preconditioned)
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return current.rows.select(row_key, "cells", "effect")

        # The effects sum to zero at the optimum. Centering each update removes the slowest-converging component.
        centered = preconditioned - mean
        by_cell = join_lookup(
            cells.drop("y"), current.narrowed(row_key, centered.alias("y")), [row_key]
        )
        state = materialize(
            current.rows.join(
                _sum_row_deviations(by_cell, row_key, column_keys).drop("cells"),
                row_key,
            )
        )
        matvec = centered + F.col("deviation")
        norm, curvature = state.agg(
            F.sum(residual * centered), F.sum(matvec * centered)
        ).first()

        beta = norm / prev_norm if prev_norm else 0.0
        alpha = (
            norm / (curvature - beta * norm / alpha) if prev_norm else norm / curvature
        )
        prev_norm = norm
        direction = centered + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("image")
        updates = {
            "effect": F.col("effect") + alpha * direction,
            "residual": residual - alpha * direction_matvec,
        }
        state = state.withColumns(
            {**updates, "direction": direction, "image": direction_matvec}
        ).drop("deviation")
    raise RuntimeError(f"The effects did not converge in {max_steps} steps.")


def _sum_row_deviations(
    cells: DataFrame, row_key: str, column_keys: Sequence[str]
) -> DataFrame:
    """For each ``row_key``, count the cells and sum the deviations of ``y`` from the column means."""
    means = cells.groupBy(*column_keys).agg(F.avg("y").alias("mean"))
    by_row = join_lookup(cells, means, column_keys).groupBy(row_key)
    return by_row.agg(
        F.count("*").alias("cells"),
        F.sum(F.col("y") - F.col("mean")).alias("deviation"),
    )
