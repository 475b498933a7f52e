"""Weighted least squares for a two-way fixed effects model with very many units and few periods.

A unit's optimal effect is its mean residual, so the unit effects drop out of the normal equations. Spark
aggregates the reduced system, one equation per period, and the driver solves it.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.frames import create_small_df
from forecourt.operators.skew import Lookup
from forecourt.workspace import materialize

# Up to this many periods, the full matrix is collected to the driver. Above it, Spark computes matrix-vector products.
MAX_DENSE_PERIODS = 1000
TOLERANCE = 1e-11
MAX_ITERATIONS_PER_PERIOD = 10


def _demean_by_unit(column: str) -> Column:
    """Subtract the unit's weighted mean from ``column``. Each unit has at most one row per period."""
    window = Window.partitionBy("unit")
    return F.col(column) - F.sum(F.col("weight") * F.col(column)).over(window) / F.sum(
        "weight"
    ).over(window)


def _with_effects(
    cells: DataFrame, periods: np.ndarray, effects: np.ndarray
) -> DataFrame:
    effects_df = create_small_df(
        cells.sparkSession,
        zip(periods.tolist(), effects.tolist()),
        "period int, effect double",
    )
    return Lookup(effects_df, ["period"]).join(cells, spread_by="unit")


def _period_sums(cells: DataFrame, column: str) -> np.ndarray:
    """Return rows of (period, total weight, weighted sum of ``column`` demeaned by unit), sorted by period."""
    demeaned = cells.withColumn("centred", F.col("weight") * _demean_by_unit(column))
    return np.array(
        sorted(demeaned.groupBy("period").sum("weight", "centred").collect()), float
    ).reshape(-1, 3)


def _solve_dense(
    cells: DataFrame, periods: np.ndarray, weights: np.ndarray, target: np.ndarray
) -> np.ndarray:
    units = cells.groupBy("unit").agg(
        F.collect_list(F.struct("period", "weight")).alias("own"),
        F.sum("weight").alias("total"),
    )
    period_pairs = units.selectExpr(
        "own", "total", "inline(own) AS (row, row_weight)"
    ).selectExpr("*", "inline(own)")
    overlaps = (
        period_pairs.groupBy("row", "period")
        .agg(F.expr("sum(row_weight / total * weight)"))
        .collect()
    )
    rows, columns, values = np.array(overlaps, float).reshape(-1, 3).T
    matrix = np.diag(weights)
    matrix[np.searchsorted(periods, rows), np.searchsorted(periods, columns)] -= values
    # The matrix is singular, as effects are identified only up to a constant. All solutions give the same fitted values.
    scale = weights**-0.5
    eigenvalues, eigenvectors = np.linalg.eigh(matrix * np.outer(scale, scale))
    nonzero = eigenvalues > TOLERANCE
    return scale * (
        eigenvectors[:, nonzero]
        @ (eigenvectors[:, nonzero].T @ (scale * target) / eigenvalues[nonzero])
    )


def _solve_conjugate_gradient(
    cells: DataFrame, periods: np.ndarray, weights: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve by preconditioned conjugate gradient, which takes at most one iteration per period in exact arithmetic."""
    effects, residual = np.zeros(len(periods)), target
    direction = residual / weights
    for _ in range(MAX_ITERATIONS_PER_PERIOD * len(periods)):
        if np.abs(residual / weights).max() <= TOLERANCE:
            return effects
        if not np.isfinite(residual).all():
            break
        matvec = _period_sums(_with_effects(cells, periods, direction), "effect")[:, 2]
        residual_norm_sq = residual @ (residual / weights)
        step = residual_norm_sq / (direction @ matvec)
        effects = effects + step * direction
        residual = residual - step * matvec
        direction = (
            residual / weights
            + direction * (residual @ (residual / weights)) / residual_norm_sq
        )
    raise ArithmeticError("The period effects did not converge")


def fit_two_way(cells: DataFrame) -> DataFrame:
    """Add ``fitted`` to ``cells``, which has one row per ``unit`` and ``period`` with a ``weight`` and mean ``value``."""
    cells = materialize(cells)
    periods, weights, target = _period_sums(cells, "value").T
    periods = periods.astype(int)
    solve = (
        _solve_dense if len(periods) <= MAX_DENSE_PERIODS else _solve_conjugate_gradient
    )
    fitted = _with_effects(cells, periods, solve(cells, periods, weights, target))
    return fitted.withColumn(
        "fitted", F.col("value") - _demean_by_unit("value") + _demean_by_unit("effect")
    ).drop("effect")
