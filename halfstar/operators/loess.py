"""LOESS: local quadratic regression with tricube weights (Cleveland, 1979).

Intended for series already aggregated to one point per year, month or week, so their length is bounded by the
date range rather than the number of ratings. Each series is fitted in its own task. If the number of points
grows with the data, use `halfstar.operators.splines`.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

cloudpickle.register_pickle_by_value(
    sys.modules[__name__]
)  # Executors may not have this package installed

SPAN = 0.75
CURVE_STEPS = 80
MIN_NEIGHBORS = 6  # Leaves at least four points with nonzero weight, one more than a quadratic needs
_WEIGHTS_PER_BLOCK = 1 << 15  # Small enough to fit in the CPU cache


def loess(
    points: DataFrame,
    x: str,
    y: str,
    by: str | None = None,
    span: float = SPAN,
    steps: int = CURVE_STEPS,
) -> DataFrame:
    """Fit a LOESS curve and return ``step, x, fit, se`` at ``steps`` evenly spaced grid points.

    If the string column ``by`` is given, one curve is fitted per value. Input points are weighted equally and
    must have distinct ``x``. Each local fit uses the nearest ``span`` fraction of them. A series with too few
    points returns no rows.
    """
    if not 0 < span <= 1:
        raise ValueError("span must lie in (0, 1]")
    series = points.select(
        (col(by) if by else lit("")).alias("series"),
        col(x).cast("double").alias("x"),
        col(y).cast("double").alias("y"),
    ).dropna(subset=["x", "y"])
    curves = series.groupBy("series").applyInArrow(
        lambda table: _fit_series(table, span, steps),
        "series string, step int, x double, fit double, se double",
    )
    return curves.withColumnRenamed("series", by) if by else curves.drop("series")


def _fit_series(points: pa.Table, span: float, steps: int) -> pa.Table:
    x = points["x"].to_numpy()
    y = points["y"].to_numpy()
    n_neighbors = int(span * len(x))
    grid = fit = se = np.empty(0)
    if n_neighbors >= MIN_NEIGHBORS:
        grid = np.linspace(x.min(), x.max(), steps)
        weights = _fit_weights(x, grid, n_neighbors)
        fit = weights @ y
        se = np.sqrt(
            np.square(weights).sum(axis=1) * _residual_variance(x, y, n_neighbors)
        )
    labels = pa.repeat(points["series"][0], len(grid))
    return pa.table(
        {
            "series": labels,
            "step": np.arange(len(grid), dtype=np.int32),
            "x": grid,
            "fit": fit,
            "se": se,
        }
    )


def _residual_variance(x: np.ndarray, y: np.ndarray, n_neighbors: int) -> float:
    """Return the residual sum of squares divided by its equivalent degrees of freedom, computed in blocks."""
    rss = dof = 0.0
    block_size = max(1, _WEIGHTS_PER_BLOCK // len(x))
    for start in range(0, len(x), block_size):
        indices = np.arange(start, min(start + block_size, len(x)))
        residual_weights = -_fit_weights(x, x[indices], n_neighbors)
        residual_weights[indices - start, indices] += 1
        rss += np.square(residual_weights @ y).sum()
        dof += np.square(residual_weights).sum()
    return rss / dof


def _fit_weights(x: np.ndarray, targets: np.ndarray, n_neighbors: int) -> np.ndarray:
    """Return the smoother matrix: one row per target, whose fitted value is ``row @ y``.

    The quadratic is expanded in a polynomial basis that is orthonormal under the target's tricube weights.
    Unlike the normal equations, this is numerically stable for an isolated point far from all others.
    """
    offset = x - targets[:, None]
    radius = np.partition(np.abs(offset), n_neighbors - 1, axis=1)[
        :, n_neighbors - 1, None
    ]
    offset /= radius
    tricube_base = np.clip(1 - np.abs(offset * offset * offset), 0, None)
    tricube = tricube_base * tricube_base * tricube_base

    def inner_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (tricube * left * right).sum(axis=1, keepdims=True)

    basis: list[tuple[np.ndarray, np.ndarray]] = []
    at_points, at_target = np.ones_like(offset), np.ones_like(radius)
    for _ in range(3):
        for prev_at_points, prev_at_target in basis:
            projection = inner_product(at_points, prev_at_points)
            at_points, at_target = (
                at_points - projection * prev_at_points,
                at_target - projection * prev_at_target,
            )
        norm = np.sqrt(inner_product(at_points, at_points))
        basis.append((at_points / norm, at_target / norm))
        at_points, at_target = offset * at_points / norm, np.zeros_like(radius)
    return tricube * sum(at_points * at_target for at_points, at_target in basis)
