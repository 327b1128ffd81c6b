"""Penalised cubic B-splines (Eilers and Marx, 1996) that scale to any number of points.

Spark aggregates the points to eleven moments per knot interval. The resulting 10x10 linear system is solved
for each candidate penalty, and the best one is selected by generalised cross-validation (GCV).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, floor, get, least, lit

from halfstar.functions.scale import clamp
from halfstar.operators.loess import CURVE_STEPS
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.scratch import materialize_with_metrics

N_SPLINES = 10
N_INTERVALS = N_SPLINES - 3
PENALTIES = tuple(10 ** (half / 2) for half in range(13))

# Row i holds the coefficients of 1, t, t^2, t^3 for the i-th of the four basis functions active on an interval.
_BASIS_COEFFICIENTS = (
    np.array([[1, -3, 3, -1], [4, 0, -6, 3], [1, 3, 3, -3], [0, 0, 0, 1]]) / 6
)
_SECOND_DIFFERENCES = np.diff(np.eye(N_SPLINES), n=2, axis=0)
_ROUNDING_TOLERANCE = 1e-13  # Relative to the sum of squares of y; a smaller RSS is treated as an exact fit


@dataclass(frozen=True)
class Spline:
    """A spline fitted on ``[lowest, highest]``; ``edf`` is its effective degrees of freedom."""

    lowest: float
    highest: float
    coefficients: np.ndarray
    covariance: np.ndarray
    penalty: float
    edf: float
    gcv: float

    def at(self, x: Column) -> Column:
        """Evaluate the spline as a column expression, clamping ``x`` to the fitted range."""
        interval, t = _locate_knot_interval(
            clamp(x, self.lowest, self.highest), self.lowest, self.highest
        )
        cubics = (
            np.lib.stride_tricks.sliding_window_view(self.coefficients, 4)
            @ _BASIS_COEFFICIENTS
        )
        c0, c1, c2, c3 = (get(lit(column.tolist()), interval) for column in cubics.T)
        return c0 + t * (c1 + t * (c2 + t * c3))

    def band(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fitted values and standard errors at ``x``, which must be within the fitted range."""
        position = (x - self.lowest) / (self.highest - self.lowest) * N_INTERVALS
        interval = np.minimum(position.astype(int), N_INTERVALS - 1)
        basis = np.zeros((len(x), N_SPLINES))
        values = (
            np.vander(position - interval, 4, increasing=True) @ _BASIS_COEFFICIENTS.T
        )
        np.put_along_axis(basis, interval[:, None] + np.arange(4), values, axis=1)
        return basis @ self.coefficients, np.sqrt(
            ((basis @ self.covariance) * basis).sum(axis=1)
        )


def fit_spline(
    points: DataFrame, x: str, y: str, weight: str | None = None
) -> Spline | None:
    """Fit ``y`` against ``x``, ignoring missing values. Return None if ``x`` has fewer than ten distinct values.

    ``weight`` names a column of relative precisions, such as the sample size of each mean rating.
    """
    valid_points = points.selectExpr(
        f"double({x}) AS x", f"double({y}) AS y", f"double({weight or 1}) AS w"
    ).dropna()
    per_x = valid_points.groupBy("x").agg(
        expr("count(*) AS n"),
        expr("sum(w) AS w"),
        expr("sum(w * y) AS wy"),
        expr("sum(w * y * y) AS wyy"),
    )
    sums = {name: F.sum(name) for name in ("n", "w", "wy", "wyy")}
    per_x, metrics = materialize_with_metrics(
        per_x, distinct=count("*"), lowest=F.min("x"), highest=F.max("x"), **sums
    )
    if metrics["distinct"] < N_SPLINES:
        return None

    x_min = metrics["lowest"]
    x_max = metrics["highest"]
    n = metrics["n"]
    mean = metrics["wy"] / metrics["w"]
    mean_weight = metrics["w"] / n
    gram, rhs = (
        term / mean_weight
        for term in _build_normal_equations(per_x, x_min, x_max, mean)
    )
    sum_squares = metrics["wyy"] / mean_weight

    def solve(penalty: float) -> Spline:
        inverse = np.linalg.inv(
            gram + penalty * _SECOND_DIFFERENCES.T @ _SECOND_DIFFERENCES
        )
        centred_coefs = inverse @ rhs
        edf = float(np.trace(inverse @ gram))
        rss = float(
            sum_squares
            - n * mean**2
            - 2 * centred_coefs @ rhs
            + centred_coefs @ gram @ centred_coefs
        )
        variance = rss / (n - edf) if rss > _ROUNDING_TOLERANCE * sum_squares else 0.0
        return Spline(
            x_min,
            x_max,
            centred_coefs + mean,
            inverse * variance,
            penalty,
            edf,
            gcv=variance / (n - edf),
        )

    return min(map(solve, PENALTIES), key=lambda spline: (spline.gcv, -spline.penalty))


def fit_spline_curve(
    points: DataFrame, x: str, y: str, steps: int = CURVE_STEPS
) -> DataFrame:
    """Return ``step, x, fit, se, penalty`` on an evenly spaced grid, or no rows if a spline cannot be fitted."""
    rows = []
    if spline := fit_spline(points, x, y):
        grid = np.linspace(spline.lowest, spline.highest, steps)
        rows = [
            (*point, spline.penalty)
            for point in zip(range(steps), grid, *spline.band(grid))
        ]
    return create_local_dataframe(
        points.sparkSession,
        rows,
        "step int, x double, fit double, se double, penalty double",
    )


def _build_normal_equations(
    per_x: DataFrame, x_min: float, x_max: float, mean: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``B'WB`` and ``B'W(y - mean)`` for the basis matrix ``B`` in a single aggregation."""
    interval, t = _locate_knot_interval(col("x"), x_min, x_max)
    binned = per_x.select(
        interval.alias("knot"),
        t.alias("t"),
        "w",
        (col("wy") - col("w") * mean).alias("wy"),
    )
    moments = binned.groupBy("knot").agg(
        array(*(expr(f"sum(w * pow(t, {power}))") for power in range(7))),
        array(*(expr(f"sum(wy * pow(t, {power}))") for power in range(4))),
    )
    gram = np.zeros((N_SPLINES, N_SPLINES))
    rhs = np.zeros(N_SPLINES)
    for knot, t_moments, y_moments in moments.collect():
        basis_slice = slice(knot, knot + 4)
        gram[basis_slice, basis_slice] += (
            _BASIS_COEFFICIENTS
            @ np.lib.stride_tricks.sliding_window_view(t_moments, 4)
            @ _BASIS_COEFFICIENTS.T
        )
        rhs[basis_slice] += _BASIS_COEFFICIENTS @ y_moments
    return gram, rhs


def _locate_knot_interval(
    x: Column, x_min: float, x_max: float
) -> tuple[Column, Column]:
    """Return the index of the knot interval containing ``x`` and the relative position within it, from 0 to 1."""
    position = (x - x_min) / (x_max - x_min) * N_INTERVALS
    interval = least(floor(position).cast("int"), lit(N_INTERVALS - 1))
    return interval, position - interval
