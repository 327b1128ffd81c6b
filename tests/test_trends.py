"""Tests comparing LOESS and spline fits with dense-matrix reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from halfstar.operators.loess import loess
from halfstar.operators.splines import fit_spline, fit_spline_curve
from halfstar.queries import distributions, profiles
from halfstar.sources.local import create_local_dataframe
from tests.comparing import run_sql
from tests.frames import to_pandas


def dense_loess(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    def compute_hat_row(x0: float) -> np.ndarray:
        distance = np.abs(x - x0)
        bandwidth = np.sort(distance)[int(0.75 * len(x)) - 1]
        sqrt_weight = np.sqrt(
            np.where(distance < bandwidth, (1 - (distance / bandwidth) ** 3) ** 3, 0)
        )
        return (
            np.linalg.pinv(np.vander((x - x0) / bandwidth, 3) * sqrt_weight[:, None])[
                -1
            ]
            * sqrt_weight
        )

    grid = np.linspace(x.min(), x.max(), 80)
    residual_maker = np.eye(len(x)) - [compute_hat_row(x0) for x0 in x]
    grid_hat = np.array([compute_hat_row(x0) for x0 in grid])
    variance = np.sum((residual_maker @ y) ** 2) / np.sum(residual_maker**2)
    return np.column_stack(
        [grid, grid_hat @ y, np.sqrt((grid_hat**2).sum(axis=1) * variance)]
    )


def dense_spline(
    x: np.ndarray, y: np.ndarray, w: np.ndarray | None = None
) -> np.ndarray:
    def basis(points: np.ndarray) -> np.ndarray:
        """Evaluate the cubic B-spline basis using the Cox-de Boor recursion with integer knots."""
        u = ((points - x.min()) / np.ptp(x) * 7)[:, None] - np.arange(-3, 10)
        splines = ((0 <= u) & (u < 1)).astype(float)
        for degree in (1, 2, 3):
            u = u[:, :-1]
            splines = (u * splines[:, :-1] + (degree + 1 - u) * splines[:, 1:]) / degree
        return splines

    w = np.ones(len(x)) if w is None else w / w.mean()
    grid = np.linspace(x.min(), x.max(), 80)
    design = basis(x)
    second_diff = np.diff(np.eye(10), 2, axis=0)
    fits = []
    for penalty in 10 ** np.arange(6, -0.1, -0.5):
        inverse = np.linalg.inv(
            design.T * w @ design + penalty * second_diff.T @ second_diff
        )
        coefficients = inverse @ (design.T * w) @ y
        rss = w @ (y - design @ coefficients) ** 2
        dof = len(x) - np.trace(inverse @ (design.T * w) @ design)
        se = np.sqrt(np.diag(basis(grid) @ inverse @ basis(grid).T) * rss / dof)
        fits.append(
            (
                rss / dof**2,
                np.column_stack(
                    [grid, basis(grid) @ coefficients, se, np.full(80, penalty)]
                ),
            )
        )
    return min(fits, key=lambda fit: fit[0])[1]


def query_points(data, sql: str, x_expr: str) -> tuple[np.ndarray, np.ndarray]:
    points = (
        run_sql(data.folder, f"SELECT ({x_expr})::DOUBLE AS x, avg_rating FROM ({sql})")
        .to_pandas()
        .dropna()
    )
    return points.x.to_numpy(), points.avg_rating.to_numpy()


def query_period_points(data, unit: str) -> tuple[np.ndarray, np.ndarray]:
    return query_points(
        data,
        profiles.RATING_OVER_TIME_SQL,
        f"if(unit = '{unit}', period - DATE '1970-01-01', NULL)",
    )


def assert_curve(curve: pd.DataFrame, expected: np.ndarray) -> None:
    assert sorted(curve.step) == list(range(80))
    np.testing.assert_allclose(
        curve.sort_values("step").loc[:, "x":], expected, rtol=1e-7, atol=1e-7
    )


@pytest.fixture(params=["small", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def test_release_year_trend_matches_reference(data):
    points = query_points(data, profiles.RELEASE_YEAR_PROFILE_SQL, "release_year")
    assert_curve(
        to_pandas(distributions.release_year_trend(data.spark, data.folder)),
        dense_loess(*points),
    )


def test_time_trends_match_reference(data):
    curves = to_pandas(distributions.rating_time_trends(data.spark, data.folder))
    for unit in ("week", "month", "year"):
        assert_curve(
            curves[curves.unit == unit], dense_loess(*query_period_points(data, unit))
        )


def test_daily_spline_matches_reference(data):
    expected = dense_spline(*query_period_points(data, "day"))
    assert_curve(
        to_pandas(distributions.daily_rating_spline(data.spark, data.folder)), expected
    )


def test_rate_spline_matches_reference(data):
    points = query_points(data, profiles.RATING_RATE_BY_TITLE_SQL, "rate")
    assert_curve(
        to_pandas(distributions.rate_rating_spline(data.spark, data.folder)),
        dense_spline(*points),
    )


def test_loess_requires_eight_points_and_reproduces_parabola(spark):
    def fit_curve(n_points: int) -> pd.DataFrame:
        return to_pandas(
            loess(
                spark.range(n_points).selectExpr("id", "(id - 2) * (id - 2) AS y"),
                "id",
                "y",
            )
        )

    assert fit_curve(7).empty
    fitted = fit_curve(8)
    np.testing.assert_allclose(fitted.fit, (fitted.x - 2) ** 2, atol=1e-9)
    assert fitted.se.max() < 1e-9


def test_spline_requires_ten_distinct_x_values_and_reproduces_line(spark):
    def fit_curve(n_distinct: int) -> pd.DataFrame:
        return to_pandas(
            fit_spline_curve(
                spark.range(50).selectExpr(f"id % {n_distinct} AS x", "3 - x / 4 AS y"),
                "x",
                "y",
            )
        )

    assert fit_curve(9).empty
    fitted = fit_curve(10)
    np.testing.assert_allclose(fitted.fit, 3 - fitted.x / 4, atol=1e-8)
    assert (set(fitted.se), set(fitted.penalty)) == ({0.0}, {1e6})


def test_weighted_spline_column_matches_reference_and_clamps_out_of_range_inputs(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(-5, 20, 200)
    w = rng.integers(1, 50, 200).astype(float)
    y = np.sin(x / 3) + rng.normal(size=200) / np.sqrt(w)
    spline = fit_spline(
        create_local_dataframe(spark, zip(x, y, w), "x double, y double, w double"),
        "x",
        "y",
        "w",
    )
    grid, expected, _, _ = dense_spline(x, y, w).T
    points_df = create_local_dataframe(spark, zip([-1e9, *grid, 1e9, None]), "x double")
    *predictions, null_prediction = (
        row[0] for row in points_df.select(spline.at(col("x"))).collect()
    )
    np.testing.assert_allclose(
        predictions, [expected[0], *expected, expected[-1]], atol=1e-9
    )
    assert null_prediction is None


def test_loess_fits_long_series(spark):
    points_df = spark.range(20_001).selectExpr("id / 20000 AS x", "1 + x * x AS y")
    curve = to_pandas(loess(points_df, "x", "y"))
    np.testing.assert_allclose(curve.fit, 1 + np.linspace(0, 1, 80) ** 2)
