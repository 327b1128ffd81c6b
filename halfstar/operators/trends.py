"""Trend curves of mean rating against release year, time and popularity. All points are weighted equally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.operators.loess import loess
from halfstar.operators.profiles import profile_by, rating_rates
from halfstar.operators.splines import fit_spline_curve
from halfstar.operators.timeline import rating_over_time


def release_year_trend(by_movie: DataFrame) -> DataFrame:
    """Fit a LOESS curve to the mean rating per release year."""
    return loess(profile_by(by_movie, "release_year"), "release_year", "avg_rating")


def time_trends(
    by_half_day: DataFrame, units: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Fit a LOESS curve to the mean rating per period for each unit; ``x`` is days since the Unix epoch."""
    return loess(
        _period_means(by_half_day, units), "day_number", "avg_rating", by="unit"
    )


def daily_spline(by_half_day: DataFrame) -> DataFrame:
    """Fit a spline to the daily mean ratings; ``x`` is days since the Unix epoch."""
    return fit_spline_curve(
        _period_means(by_half_day, ["day"]), "day_number", "avg_rating"
    )


def rate_spline(by_movie: DataFrame) -> DataFrame:
    """Fit a spline of mean rating against ratings per year, with one point per title."""
    return fit_spline_curve(rating_rates(by_movie), "rate", "avg_rating")


def _period_means(by_half_day: DataFrame, units: Sequence[str]) -> DataFrame:
    return rating_over_time(by_half_day, units).selectExpr(
        "unit", "unix_date(period) AS day_number", "avg_rating"
    )
