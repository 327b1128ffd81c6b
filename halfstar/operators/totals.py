"""Additive rating totals, from which every report is derived.

Ratings are aggregated to counts and sums once per grain (movie, user, half-day, rating value). Map-side
aggregation means a hot key shuffles only one row per task, and the totals roll up to any coarser grain (title,
genre, release year, week) without rescanning the ratings.

A totals table has its grouping keys plus ``n`` (rows), ``n_rated`` (non-null ratings), ``total`` and ``total_sq``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, floor

from halfstar.functions.catalog import release_year
from halfstar.functions.columns import ColumnOrName
from halfstar.functions.scale import is_liked
from halfstar.functions.times import HALF_DAY_S

MEASURES = ("n", "n_rated", "total", "total_sq")


def filter_rated(ratings: DataFrame) -> DataFrame:
    """Return the rows with a non-null rating."""
    return ratings.filter("rating IS NOT NULL")


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, movie_id)`` pairs whose mean rating satisfies `is_liked`."""
    means = (
        filter_rated(ratings)
        .groupBy("user_id", "movie_id")
        .agg(avg("rating").alias("mean"))
    )
    return means.filter(is_liked("mean")).drop("mean")


def totals_by(ratings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate ratings into totals grouped by ``keys``."""
    return ratings.groupBy(*keys).agg(
        expr("count(*) AS n"),
        expr("count(rating) AS n_rated"),
        expr("sum(rating) AS total"),
        expr("sum(rating * rating) AS total_sq"),
    )


def roll_up(totals: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Roll up totals to the coarser grain defined by ``keys``."""
    return totals.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in MEASURES)
    )


def movie_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return totals per rated movie with its ``title``, ``genres`` and ``release_year`` (null if unknown)."""
    with_metadata = totals_by(ratings, "movie_id").join(movies, "movie_id", "left")
    return with_metadata.withColumn("release_year", release_year("title"))


def user_totals(ratings: DataFrame) -> DataFrame:
    """Return totals per user."""
    return totals_by(ratings, "user_id")


def half_day_totals(ratings: DataFrame) -> DataFrame:
    """Return totals per half-day bucket, keyed by the bucket's start time as ``epoch_s``.

    The midpoint of every day, week, month and year falls at midnight or noon, so all ratings in a bucket
    round to the same period in every unit.
    """
    return totals_by(
        ratings, (floor(col("epoch_s") / HALF_DAY_S) * HALF_DAY_S).alias("epoch_s")
    )


def avg_rating() -> Column:
    """Return the mean rating of a totals row, or null if it has no ratings."""
    return expr("try_divide(total, n_rated) AS avg_rating")


def standard_error() -> Column:
    """Return the standard error of the mean rating as ``se``, or null for fewer than two ratings."""
    variance = "greatest(total_sq - total * total / n_rated, 0) / (n_rated - 1)"
    return expr(f"CASE WHEN n_rated > 1 THEN sqrt({variance} / n_rated) END AS se")


def overall_mean(totals: DataFrame) -> Column:
    """Return the global mean rating across ``totals`` as a scalar subquery."""
    return totals.selectExpr("try_divide(sum(total), sum(n_rated))").scalar()
