"""Rating profiles by movie, title, user and release year, built on `halfstar.operators.totals`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_distinct,
    desc,
    expr,
    try_divide,
)

from halfstar.functions.catalog import release_year
from halfstar.operators.features import join_movies, with_release_year
from halfstar.operators.joins import lookup, union_with_label
from halfstar.operators.ranking import add_row_numbers, top_k
from halfstar.operators.totals import avg_rating, movie_totals, roll_up, standard_error
from halfstar.sources.scratch import materialize

# Reference year for computing a title's ratings per year since release.
AS_OF_YEAR = 2009


def preview_ratings(ratings: DataFrame, movies: DataFrame, n: int = 6) -> DataFrame:
    """Deterministically select the first ``n`` ratings by user, movie, time and rating, and join their movies."""
    order = [
        asc_nulls_last(name) for name in ("user_id", "movie_id", "epoch_s", "rating")
    ]
    return join_movies(top_k(ratings, n, order), movies)


def summarize_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return a one-row summary of counts, density and value ranges. Null genres count as one combination."""
    per_movie = ratings.groupBy("movie_id").agg(
        expr("count(*) AS n"),
        expr("count(rating) AS n_rated"),
        expr("sum(rating) AS total"),
        expr("min(rating) AS lowest"),
        expr("max(rating) AS highest"),
        expr("min(epoch_s) AS first_s"),
        expr("max(epoch_s) AS last_s"),
    )
    summary = per_movie.join(with_release_year(movies), "movie_id", "left").selectExpr(
        "coalesce(sum(n), 0) AS n_ratings",
        "count(*) AS n_movies",
        "count(DISTINCT genres) + least(count_if(genres IS NULL), 1) AS n_combinations",
        "min(lowest) AS min_rating",
        "max(highest) AS max_rating",
        "try_divide(sum(total), sum(n_rated)) AS avg_rating",
        "min(release_year) AS min_year",
        "max(release_year) AS max_year",
        "timestamp_seconds(min(first_s)) AS first_rated",
        "timestamp_seconds(max(last_s)) AS last_rated",
    )
    count_columns = ["n_ratings", "n_users", "n_movies", "n_combinations"]
    return summary.withColumn(
        "n_users", ratings.select(count_distinct("user_id")).scalar()
    ).selectExpr(
        *count_columns,
        "try_divide(n_ratings, double(n_users) * n_movies) AS density",
        *(name for name in summary.columns if name not in count_columns),
    )


def profile_movies(by_movie: DataFrame) -> DataFrame:
    """Return each movie's rating count, mean rating and standard error of the mean."""
    return by_movie.select(
        "movie_id", "title", "n", "n_rated", avg_rating(), standard_error()
    )


def rank_users(by_user: DataFrame) -> DataFrame:
    """Return all users with their mean rating, ranked by descending rating count."""
    return add_row_numbers(
        by_user.select("user_id", "n", avg_rating()), [desc("n"), "user_id"]
    )


def profile_by(totals: DataFrame, key: str) -> DataFrame:
    """Return the rating count and mean rating for each value of ``key`` in ``totals``."""
    return roll_up(totals, key).select(key, "n", avg_rating())


def rank_titles(by_movie: DataFrame) -> DataFrame:
    """Rank titles by descending rating count, with their mean rating. Movies sharing a title are combined."""
    return add_row_numbers(
        profile_by(by_movie, "title"), [desc("n"), asc_nulls_last("title")]
    )


def most_rated_titles(by_movie: DataFrame, k: int = 6) -> DataFrame:
    """Return the top ``k`` rows of `rank_titles` without a full sort."""
    return top_k(profile_by(by_movie, "title"), k, [desc("n"), asc_nulls_last("title")])


def activity_stats(totals_by_grain: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the mean, minimum and maximum rating count per group for each named totals table."""
    agg_exprs = (
        "count(*) AS n_groups",
        "avg(n) AS mean_n",
        "bround(avg(n), 1) AS mean_n_rounded",
        "min(n) AS min_n",
        "max(n) AS max_n",
    )
    return union_with_label(
        "grain",
        {
            grain: totals.selectExpr(*agg_exprs)
            for grain, totals in totals_by_grain.items()
        },
    )


def rated_once(by_movie: DataFrame) -> DataFrame:
    """Return movies with exactly one rating row, numbered by title, with that rating and the count of such movies."""
    rated_once = by_movie.filter("n = 1").selectExpr(
        "movie_id", "title", "total AS rating"
    )
    numbered = add_row_numbers(rated_once, [asc_nulls_last("title"), "movie_id"])
    return numbered.withColumn("n_rated_once", numbered.select(count("*")).scalar())


def rating_rates(by_movie: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Compute each title's mean rating and its ratings per year since release (null if released in ``as_of_year``)."""
    years_since_release = (as_of_year - release_year("title")).alias("years")
    titles = roll_up(by_movie, "title").select(
        "title", "n", years_since_release, avg_rating()
    )
    return titles.withColumn("rate", try_divide("n", "years"))


def with_rating_rate(
    ratings: DataFrame, movies: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Add the title-level ``n``, ``years`` and ``rate`` columns to each rating.

    The rates are joined to the movies first, so the ratings need only one join on ``movie_id`` and no window.
    """
    by_movie = materialize(movie_totals(ratings, movies).drop("genres", "release_year"))
    rates = rating_rates(by_movie, as_of_year).drop("avg_rating")
    return join_movies(
        ratings,
        materialize(lookup(by_movie.select("movie_id", "title"), rates, "title")),
    )
