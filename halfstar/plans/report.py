"""Exploratory analysis report: profiles, distributions and trends of a rating history, written as tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from halfstar.functions.catalog import count_genres
from halfstar.operators import genres, histograms, profiles, timeline, trends
from halfstar.operators.features import with_week
from halfstar.operators.joins import union_with_label
from halfstar.operators.totals import (
    avg_rating,
    half_day_totals,
    movie_totals,
    roll_up,
    totals_by,
    user_totals,
)
from halfstar.session import map_concurrently
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import write_tables

SECTIONS = "sections"


@scratch_scope()
def write_report(
    ratings: DataFrame, movies: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write the report tables to ``folder``, overwriting any previous run, and return them by name.

    The ratings are pre-aggregated into four totals tables, from which the report is derived.
    """
    spark = ratings.sparkSession
    aggregates = [
        movie_totals(ratings, movies),
        user_totals(ratings),
        half_day_totals(ratings),
        totals_by(ratings, "rating"),
    ]
    by_movie, by_user, by_half_day, by_rating = map_concurrently(
        spark, materialize, aggregates
    )
    totals_by_grain = {"movie": by_movie, "user": by_user}
    tables = {
        "rate_spline": lambda: trends.rate_spline(by_movie),
        "daily_spline": lambda: trends.daily_spline(by_half_day),
        "genre_error_bars": lambda: genres.genre_error_bars(by_movie),
        "rated_once": lambda: profiles.rated_once(by_movie),
        "genre_breadth": lambda: genres.genre_breadth(by_movie),
        SECTIONS: _build_sections(by_movie, by_user, by_half_day),
        "summary": profiles.summarize_ratings(ratings, movies),
        "time_trends": trends.time_trends(by_half_day),
        "release_year_trend": trends.release_year_trend(by_movie),
        "rating_histogram": histograms.rating_histogram(by_rating),
        "mean_rating_histograms": histograms.mean_rating_histograms(totals_by_grain),
        "activity_histograms": histograms.activity_histograms(totals_by_grain),
        "genre_count_histograms": histograms.genre_count_histograms(by_movie),
        "activity_stats": profiles.activity_stats(
            {**totals_by_grain, "title": roll_up(by_movie, "title")}
        ),
        "most_rated": profiles.most_rated_titles(by_movie),
        "rating_over_time": timeline.rating_over_time(by_half_day),
        "release_years": profiles.profile_by(by_movie, "release_year"),
    }
    return write_tables(spark, folder, tables)


def _build_sections(
    by_movie: DataFrame, by_user: DataFrame, by_half_day: DataFrame
) -> DataFrame:
    """Return the rating count and mean for each value of each dimension, as ``section, item, n, avg_rating``."""
    sections = {
        "all": roll_up(by_half_day, lit("all")),
        "movie": by_movie,
        "user": by_user,
        "title": roll_up(by_movie, "title"),
        "genres": roll_up(by_movie, "genres"),
        "genre": genres.genre_totals(by_movie),
        "n_genres": roll_up(by_movie, count_genres("genres")),
        "release_year": roll_up(by_movie, "release_year"),
        "week": roll_up(with_week(by_half_day), "week"),
    }
    return union_with_label(
        "section", {name: _to_report_items(totals) for name, totals in sections.items()}
    )


def _to_report_items(totals: DataFrame) -> DataFrame:
    """Project ``totals`` to ``item, n, avg_rating``. The first column must be the grouping key."""
    return totals.select(totals[0].cast("string").alias("item"), "n", avg_rating())
