"""Profiles of the rating history by movie, title, user, release year and time."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import profiles, sketches, timeline
from halfstar.operators.totals import (
    half_day_totals,
    movie_totals,
    roll_up,
    totals_by,
    user_totals,
)
from halfstar.queries.shared_sql import RATED_AT, WEEK, described
from halfstar.sources.dataset import Dataset


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six ratings with their titles and genres."""
    data = Dataset(spark, data_dir)
    return profiles.preview_ratings(data.ratings, data.movies)


PREVIEW_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY user_id, movie_id, epoch_s, rating)::INTEGER AS place,
       user_id, movie_id, rating, epoch_s, title, genres
FROM {described()} QUALIFY place <= 6
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, density and value ranges of the rating history in one row."""
    data = Dataset(spark, data_dir)
    return profiles.summarize_ratings(data.ratings, data.movies)


DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT [genres]) AS n_combinations, n_ratings / nullif(n_users * n_movies, 0) AS density,
       min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS avg_rating,
       min(release_year) AS min_year, max(release_year) AS max_year,
       min({RATED_AT}) AS first_rated, max({RATED_AT}) AS last_rated
FROM {described()}
"""


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating count, mean rating and standard error."""
    data = Dataset(spark, data_dir)
    return profiles.profile_movies(movie_totals(data.ratings, data.movies))


MOVIE_PROFILE_SQL = f"""
SELECT movie_id, title, count(*) AS n, count(rating) AS n_rated, avg(rating) AS avg_rating,
       stddev_samp(rating) / sqrt(n_rated) AS se
FROM {described()} GROUP BY movie_id, title
"""


def user_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by rating count."""
    return profiles.rank_users(user_totals(Dataset(spark, data_dir).ratings))


USER_RANKING_SQL = """
SELECT user_id, count(*) AS n, avg(rating) AS avg_rating, row_number() OVER (ORDER BY n DESC, user_id) AS place
FROM ratings GROUP BY user_id
"""


def title_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by rating count."""
    data = Dataset(spark, data_dir)
    return profiles.rank_titles(movie_totals(data.ratings, data.movies))


TITLE_RANKING_SQL = f"""
SELECT title, count(*) AS n, avg(rating) AS avg_rating, row_number() OVER (ORDER BY n DESC, title) AS place
FROM {described()} GROUP BY title
"""


def most_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six most rated titles with their mean ratings."""
    data = Dataset(spark, data_dir)
    return profiles.most_rated_titles(movie_totals(data.ratings, data.movies))


MOST_RATED_TITLES_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, title)::INTEGER AS place,
       title, count(*) AS n, avg(rating) AS avg_rating
FROM {described()} GROUP BY title QUALIFY place <= 6
"""


def activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum rating count per movie, title and user."""
    data = Dataset(spark, data_dir)
    totals_by_grain = {
        "movie": totals_by(data.ratings, "movie_id"),
        "title": roll_up(movie_totals(data.ratings, data.movies), "title"),
        "user": user_totals(data.ratings),
    }
    return profiles.activity_stats(totals_by_grain)


ACTIVITY_STATS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, count(*) AS n_groups, avg(n) AS mean_n,
           round_even(sum(n) * 10 / count(*), 0) / 10 AS mean_n_rounded, min(n) AS min_n, max(n) AS max_n
    FROM (SELECT count(*) AS n FROM {described()} GROUP BY {key})
    """
    for grain, key in {"movie": "movie_id", "title": "title", "user": "user_id"}.items()
)


def rated_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies rated exactly once, ordered by title."""
    data = Dataset(spark, data_dir)
    return profiles.rated_once(movie_totals(data.ratings, data.movies))


RATED_ONCE_SQL = f"""
SELECT movie_id, title, min(rating) AS rating,
       row_number() OVER (ORDER BY title, movie_id) AS place, count(*) OVER () AS n_rated_once
FROM {described()} GROUP BY movie_id, title HAVING count(*) = 1
"""


def release_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per release year."""
    data = Dataset(spark, data_dir)
    return profiles.profile_by(movie_totals(data.ratings, data.movies), "release_year")


RELEASE_YEAR_PROFILE_SQL = f"""
SELECT release_year, count(*) AS n, avg(rating) AS avg_rating FROM {described()} GROUP BY release_year
"""


def rating_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per period, rounding timestamps to the nearest day, week, month and year."""
    return timeline.rating_over_time(half_day_totals(Dataset(spark, data_dir).ratings))


RATING_OVER_TIME_SQL = f"""
WITH bounds AS (
    SELECT unit, rating, {RATED_AT} AS t, date_trunc(unit, t + shift) - shift AS earlier, earlier + length AS later
    FROM ratings, (VALUES ('day', INTERVAL 1 DAY, INTERVAL 0 DAY), ('week', INTERVAL 7 DAY, INTERVAL 1 DAY),
                          ('month', INTERVAL 1 MONTH, INTERVAL 0 DAY), ('year', INTERVAL 1 YEAR, INTERVAL 0 DAY)
                  ) units(unit, length, shift)
)
SELECT unit, if(epoch(later) - epoch(t) <= epoch(t) - epoch(earlier), later, earlier)::DATE AS period,
       count(*) AS n, avg(rating) AS avg_rating
FROM bounds GROUP BY ALL
"""


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per week."""
    return timeline.weekly_volume(half_day_totals(Dataset(spark, data_dir).ratings))


WEEKLY_VOLUME_SQL = f"SELECT {WEEK} AS week, count(*) AS n FROM ratings GROUP BY ALL"


def rating_rate_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's mean rating and ratings per year since release."""
    data = Dataset(spark, data_dir)
    return profiles.rating_rates(movie_totals(data.ratings, data.movies))


RATING_RATE_BY_TITLE_SQL = f"""
SELECT title, count(*) AS n, 2009 - release_year AS years, avg(rating) AS avg_rating, n / nullif(years, 0) AS rate
FROM {described()} GROUP BY title, release_year
"""


def rating_rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its title's rating count and ratings per year."""
    data = Dataset(spark, data_dir)
    return profiles.with_rating_rate(data.ratings, data.movies)


RATING_RATE_ROWS_SQL = f"""
SELECT user_id, movie_id, rating, epoch_s, title, count(*) OVER (PARTITION BY title) AS n,
       2009 - release_year AS years, n / nullif(years, 0) AS rate
FROM {described()}
"""


def approx_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts per genre and rating year."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_audience_by_genre(data.ratings, data.movies)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating count and mean rating, per movie and per user."""
    ratings = Dataset(spark, data_dir).ratings
    return sketches.estimate_activity_quantiles(
        {"movie": totals_by(ratings, "movie_id"), "user": user_totals(ratings)}
    )


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies and users that each account for at least 0.5% of all ratings."""
    return sketches.find_heavy_hitters(
        Dataset(spark, data_dir).ratings, {"movie": "movie_id", "user": "user_id"}
    )


APPROX_MOST_RATED_SQL = """
SELECT grain, id, count(*) AS n_estimate, (SELECT count(*) FROM ratings) AS n_total
FROM (SELECT 'movie' AS grain, movie_id AS id FROM ratings UNION ALL SELECT 'user', user_id FROM ratings)
GROUP BY grain, id HAVING count(*) * 200 >= (SELECT count(*) FROM ratings)
"""
