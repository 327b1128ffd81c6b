"""Histograms and trend curves as plot-ready tables."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.fitting import fit
from halfstar.operators import histograms, trends
from halfstar.operators.totals import (
    half_day_totals,
    movie_totals,
    totals_by,
    user_totals,
)
from halfstar.queries.shared_sql import (
    FIVE_FACTORS,
    N_GENRES,
    described,
    with_fitted_effects,
)
from halfstar.sources.dataset import Dataset


def _histogram_sql(values: str, width: str) -> str:
    """Build a subquery that bins ``values(series, x)`` per series. ``width`` may use ``lowest`` and ``highest``."""
    return f"""(
        WITH points(series, x) AS ({values}),
        grids AS (
            SELECT series, min(x) AS lowest, max(x) AS highest, ({width})::DOUBLE AS w, w < 1e-9 / 29 AS flat,
                   if(flat, lowest, w / 2 + floor((lowest - w / 2) / w) * w) AS origin
            FROM points GROUP BY series
        ),
        counts AS (
            SELECT series, if(flat, 0, greatest(0, ceil((x - origin) / w - 1e-8) - 1))::INTEGER AS bin, count(*) AS n
            FROM points JOIN grids USING (series) WHERE x IS NOT NULL GROUP BY ALL
        ),
        bins AS (SELECT series, unnest(range(max(bin) + 1))::INTEGER AS bin FROM counts GROUP BY series)
        SELECT series, bin, origin + bin * w AS lo, if(flat, highest, lo + w) AS hi, coalesce(n, 0) AS n
        FROM bins JOIN grids USING (series) LEFT JOIN counts USING (series, bin)
    )"""


def _movie_and_user_histogram_sql(agg_expr: str) -> str:
    queries = (
        f"SELECT '{grain}', {agg_expr} FROM ratings GROUP BY {grain}_id"
        for grain in ("movie", "user")
    )
    return _histogram_sql(" UNION ALL ".join(queries), "(highest - lowest) / 24")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of ratings in half-star bins, with the global mean."""
    return histograms.rating_histogram(
        totals_by(Dataset(spark, data_dir).ratings, "rating")
    )


RATING_HISTOGRAM_SQL = f"""
SELECT bin, lo, hi, n, (SELECT avg(rating) FROM ratings) AS mean_rating
FROM {_histogram_sql("SELECT 0, rating FROM ratings", "0.5")}
"""


def mean_rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 25-bin histograms of the mean rating per movie and per user."""
    return histograms.mean_rating_histograms(_load_totals_by_grain(spark, data_dir))


MEAN_RATING_HISTOGRAMS_SQL = f"""
SELECT series AS grain, bin, lo, hi, n, (SELECT avg(rating) FROM ratings) AS mean_rating
FROM {_movie_and_user_histogram_sql("avg(rating)")}
"""


def activity_log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 25-bin log-scale histograms of the rating count per movie and per user."""
    return histograms.activity_histograms(_load_totals_by_grain(spark, data_dir))


ACTIVITY_LOG_HISTOGRAMS_SQL = f"""
SELECT series AS grain, bin, 10 ** lo AS lo, 10 ** hi AS hi, n FROM {_movie_and_user_histogram_sql("log10(count(*))")}
"""


def genre_count_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 25-bin histograms of the genre count at the movie and rating grains."""
    dataset = Dataset(spark, data_dir)
    return histograms.genre_count_histograms(
        movie_totals(dataset.ratings, dataset.movies)
    )


_GENRE_COUNT_VALUES = f"""
SELECT 'rating', {N_GENRES} FROM {described()}
UNION ALL SELECT 'movie', min({N_GENRES}) FROM {described()} GROUP BY movie_id
"""

GENRE_COUNT_HISTOGRAMS_SQL = f"""
SELECT series AS grain, bin, lo, hi, n FROM {_histogram_sql(_GENRE_COUNT_VALUES, "(highest - lowest) / 24")}
"""


def effect_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram for each of the five unregularized effects."""
    dataset = Dataset(spark, data_dir)
    return fit(dataset.ratings, dataset.movies, lam=0).histograms()


_EFFECT_VALUES = (
    f"WITH fit AS (FROM {with_fitted_effects(FIVE_FACTORS, 'SELECT 0 AS lam')} WHERE is_train) "
    + " UNION ALL ".join(
        f"SELECT '{factor.removesuffix('_id')}', min({factor}_effect) FROM fit GROUP BY {factor}"
        for factor in FIVE_FACTORS
    )
)

EFFECT_HISTOGRAMS_SQL = f"""
SELECT series AS factor, bin, lo, hi, n FROM {_histogram_sql(_EFFECT_VALUES, "(highest - lowest) / 29")}
"""


def release_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a local regression curve to the mean rating per release year."""
    dataset = Dataset(spark, data_dir)
    return trends.release_year_trend(movie_totals(dataset.ratings, dataset.movies))


def rating_time_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit local regression curves to the weekly, monthly and yearly mean ratings."""
    return trends.time_trends(half_day_totals(Dataset(spark, data_dir).ratings))


def daily_rating_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a penalized spline to the daily mean ratings."""
    return trends.daily_spline(half_day_totals(Dataset(spark, data_dir).ratings))


def rate_rating_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a penalized spline of each title's mean rating against its ratings per year."""
    dataset = Dataset(spark, data_dir)
    return trends.rate_spline(movie_totals(dataset.ratings, dataset.movies))


def _load_totals_by_grain(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    ratings = Dataset(spark, data_dir).ratings
    return {"movie": totals_by(ratings, "movie_id"), "user": user_totals(ratings)}
