"""Reports by genre."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import genres
from halfstar.operators.totals import movie_totals
from halfstar.queries.shared_sql import GENRE_ARRAY, N_GENRES, described
from halfstar.sources.dataset import Dataset


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct genres of rated movies and count the genre combinations containing each."""
    return genres.summarize_genres(_load_movie_totals(spark, data_dir))


DISTINCT_GENRES_SQL = f"""
WITH combinations AS (SELECT DISTINCT genres FROM {described()})
SELECT genre, count(*) AS n_combinations, count(*) OVER () AS total_genres,
       (SELECT count(*) FROM combinations) AS total_combinations
FROM (SELECT DISTINCT genres, unnest({GENRE_ARRAY}) AS genre FROM combinations) GROUP BY genre
"""


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per genre, most rated first."""
    return genres.count_ratings_by_genre(_load_movie_totals(spark, data_dir))


GENRE_COUNTS_SQL = f"""
SELECT genre, count(*) AS n, row_number() OVER (ORDER BY n DESC, genre)::INTEGER AS place
FROM (SELECT unnest({GENRE_ARRAY}) AS genre FROM {described()}) GROUP BY genre
"""


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rating and genre."""
    data = Dataset(spark, data_dir)
    return genres.explode_genres(data.ratings, data.movies)


EXPLODE_GENRES_SQL = f"""
SELECT user_id, movie_id, rating, epoch_s, title, unnest({GENRE_ARRAY}) AS genre FROM {described()}
"""


def genres_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the genres of each rated movie."""
    return genres.genres_per_movie(_load_movie_totals(spark, data_dir))


GENRES_PER_MOVIE_SQL = (
    f"SELECT DISTINCT movie_id, title, {N_GENRES} AS n_genres FROM {described()}"
)


def genre_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies and ratings, grouped by the movie's number of genres."""
    return genres.genre_breadth(_load_movie_totals(spark, data_dir))


GENRE_BREADTH_SQL = f"""
WITH counted AS (SELECT movie_id, {N_GENRES} AS n_genres FROM {described()})
SELECT n_genres, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings,
       (SELECT avg((n_genres != 1)::INTEGER) FROM (SELECT DISTINCT * FROM counted)) AS movie_share_not_single,
       (SELECT avg((n_genres != 1)::INTEGER) FROM counted) AS rating_share_not_single
FROM counted GROUP BY n_genres
"""


def genre_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating plus or minus two standard errors for each frequently rated genre combination."""
    return genres.genre_error_bars(_load_movie_totals(spark, data_dir))


GENRE_ERROR_BARS_SQL = f"""
SELECT genres, count(*) AS n, avg(rating) AS avg_rating, stddev_samp(rating) / sqrt(n) AS se,
       avg_rating - 2 * se AS lo, avg_rating + 2 * se AS hi,
       row_number() OVER (ORDER BY round(avg_rating, 9), genres)::INTEGER AS place
FROM {described()} WHERE rating IS NOT NULL
GROUP BY genres HAVING n >= 100000 OR n * 100 >= (SELECT count(rating) FROM ratings)
"""


def best_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top ten movies by regularized mean rating."""
    return genres.get_top_movies_per_genre(_load_movie_totals(spark, data_dir))


BEST_MOVIES_PER_GENRE_SQL = """
WITH scores AS (
    SELECT movie_id, count(*) AS n, mu + sum(rating - mu) / (n + 5) AS score
    FROM ratings, (SELECT avg(rating) AS mu FROM ratings) WHERE rating IS NOT NULL GROUP BY movie_id, mu
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS place,
       movie_id, title, n, score
FROM scores JOIN (SELECT DISTINCT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM movies)
     USING (movie_id)
QUALIFY place <= 10
"""


def _load_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return movie_totals(data.ratings, data.movies)
