"""Row-level rating features. None depends on other ratings, so they apply equally to historical and holdout rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_seconds

from halfstar.functions.catalog import release_year
from halfstar.functions.times import nearest_week
from halfstar.operators.joins import lookup


def with_release_year(movies: DataFrame) -> DataFrame:
    """Add ``release_year`` to the catalogue, so that titles are parsed once per movie rather than per rating."""
    return movies.withColumn("release_year", release_year("title"))


def with_week(ratings: DataFrame) -> DataFrame:
    """Add ``week``, the Sunday nearest to each rating's timestamp."""
    return ratings.withColumn("week", nearest_week("epoch_s"))


def join_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join the catalogue to the ratings; its columns are null for unknown movies."""
    return lookup(ratings, movies, "movie_id")


def add_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title``, ``genres``, ``release_year``, ``rated_at`` and ``week``."""
    enriched = join_movies(ratings, with_release_year(movies))
    return with_week(enriched.withColumn("rated_at", timestamp_seconds("epoch_s")))
