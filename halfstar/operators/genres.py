"""Genre reports. All except `explode_genres` aggregate the ratings first and split only the distinct genre lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    posexplode_outer,
)

from halfstar.functions.catalog import count_genres, split_genres
from halfstar.functions.stats import fraction_where, shrunk_deviation, tie_key
from halfstar.operators.features import join_movies
from halfstar.operators.ranking import add_row_numbers, top_k_per_group
from halfstar.operators.totals import avg_rating, overall_mean, roll_up, standard_error
from halfstar.sources.scratch import materialize_with_metrics


def explode_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per rating and entry in its genre list; a rating without genres keeps one row."""
    movie_genres = movies.select(
        "movie_id", "title", split_genres("genres").alias("genre")
    )
    return join_movies(ratings, movie_genres).withColumn(
        "genre", explode_outer("genre")
    )


def genre_totals(by_movie: DataFrame) -> DataFrame:
    """Aggregate totals by ``genre``. A rating counts once per genre list entry, or under null if it has no genres."""
    exploded = roll_up(by_movie, "genres").withColumn(
        "genre", explode_outer(split_genres("genres"))
    )
    return roll_up(exploded, "genre")


def count_ratings_by_genre(by_movie: DataFrame) -> DataFrame:
    """Count the ratings for each genre, ranked by descending count."""
    return _with_rank(
        genre_totals(by_movie).select("genre", "n"),
        [desc("n"), asc_nulls_last("genre")],
    )


def summarize_genres(by_movie: DataFrame) -> DataFrame:
    """Count the genre combinations containing each genre, and add the total numbers of genres and combinations."""
    combinations = by_movie.select("genres").distinct()
    exploded = combinations.select(
        posexplode_outer(array_distinct(split_genres("genres"))).alias("index", "genre")
    )
    genres = exploded.groupBy("genre").agg(
        expr("count(*) AS n_combinations"),
        expr("count_if(coalesce(index, 0) = 0) AS n_leading"),
    )
    genres, totals = materialize_with_metrics(
        genres, total_genres=count("*"), total_combinations=F.sum("n_leading")
    )
    return genres.drop("n_leading").withColumns(
        {name: lit(n).cast("bigint") for name, n in totals.items()}
    )


def genres_per_movie(by_movie: DataFrame) -> DataFrame:
    """Count the genres of each rated movie."""
    return by_movie.select(
        "movie_id", "title", count_genres("genres").alias("n_genres")
    )


def genre_breadth(by_movie: DataFrame) -> DataFrame:
    """Count movies and ratings by number of genres, with the fraction of each that does not have exactly one genre."""
    distribution = by_movie.groupBy(count_genres("genres").alias("n_genres")).agg(
        expr("count(*) AS n_movies"), expr("sum(n) AS n_ratings")
    )
    not_single_genre = col("n_genres") != 1
    distribution, shares = materialize_with_metrics(
        distribution,
        movie_share_not_single=fraction_where(not_single_genre, "n_movies"),
        rating_share_not_single=fraction_where(not_single_genre, "n_ratings"),
    )
    return distribution.withColumns(
        {name: lit(value).cast("double") for name, value in shares.items()}
    )


def genre_error_bars(
    by_movie: DataFrame, min_count: int = 100_000, min_percent: float = 1
) -> DataFrame:
    """Return the mean rating +/- two standard errors for frequently rated genre combinations, ranked by mean.

    A combination qualifies if it has at least ``min_count`` ratings or at least ``min_percent`` of all ratings.
    """
    combinations = roll_up(by_movie, "genres").filter("n_rated > 0")
    means = combinations.select(
        "genres", col("n_rated").alias("n"), avg_rating(), standard_error()
    )
    means, totals = materialize_with_metrics(means, n=F.sum("n"))
    frequently_rated = means.filter(
        (col("n") >= min_count) | (col("n") * 100 >= (totals["n"] or 0) * min_percent)
    )
    error_bars = frequently_rated.selectExpr(
        "*", "avg_rating - 2 * se AS lo", "avg_rating + 2 * se AS hi"
    )
    return _with_rank(error_bars, [tie_key("avg_rating"), asc_nulls_last("genres")])


def get_top_movies_per_genre(
    by_movie: DataFrame, k: int = 10, lam: float = 5.0
) -> DataFrame:
    """Return the top ``k`` movies per genre by mean rating.

    Means are shrunk toward the overall mean so that movies with few ratings do not dominate.
    """
    scored = (
        by_movie.filter("n_rated > 0")
        .withColumn("mu", overall_mean(by_movie))
        .withColumn(
            "score", col("mu") + shrunk_deviation("total", "n_rated", col("mu"), lam)
        )
        .withColumn("genre", explode(array_distinct(split_genres("genres"))))
    )
    top_movies = top_k_per_group(
        scored, ["genre"], k, [tie_key("score").desc(), "movie_id"]
    )
    return top_movies.selectExpr(
        "genre", "place", "movie_id", "title", "n_rated AS n", "score"
    )


def _with_rank(df: DataFrame, order_by: list[Column]) -> DataFrame:
    return add_row_numbers(df, order_by).withColumn("place", col("place").cast("int"))
