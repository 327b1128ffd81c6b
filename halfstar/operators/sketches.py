"""Approximate profiles built on sketches whose size is independent of the number of ratings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
)

from halfstar.functions.catalog import split_genres
from halfstar.functions.times import utc_year
from halfstar.operators.joins import lookup, union_with_label
from halfstar.operators.totals import avg_rating

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def estimate_audience_by_genre(
    ratings: DataFrame, movies: DataFrame, precision: int = 14
) -> DataFrame:
    """Count ratings and estimate distinct users and movies per genre and rating year; a null year means all years.

    HyperLogLog sketches of ``2 ** precision`` registers (0.8% standard error at 14) are built per genre
    combination and merged per genre, which avoids exploding the ratings by genre.
    """
    movie_genres = movies.filter("genres IS NOT NULL").select("movie_id", "genres")
    with_genres = lookup(
        ratings.filter("epoch_s IS NOT NULL"), movie_genres, "movie_id", how="inner"
    )
    sketches = with_genres.groupBy(
        "genres", utc_year("epoch_s").alias("rating_year")
    ).agg(
        count("*").alias("n"),
        hll_sketch_agg("user_id", precision).alias("users"),
        hll_sketch_agg("movie_id", precision).alias("movies"),
    )
    per_genre = sketches.withColumn(
        "genre", explode(array_distinct(split_genres("genres")))
    )
    return per_genre.groupingSets(
        [["genre", "rating_year"], ["genre"]], "genre", "rating_year"
    ).agg(
        expr("sum(n) AS n"),
        expr("hll_sketch_estimate(hll_union_agg(users)) AS n_users"),
        expr("hll_sketch_estimate(hll_union_agg(movies)) AS n_movies"),
    )


def estimate_activity_quantiles(
    totals_by_grain: Mapping[str, DataFrame],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of per-group rating counts and means, within a relative rank error of ``1 / accuracy``."""
    fractions = lit([percentile / 100 for percentile in percentiles])
    estimates = [
        percentile_approx(measure, fractions, accuracy).alias(measure)
        for measure in ("n", "avg_rating")
    ]

    def estimate_quantiles(totals: DataFrame) -> DataFrame:
        groups = totals.filter("n_rated > 0").select(
            expr("double(n_rated) AS n"), avg_rating()
        )
        return groups.agg(count("*").alias("n_groups"), *estimates)

    per_grain = union_with_label(
        "grain",
        {
            grain: estimate_quantiles(totals)
            for grain, totals in totals_by_grain.items()
        },
    )
    per_measure = per_grain.unpivot(
        ["grain", "n_groups"], ["n", "avg_rating"], "measure", "estimates"
    )
    per_percentile = per_measure.select(
        "*", posexplode(lit(list(percentiles))).alias("index", "pct")
    )
    return per_percentile.selectExpr(
        "grain", "measure", "pct", "n_groups", "estimates[index] AS estimate"
    )


def find_heavy_hitters(
    ratings: DataFrame, keys: Mapping[str, str], min_support: float = 0.005
) -> DataFrame:
    """Find the IDs in each key column that occur in at least ``min_support`` of all rows. IDs must be non-null.

    A frequent-items sketch, which has false positives but no false negatives, yields at most ``2 / min_support``
    candidates per column. A second scan counts only those, so the full set of IDs is never shuffled.
    """
    sketch = ratings.stat.freqItems(list(keys.values()), min_support / 2)
    counts_by_grain = {
        grain: ratings.filter(f"{key} IN ({', '.join(map(str, candidates)) or 'NULL'})")
        .groupBy(col(key).alias("id"))
        .agg(count("*").alias("n_estimate"))
        for (grain, key), candidates in zip(keys.items(), sketch.first())
    }
    counts = union_with_label("grain", counts_by_grain).withColumn(
        "n_total", ratings.select(count("*")).scalar()
    )
    return counts.filter(try_divide("n_estimate", "n_total") >= min_support)
