"""A popularity effect based on a title's number of ratings per year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from halfstar.functions.scale import clamp
from halfstar.functions.stats import floor_log, rmse
from halfstar.models.factors import MOVIE_AND_USER
from halfstar.models.fitting import DEFAULT_LAM, fit
from halfstar.operators.joins import lookup
from halfstar.operators.profiles import AS_OF_YEAR, rating_rates
from halfstar.operators.totals import movie_totals, filter_rated
from halfstar.sources.scratch import materialize

BAND = "band"


def compute_rate_bands(
    ratings: DataFrame, movies: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Compute each movie's ``band``: the base-2 logarithm of its title's ratings per year, rounded down."""
    rates = rating_rates(movie_totals(filter_rated(ratings), movies), as_of_year)
    return lookup(movies, rates, "title").select(
        "movie_id", floor_log("rate", 2).alias(BAND)
    )


def evaluate_rate_effect(
    train: DataFrame, test: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Return each band's effect, fitted after movie and user, with the clamped test RMSE before and after adding it."""
    bands = materialize(compute_rate_bands(train, movies))
    model = fit(train, bands, (*MOVIE_AND_USER, BAND), lam)
    errors = model.with_effects(filter_rated(test), bands).select(
        struct(
            rmse(clamp(model.leading(len(MOVIE_AND_USER)).prediction())).alias(
                "rmse_before"
            ),
            rmse(clamp(model.prediction())).alias("rmse_after"),
        )
    )
    return (
        model.effects[BAND]
        .withColumn("errors", errors.scalar())
        .select(BAND, "n", "effect", "errors.*")
    )
