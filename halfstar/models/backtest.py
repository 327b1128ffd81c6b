"""Expanding-window backtest of the movie and user model: each year is predicted from all earlier years.

The yearly models are fitted together. Every movie and user gets an array of its effects as of the start of each
test year, so the ratings are scanned three times in total and never duplicated per year.
"""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from halfstar.functions.columns import sql_double
from halfstar.functions.scale import clamp
from halfstar.functions.stats import rmse
from halfstar.functions.times import utc_year
from halfstar.models.fitting import DEFAULT_LAM
from halfstar.operators.joins import broadcast_if_small, lookup
from halfstar.operators.totals import totals_by
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.scratch import materialize


class _TestYear(NamedTuple):
    """A test year, its index in the effect arrays, and the count and mean of all earlier ratings."""

    year: int
    slot: int
    n_train: int
    mu: float


def yearly_backtest(ratings: DataFrame, lam: float = DEFAULT_LAM) -> DataFrame:
    """Return the clamped-prediction RMSE, mean-baseline RMSE and cold-start count per UTC year after the first."""
    valid_df = ratings.dropna(subset=["rating", "epoch_s"]).withColumn(
        "year", utc_year("epoch_s")
    )
    movie_years = materialize(
        totals_by(valid_df, "movie_id", "year").select("movie_id", "year", "n", "total")
    )
    test_years = _collect_test_years(movie_years)
    movie_effects = _compute_effects_as_of(
        movie_years, "movie", test_years, lam, count="n", residual="total - n * {mu}"
    )
    user_effects = _compute_effects_as_of(
        lookup(valid_df, movie_effects, "movie_id"),
        "user",
        test_years,
        lam,
        count="1",
        residual="rating - {mu} - movie_effects[{slot}]",
    )

    years_df = create_local_dataframe(
        ratings.sparkSession,
        test_years,
        "year int, slot int, n_train bigint, mu double",
    )
    test_df = valid_df.join(
        broadcast_if_small(years_df, at_most=len(test_years)), "year"
    )
    for entity, effects in (("movie", movie_effects), ("user", user_effects)):
        test_df = lookup(test_df, effects, f"{entity}_id", census=valid_df)
        test_df = test_df.withColumn(
            f"{entity}_effect", expr(f"{entity}_effects[slot]")
        )
    pred = clamp(expr("mu + coalesce(movie_effect, 0) + coalesce(user_effect, 0)"))
    return test_df.groupBy(col("year").alias("test_year"), "n_train").agg(
        expr("count(*) AS n_test"),
        expr("count_if(movie_effect IS NULL OR user_effect IS NULL) AS n_cold"),
        rmse(pred).alias("rmse"),
        rmse("mu").alias("rmse_mean_only"),
    )


def _compute_effects_as_of(
    df: DataFrame,
    entity: str,
    test_years: list[_TestYear],
    lam: float,
    count: str,
    residual: str,
) -> DataFrame:
    """Compute each movie's or user's effect as of each test year, or null if it has no earlier ratings.

    ``count`` and ``residual`` are row-level SQL expressions over ``df``. ``residual`` may use the ``{mu}`` and
    ``{slot}`` placeholders, which are filled in per test year.
    """

    def build_effect_sql(test_year: _TestYear) -> str:
        train_filter = f"FILTER (WHERE year < {test_year.year})"
        residual_sql = residual.format(mu=sql_double(test_year.mu), slot=test_year.slot)
        return f"sum({residual_sql}) {train_filter} / (sum({count}) {train_filter} + {sql_double(lam)})"

    effects = expr(f"array({', '.join(map(build_effect_sql, test_years))})").cast(
        "array<double>"
    )
    return materialize(
        df.groupBy(f"{entity}_id").agg(effects.alias(f"{entity}_effects"))
    )


def _collect_test_years(movie_years: DataFrame) -> list[_TestYear]:
    """Return the test years with their training statistics, collecting one row per calendar year to the driver."""
    per_year = sorted(
        movie_years.groupBy("year")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .collect()
    )
    train_totals = zip(
        per_year[1:],
        accumulate(row.n for row in per_year),
        accumulate(row.total for row in per_year),
    )
    return [
        _TestYear(row.year, index, n, total / n)
        for index, (row, n, total) in enumerate(train_totals)
    ]
