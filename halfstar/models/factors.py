"""Factor definitions for the additive model, and helpers for joining factor levels onto ratings.

A factor is the name of a column in either the ratings or the movie catalog. When missing, ``release_year`` and
``week`` are derived from ``title`` and ``epoch_s`` respectively.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from halfstar.operators.features import with_release_year, with_week
from halfstar.operators.joins import join_large_tables, lookup_each

MOVIE = "movie_id"
USER = "user_id"
GENRES = "genres"
RELEASE_YEAR = "release_year"
WEEK = "week"

# Effects are fitted sequentially, so order matters: tuning fits genres before release year; the final model swaps them.
MOVIE_AND_USER = (MOVIE, USER)
TUNING_ORDER = (MOVIE, USER, GENRES, RELEASE_YEAR, WEEK)
FINAL_ORDER = (MOVIE, USER, RELEASE_YEAR, GENRES, WEEK)


def label(factor: str) -> str:
    """Return the factor's display name for reports, e.g. ``movie`` for ``movie_id``."""
    return factor.removesuffix("_id")


def join_factor_levels(
    df: DataFrame,
    factors: Collection[str],
    movies: DataFrame | None,
    tables: Sequence[tuple[str, DataFrame]],
) -> DataFrame:
    """Add any missing ``factors`` to ``df`` and join each ``(factor, table)`` pair using the factor as the join key.

    The catalog and all tables keyed by movie share one join.
    """
    df = _with_derived_factors(df, factors)
    movie_tables = [table for factor, table in tables if factor == MOVIE]
    available_cols = {
        name for source_df in (df, *movie_tables) for name in source_df.columns
    }
    if missing := sorted(set(factors) - available_cols):
        movie_tables.append(_select_catalog_factors(movies, missing))
    other_tables = [(factor, table) for factor, table in tables if factor != MOVIE]
    return lookup_each(
        df,
        [(MOVIE, table) for table in join_large_tables(movie_tables, MOVIE)]
        + other_tables,
    )


def with_catalog_levels(
    movie_table: DataFrame,
    ratings: DataFrame,
    factors: Collection[str],
    movies: DataFrame | None,
) -> DataFrame:
    """Join the catalog ``factors`` missing from ``ratings`` onto ``movie_table``, avoiding a second lookup."""
    missing = sorted(
        set(factors) - set(_with_derived_factors(ratings, factors).columns)
    )
    return (
        movie_table.join(_select_catalog_factors(movies, missing), MOVIE, "left")
        if missing
        else movie_table
    )


def _select_catalog_factors(
    movies: DataFrame | None, factors: Sequence[str]
) -> DataFrame:
    if movies is None:
        raise ValueError(
            f"The ratings have no {', '.join(factors)}; pass the movie catalogue"
        )
    return _with_derived_factors(movies, factors).select(MOVIE, *factors)


def _with_derived_factors(df: DataFrame, factors: Collection[str]) -> DataFrame:
    for factor, source_col, derive in (
        (RELEASE_YEAR, "title", with_release_year),
        (WEEK, "epoch_s", with_week),
    ):
        if factor in factors and factor not in df.columns and source_col in df.columns:
            df = derive(df)
    return df
