"""Test how often fits and splits scan the ratings, and that scan-saving paths give the same results on edge cases."""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.times import WEEK_S
from halfstar.models import fitting
from halfstar.models.factors import (
    FINAL_ORDER,
    GENRES,
    MOVIE_AND_USER,
    TUNING_ORDER,
    WEEK,
)
from halfstar.operators.histograms import genre_count_histograms
from halfstar.operators.ranking import get_values_at_positions
from halfstar.operators.totals import movie_totals
from halfstar.plans import modelling
from halfstar.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.frames import make_movies_df, make_ratings_df
from tests.plans import count_scanned_rows, count_shuffled_rows

# Synthetic data with nulls in every column, a hot user key, duplicate rows, an unknown movie and a duplicate movie ID.
EDGE_CASE_RATINGS = [
    (
        1 if i % 2 else i % 17 or None,
        i % 11 or None,
        i * i % 19 / 4 or None,
        i % 13 * WEEK_S or None,
    )
    for i in [*range(300), *range(40)]
]
EDGE_CASE_MOVIES = [
    (i, f"Film ({1990 + i % 4})" if i % 5 else None, ["A", "A|B", None][i % 3])
    for i in [*range(10), 4]
]

SWEEP_SPECS = [fitting.ModelSpec(lam=lam) for lam in range(17)]


def make_input_tables(
    session: SparkSession, ratings: Sequence[tuple] = EDGE_CASE_RATINGS
) -> tuple[DataFrame, DataFrame]:
    return make_ratings_df(session, ratings), make_movies_df(session, EDGE_CASE_MOVIES)


@pytest.fixture(autouse=True)
def full_census(monkeypatch: pytest.MonkeyPatch) -> None:
    """Sample every row so that hot keys are detected in small inputs."""
    monkeypatch.setattr("halfstar.operators.joins.CENSUS_FRACTION", 1.0)


def track_scan_sizes(
    monkeypatch: pytest.MonkeyPatch, module: str, column: str
) -> list[int]:
    """Record the row count of each scan that reads ``column`` in the DataFrames that ``module`` materializes."""
    scan_sizes = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        scan_sizes.extend(count_scanned_rows(df, column))
        return materialize(df)

    monkeypatch.setattr(f"halfstar.{module}.materialize", materialize_spy)
    return scan_sizes


def test_two_passes_after_user_effects_scan_ratings_once_each(shuffling, monkeypatch):
    scan_sizes = track_scan_sizes(monkeypatch, "models.fitting", "rating")
    fitting.fit(*make_input_tables(shuffling))
    assert len(scan_sizes) == 2


@pytest.mark.parametrize("ratings", [EDGE_CASE_RATINGS, []], ids=["odd", "none"])
def test_bucketed_user_effects_produce_same_model(spark, shuffling, ratings):
    expected = fitting.fit(*make_input_tables(spark, ratings)).levels().toArrow()
    assert_same_rows(
        fitting.fit(*make_input_tables(shuffling, ratings)).levels(), expected
    )


def test_diagnostics_count_genres_from_materialized_totals(
    spark, monkeypatch, tmp_path
):
    def histograms_spy(totals_df: DataFrame) -> DataFrame:
        files_read.update(totals_df.inputFiles())
        return genre_count_histograms(totals_df)

    files_read, (ratings, movies) = set(), make_input_tables(spark)
    history = materialize(ratings)
    monkeypatch.setattr(modelling, "genre_count_histograms", histograms_spy)
    diagnostics = modelling.write_diagnostics(history, ratings, movies, str(tmp_path))
    assert files_read and files_read.isdisjoint(history.inputFiles())
    assert_same_rows(
        diagnostics["genre_count_histograms"],
        genre_count_histograms(movie_totals(history, movies)).toArrow(),
    )


def test_sweep_computes_user_effects_once_for_all_later_factors(shuffling, monkeypatch):
    def materialize_spy(df: DataFrame) -> DataFrame:
        scan_sizes.extend(
            size
            for size in count_scanned_rows(df, "movie_id")
            if size > 2 * len(EDGE_CASE_MOVIES)
        )
        shuffle_sizes.extend(count_shuffled_rows(df, "_level2"))
        return materialize(df)

    scan_sizes = []
    shuffle_sizes = []
    n_buckets = 3
    n_levels = 3 + 5 + 13
    monkeypatch.setattr(fitting, "materialize", materialize_spy)
    ratings, movies = make_input_tables(shuffling)
    fitting.fit_many(ratings, SWEEP_SPECS, movies)
    assert len(scan_sizes) == 3
    assert (
        0 < sum(shuffle_sizes) <= n_buckets * n_levels
    )  # Aggregated per level, not per combination of levels


def test_per_level_aggregation_gives_same_rmses_for_mixed_factor_specs(
    spark, shuffling
):
    def compute_rmses(session: SparkSession) -> list[float]:
        ratings, movies = make_input_tables(session)
        factor_orders = (
            TUNING_ORDER,
            FINAL_ORDER,
            MOVIE_AND_USER,
            (*MOVIE_AND_USER, WEEK),
            (GENRES, WEEK),
        )
        specs = [
            fitting.ModelSpec(factors, lam)
            for factors in factor_orders
            for lam in range(4)
        ]
        return fitting.fit_many(ratings, specs, movies).rmses(ratings, movies)

    np.testing.assert_allclose(
        compute_rmses(shuffling), compute_rmses(spark), rtol=1e-12
    )


def test_sweep_on_empty_ratings_produces_no_effects(shuffling):
    ratings, movies = make_input_tables(shuffling, [])
    assert fitting.fit_many(ratings, SWEEP_SPECS, movies).model(0).levels().isEmpty()
