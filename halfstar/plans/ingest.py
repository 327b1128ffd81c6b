"""Ingest raw lines into tables. Every line is either loaded or quarantined, never both.

Each job commits its tables atomically, so readers never see a mix of two deliveries.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from halfstar.operators.features import join_movies
from halfstar.operators.splits import HOLDOUT_SEED, holdout_split
from halfstar.operators.validation import (
    check_movie_lines,
    check_rating_lines,
    deduplicate_movies,
)
from halfstar.plans.checks import check_row_counts_match
from halfstar.plans.datasets import write_split
from halfstar.session import run_concurrently
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import StagedWrite, commit_atomically, stage_tables

RATINGS = "ratings"
MOVIES = "movies"
FACTS = "facts"
REJECTED_RATINGS = "quarantine/rating_lines"
REJECTED_MOVIES = "quarantine/movie_lines"


@scratch_scope()
def ingest_ratings(lines: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write a ratings delivery to the `RATINGS` and `REJECTED_RATINGS` tables and return both."""
    return commit_atomically(lines.sparkSession, folder, _stage_ratings(lines, folder))


@scratch_scope()
def load_facts(
    rating_lines: DataFrame, movie_lines: DataFrame, folder: str
) -> DataFrame:
    """Validate both deliveries and write `MOVIES` and `FACTS` (accepted ratings enriched with title and genres)."""
    catalog = _stage_movies(movie_lines, folder)
    facts = _stage_ratings(
        rating_lines,
        folder,
        FACTS,
        lambda accepted: join_movies(accepted, catalog[MOVIES].rows),
    )
    return commit_atomically(rating_lines.sparkSession, folder, catalog | facts)[FACTS]


@scratch_scope()
def prepare_dev_holdout(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    folder: str,
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Validate both deliveries, write the ``dev`` and ``holdout`` tables and return their rows labelled by ``split``.

    The split runs on the narrow ratings table; titles and genres are joined afterwards.
    """
    staged_ratings, catalog = run_concurrently(
        rating_lines.sparkSession,
        lambda: _stage_ratings(rating_lines, folder),
        lambda: _stage_movies(movie_lines, folder),
    )
    ratings = staged_ratings[RATINGS].rows
    enriched = join_movies(
        holdout_split(ratings, seed, in_place=True), catalog[MOVIES].rows
    )
    return write_split(
        enriched,
        ratings,
        folder,
        ["dev", "holdout"],
        along_with=staged_ratings | catalog,
    )


def _stage_movies(lines: DataFrame, folder: str) -> dict[str, StagedWrite]:
    accepted, rejected = check_movie_lines(lines)
    return stage_tables(
        lines.sparkSession,
        folder,
        {MOVIES: deduplicate_movies(accepted), REJECTED_MOVIES: rejected},
    )


def _stage_ratings(
    lines: DataFrame,
    folder: str,
    name: str = RATINGS,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict[str, StagedWrite]:
    accepted, rejected = check_rating_lines(lines)
    staged = stage_tables(
        lines.sparkSession,
        folder,
        {name: transform(accepted), REJECTED_RATINGS: rejected},
    )
    check_row_counts_match(
        lines, accepted=staged[name].rows, rejected=staged[REJECTED_RATINGS].rows
    )
    return staged
