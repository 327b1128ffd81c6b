"""End-to-end pipeline from a delivery of two raw files to published recommendations.

Output folder layout::

    ratings/, movies/      the stored tables with the delivery merged in; pass them to the next call
    quarantine/            the malformed lines of both files
    model/                 the refitted model, loadable with `EffectModel.load`
    recommendations/       the published recommendations
    changes/               the diff against the previous recommendations

All outputs are committed atomically, so an interrupted run leaves the previous recommendations, tables and model intact.
"""

import logging

from pyspark.sql import DataFrame

from halfstar.models.factors import MOVIE, USER
from halfstar.models.fitting import fit
from halfstar.models.recommend import RECOMMENDING_ORDER, recommend
from halfstar.operators.digests import digest
from halfstar.operators.validation import check_movie_lines, check_rating_lines
from halfstar.plans.ingest import MOVIES, RATINGS, REJECTED_MOVIES, REJECTED_RATINGS
from halfstar.plans.merges import (
    mark_as_stored,
    get_latest_ratings,
    upsert_movies,
    upsert_ratings,
)
from halfstar.plans.modelling import MODEL
from halfstar.session import run_concurrently
from halfstar.sources.bundles import HEADER, build_pointer_header
from halfstar.sources.schemas import RATING_COLUMNS
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import StagedWrite, Table, commit_atomically, stage_tables

logger = logging.getLogger(__name__)

RECOMMENDATIONS = "recommendations"
CHANGES = "changes"


@scratch_scope()
def publish_delivery(
    ratings: DataFrame,
    movies: DataFrame,
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    folder: str,
) -> DataFrame:
    """Upsert a delivery into ``ratings`` and ``movies``, refit the model and publish top-10 recommendations.

    Returns the output of `diff_recommendations`. Training uses only the latest rating per user and movie. If ``folder``
    has no recommendations yet, a baseline is first published from the pre-merge tables. Repeating the last call with
    the same inputs is a no-op that returns the stored diff.
    """
    spark = ratings.sparkSession
    ratings, movies = ratings.select(*RATING_COLUMNS), movies.select(
        MOVIE, "title", "genres"
    )
    recs_table = Table(spark, f"{folder}/{RECOMMENDATIONS}")
    changes_table = Table(spark, f"{folder}/{CHANGES}")
    input_digest = digest(
        ratings=ratings,
        movies=movies,
        rating_lines=rating_lines,
        movie_lines=movie_lines,
    )
    if input_digest in changes_table.labels():
        logger.info("This delivery is published already")
        return changes_table.read()

    def get_or_create_baseline() -> DataFrame:
        if not recs_table.exists():
            latest = materialize(get_latest_ratings(ratings))
            recs_table.replace(
                recommend(fit(latest, movies, RECOMMENDING_ORDER), latest, movies)
            )
        return recs_table.read()

    def build_recommendations() -> tuple[DataFrame, dict[str, StagedWrite]]:
        staged = _stage_merges(ratings, movies, rating_lines, movie_lines, folder)
        merged = staged[RATINGS].rows, staged[MOVIES].rows
        model = fit(*merged, RECOMMENDING_ORDER)
        version = f"versions/{input_digest}"
        model.save(spark, f"{folder}/{MODEL}/{version}")
        header = {
            f"{MODEL}/{HEADER}": build_pointer_header(
                spark, f"{folder}/{MODEL}", version
            )
        }
        return recommend(model, *merged), staged | stage_tables(spark, folder, header)

    old_recs, (new_recs, staged) = run_concurrently(
        spark, get_or_create_baseline, build_recommendations
    )
    staged[RECOMMENDATIONS] = recs_table.stage(new_recs, input_digest)
    staged[CHANGES] = changes_table.stage(
        diff_recommendations(old_recs, staged[RECOMMENDATIONS].rows), input_digest
    )
    return commit_atomically(spark, folder, staged)[CHANGES]


def diff_recommendations(old_recs: DataFrame, new_recs: DataFrame) -> DataFrame:
    """Return ``old_place``, ``new_place``, the new ``pred`` and ``change`` for each user-movie pair in either input.

    ``change`` is one of ``added``, ``dropped``, ``moved`` or ``kept``.
    """
    old_recs = old_recs.selectExpr(USER, MOVIE, "place AS old_place")
    new_recs = new_recs.selectExpr(USER, MOVIE, "place AS new_place", "pred")
    return old_recs.join(new_recs, [USER, MOVIE], "full").selectExpr(
        "*",
        "CASE WHEN old_place IS NULL THEN 'added' WHEN new_place IS NULL THEN 'dropped'"
        " WHEN old_place != new_place THEN 'moved' ELSE 'kept' END AS change",
    )


def _stage_merges(
    ratings: DataFrame,
    movies: DataFrame,
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    folder: str,
) -> dict[str, StagedWrite]:
    accepted_ratings, rejected_ratings = check_rating_lines(rating_lines)
    accepted_movies, rejected_movies = check_movie_lines(movie_lines)
    tables = {
        RATINGS: upsert_ratings(mark_as_stored(ratings), accepted_ratings),
        MOVIES: upsert_movies(movies, accepted_movies),
        REJECTED_RATINGS: rejected_ratings,
        REJECTED_MOVIES: rejected_movies,
    }
    return stage_tables(ratings.sparkSession, folder, tables)
