"""Upsert deliveries into stored tables.

Each merge writes a new table version atomically, so an interrupted run leaves either the old or the new version.
Replaying the same delivery leaves the data unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from halfstar.operators.ranking import top_k_per_group
from halfstar.operators.totals import filter_rated
from halfstar.operators.validation import (
    check_movie_lines,
    check_rating_lines,
    deduplicate_movies,
)
from halfstar.sources.tables import Table, write_table


def merge_catalog(target: Table, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate a catalogue delivery and apply `upsert_movies` to ``target``, creating the table if needed."""
    accepted, rejected = check_movie_lines(lines)
    write_table(rejected, quarantine_path)
    return target.replace(
        upsert_movies(target.read() if target.exists() else accepted.limit(0), accepted)
    )


def upsert_movies(movies: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert ``accepted`` into ``movies``. Updates overwrite both title and genres; no rows are deleted.

    The ``outcome`` column marks each movie as ``inserted``, ``updated`` or ``unchanged``.
    """
    existing = movies.selectExpr("movie_id", "struct(title, genres) AS old")
    incoming = deduplicate_movies(accepted).selectExpr(
        "movie_id", "struct(title, genres) AS new"
    )
    merged = existing.join(incoming, "movie_id", "full").selectExpr(
        "movie_id",
        "coalesce(new, old) AS kept",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL OR new <=> old THEN 'unchanged' ELSE 'updated' END"
        " AS outcome",
    )
    return merged.select("movie_id", "kept.*", "outcome")


def mark_as_stored(history: DataFrame) -> DataFrame:
    """Filter to rated rows and set ``source`` to ``stored``, marking them as the existing side of a merge."""
    return filter_rated(history).withColumn("source", lit("stored"))


def get_latest_ratings(history: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, in the target schema that `merge_ratings` expects."""
    return _deduplicate_ratings(mark_as_stored(history))


def merge_ratings(target: Table, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate a ratings delivery and apply `upsert_ratings` to ``target``, creating the table if needed."""
    accepted, rejected = check_rating_lines(lines)
    write_table(rejected, quarantine_path)
    return target.replace(
        upsert_ratings(
            target.read() if target.exists() else mark_as_stored(accepted.limit(0)),
            accepted,
        )
    )


def upsert_ratings(ratings: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert ``accepted`` into ``ratings`` by user and movie. An older rating never overwrites a newer one."""
    return _deduplicate_ratings(
        ratings.unionByName(accepted.withColumn("source", lit("delivered")))
    )


def _deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the latest rating per user and movie.

    Null timestamps sort as oldest. Ties go to the delivered row, then to the higher rating.
    """
    keys = ["user_id", "movie_id"]
    latest_first = [
        desc("epoch_s"),
        expr("source = 'delivered'").desc(),
        desc("rating"),
    ]
    # Duplicate keys are rare, so an aggregation would shuffle as many rows, each with a sort key on top of its values.
    return top_k_per_group(ratings, keys, 1, latest_first, "_place").select(
        *keys, *ratings.drop(*keys).columns
    )
