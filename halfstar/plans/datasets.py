"""Jobs that write the modelling datasets: train/test splits and feature tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from halfstar.operators.dense_core import dense_core
from halfstar.operators.features import add_features
from halfstar.operators.joins import union_with_label, union_all
from halfstar.operators.point_in_time import add_point_in_time_features
from halfstar.operators.splits import nested_split, part_of
from halfstar.operators.totals import filter_rated
from halfstar.plans.checks import check_row_counts_match, check_id_coverage
from halfstar.session import run_concurrently
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import (
    StagedWrite,
    Table,
    commit_atomically,
    stage_tables,
    write_table,
)


def write_split(
    split_df: DataFrame,
    source: DataFrame,
    folder: str,
    split_names: Sequence[str],
    along_with: Mapping[str, StagedWrite] | None = None,
) -> DataFrame:
    """Write each split to a table of the same name, and return the written rows with a ``split`` column.

    Nothing is committed unless the splits' row counts sum to the number of rated rows in ``source`` and the
    first split contains every user and movie in the others. The splits and any staged writes in ``along_with``
    are then committed atomically.
    """
    spark = source.sparkSession
    staged_writes = stage_tables(
        spark, folder, {name: part_of(split_df, name) for name in split_names}
    )
    splits = {name: staged.rows for name, staged in staged_writes.items()}
    training, *held_out = splits.values()
    run_concurrently(
        spark,
        lambda: check_row_counts_match(filter_rated(source), **splits),
        lambda: check_id_coverage(training, union_all(held_out)),
    )
    commit_atomically(spark, folder, {**staged_writes, **(along_with or {})})
    return union_with_label("split", splits).select(*training.columns, "split")


@scratch_scope()
def write_nested_split(ratings: DataFrame, folder: str) -> DataFrame:
    """Write the rated rows as ``train``, ``test`` and ``holdout`` splits of about 81%, 9% and 10%."""
    return write_split(
        nested_split(ratings), ratings, folder, ["train", "test", "holdout"]
    )


def write_feature_table(
    sources: Mapping[str, DataFrame], movies: DataFrame, path: str
) -> DataFrame:
    """Union the named ``sources``, add features and write the result, checking that the row count is unchanged."""
    ratings = union_with_label("source", sources)
    staged = Table(movies.sparkSession, path).stage(add_features(ratings, movies))
    check_row_counts_match(ratings, features=staged.rows)
    return staged.commit()


def write_point_in_time_features(
    history: DataFrame, probe: DataFrame, path: str
) -> DataFrame:
    """Write the rows of both inputs, labelled by ``source``, with point-in-time features from ``history``."""
    return write_table(
        add_point_in_time_features(
            union_with_label("source", {"ratings": history, "probe_ratings": probe}),
            history,
        ),
        path,
    )


@scratch_scope()
def write_dense_core(ratings: DataFrame, path: str) -> DataFrame:
    """Write the 10-core of the ratings, where each user has at least ten movies and each movie at least ten users."""
    return write_table(dense_core(ratings), path)
