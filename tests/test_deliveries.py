"""Tests for publishing recommendations from a delivery and exporting the rating matrix, including crashes and reruns."""

from pathlib import Path

import pytest

from halfstar.models.effects import EffectModel
from halfstar.plans.deliveries import CHANGES, RECOMMENDATIONS, publish_delivery
from halfstar.plans.matrix_export import (
    MATRIX_MARKET_HEADER,
    export_matrix,
    read_matrix,
)
from halfstar.plans.merges import get_latest_ratings
from halfstar.sources.tables import Table, read_table
from tests.comparing import collect_sorted_rows
from tests.frames import make_lines_df, make_movies_df, make_ratings_df
from tests.plans import count_shuffled_rows
from tests.stopping import SimulatedCrash, stop_before_commit


@pytest.fixture
def stored(spark):
    """Return existing ratings and movies for which user 2 is recommended movies 10, 20 and 30, in that order."""
    ratings_df = make_ratings_df(
        spark,
        [
            (1, 10, 5.0),
            (1, 20, 4.0),
            (1, 30, 3.0),
            (1, 40, 1.0),
            (2, 40, 1.0),
            (2, 40, 1.0),
        ],
    )
    return ratings_df, make_movies_df(
        spark,
        [(movie_id, f"Film {movie_id}", "Drama") for movie_id in (10, 20, 30, 40)],
    )


@pytest.fixture
def delivery(spark):
    """Return an incoming batch in which user 2 rates movie 20 and a new user gives a new movie a low rating."""
    return make_lines_df(spark, ["2::20::4::9", "3::50::0.5::9", "bad"]), make_lines_df(
        spark, ["50::Film 50::Drama", "x::y::z"]
    )


def test_publish_delivery_merges_refits_and_is_idempotent(
    spark, stored, delivery, tmp_path
):
    changes_df = publish_delivery(*stored, *delivery, str(tmp_path))
    assert collect_sorted_rows(
        changes_df.filter("user_id = 2").drop("user_id", "pred")
    ) == [
        (10, 1, 1, "kept"),
        (20, 2, None, "dropped"),
        (30, 3, 2, "moved"),
        (50, None, 3, "added"),
    ]
    assert collect_sorted_rows(
        changes_df.filter("user_id = 3").groupBy("change").count()
    ) == [("added", 4)]
    table_names = (
        "ratings",
        "movies",
        "quarantine/rating_lines",
        "quarantine/movie_lines",
    )
    assert [
        read_table(spark, f"{tmp_path}/{name}").count() for name in table_names
    ] == [7, 5, 1, 1]
    assert EffectModel.load(spark, f"{tmp_path}/model").n == 7

    versions = Table(spark, f"{tmp_path}/{RECOMMENDATIONS}").current_versions()
    assert collect_sorted_rows(
        publish_delivery(*stored, *delivery, str(tmp_path))
    ) == collect_sorted_rows(changes_df)
    assert Table(spark, f"{tmp_path}/{RECOMMENDATIONS}").current_versions() == versions

    merged_dfs = (read_table(spark, f"{tmp_path}/{name}") for name in table_names[:2])
    assert collect_sorted_rows(
        publish_delivery(*merged_dfs, *delivery, str(tmp_path))
        .select("change")
        .distinct()
    ) == [("kept",)]


def test_crash_before_commit_preserves_published_outputs(
    spark, stored, delivery, tmp_path
):
    empty_df = make_lines_df(spark, [])
    unchanged_df = publish_delivery(*stored, empty_df, empty_df, str(tmp_path))
    assert collect_sorted_rows(unchanged_df.groupBy("change").count()) == [("kept", 3)]

    def read_published_state() -> list:
        tables = [
            collect_sorted_rows(read_table(spark, f"{tmp_path}/{name}"))
            for name in (RECOMMENDATIONS, CHANGES, "ratings")
        ]
        return [*tables, EffectModel.load(spark, f"{tmp_path}/model").n]

    state_before = read_published_state()
    with stop_before_commit("_commits"), pytest.raises(SimulatedCrash):
        publish_delivery(*stored, *delivery, str(tmp_path))
    assert read_published_state() == state_before
    assert (
        publish_delivery(*stored, *delivery, str(tmp_path))
        .filter("change = 'dropped'")
        .count()
        == 1
    )


def test_exported_parts_concatenate_into_matrix_market_file(spark, tmp_path):
    rows = [
        (10, 7, 1.0, 5),
        (10, 7, 2.0, 5),
        (10, 7, 5.0, None),
        (9, 2**40, 0.0, 1),
        (-3, 7, 1e-7, 1),
        (5, 5, None, 1),
    ]
    matrix = export_matrix(make_ratings_df(spark, rows), str(tmp_path))
    lines = "".join(
        file.read_text() for file in sorted(Path(matrix.folder).glob("matrix/[!.]*"))
    ).splitlines()
    assert lines[:2] == [MATRIX_MARKET_HEADER, "3 2 3"]
    assert sorted(tuple(map(float, line.split())) for line in lines[2:]) == [
        (1, 1, 1e-7),
        (2, 2, 0),
        (3, 1, 2),
    ]
    assert collect_sorted_rows(matrix.users) == [(1, -3), (2, 9), (3, 10)]
    assert collect_sorted_rows(matrix.movies) == [(1, 7), (2, 2**40)]


def test_rerun_replaces_matrix_and_id_mappings_atomically(shuffling, tmp_path):
    initial_df = make_ratings_df(shuffling, [(5, 6, 1.0)])
    updated_df = make_ratings_df(shuffling, [(1, 2, 3.0), (5, 6, 4.0)])
    export_matrix(initial_df, str(tmp_path))
    with stop_before_commit("manifest"), pytest.raises(SimulatedCrash):
        export_matrix(updated_df, str(tmp_path))
    assert collect_sorted_rows(read_matrix(shuffling, str(tmp_path)).with_ids()) == [
        (1, 1, 5, 6, 1.0)
    ]
    assert collect_sorted_rows(export_matrix(updated_df, str(tmp_path)).with_ids()) == [
        (1, 1, 1, 2, 3.0),
        (2, 2, 5, 6, 4.0),
    ]


def test_merge_shuffles_flat_rows_and_only_latest_per_key_per_task(spark):
    history_df = spark.range(0, 1000, 1, 4).selectExpr(
        "id % 2 AS user_id", "7L AS movie_id", "3D AS rating", "id epoch_s"
    )
    latest_df = get_latest_ratings(history_df)
    assert count_shuffled_rows(latest_df, "epoch_s") == [2 * 4]
    assert collect_sorted_rows(latest_df) == [
        (0, 7, 3.0, 998, "stored"),
        (1, 7, 3.0, 999, "stored"),
    ]
