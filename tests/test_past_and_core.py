"""Test point-in-time features and the dense core (k-core) against row-by-row reference implementations."""

import random
from collections import Counter
from statistics import fmean

import pytest

from halfstar.operators.dense_core import _with_ends_in, dense_core
from halfstar.operators.point_in_time import SPAN_S, YEAR_S, add_point_in_time_features
from halfstar.plans.datasets import write_point_in_time_features
from halfstar.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.frames import make_ratings_df
from tests.plans import count_shuffled_rows


def expected_history_features(row: tuple, history: list[tuple]) -> tuple:
    user, movie, _, as_of = row
    if as_of is None:
        return (None,) * 5
    prior_rows = [other for other in history if None not in other and other[3] < as_of]
    user_rows = [other for other in prior_rows if other[0] == user]
    movie_rows = [other for other in prior_rows if other[1] == movie]
    stats = [
        (len(rows), fmean(other[2] for other in rows) if rows else None)
        for rows in (user_rows, movie_rows)
    ]
    return (
        *stats[0],
        *stats[1],
        sum(as_of - other[3] <= YEAR_S for other in movie_rows),
    )


def reference_k_core(pairs: set[tuple[int, int]], min_degree: int) -> list[tuple]:
    while True:
        user_degrees, movie_degrees = (
            Counter(pair[side] for pair in pairs) for side in (0, 1)
        )
        remaining_pairs = {
            (user, movie)
            for user, movie in pairs
            if min(user_degrees[user], movie_degrees[movie]) >= min_degree
        }
        if remaining_pairs == pairs:
            return sorted(
                (user, movie, user_degrees[user], movie_degrees[movie])
                for user, movie in pairs
            )
        pairs = remaining_pairs


@pytest.mark.parametrize("span_s", [1, SPAN_S])
def test_features_use_strictly_earlier_ratings_for_any_span(shuffling, span_s):
    rng = random.Random(3)
    timestamps = [
        None,
        -(2**31),
        -SPAN_S,
        -1,
        0,
        1,
        SPAN_S - 1,
        SPAN_S,
        YEAR_S - 1,
        YEAR_S,
        YEAR_S + 1,
        2**31 - 1,
    ]
    rating_values = [None, 1.0, 3.5, 5.0]
    rows = [
        (
            rng.randrange(4),
            rng.randrange(3),
            rng.choice(rating_values),
            rng.choice(timestamps),
        )
        for _ in range(150)
    ]
    history = rows[:100] + rows[:20]
    actual = add_point_in_time_features(
        make_ratings_df(shuffling, rows), make_ratings_df(shuffling, history), span_s
    ).collect()
    assert len(actual) == len(rows)
    assert [row[4:] for row in actual] == [
        pytest.approx(expected_history_features(row[:4], history)) for row in actual
    ]


@pytest.mark.parametrize("span_s", [1, SPAN_S])
def test_features_match_reference_for_hot_and_regular_keys(
    shuffling, span_s, monkeypatch
):
    monkeypatch.setattr("halfstar.operators.joins.CENSUS_FRACTION", 1.0)
    rng = random.Random(4)
    ids = [0, 0, 0, 0, 1, 2]
    rating_values = [None, 1.0, 3.5, 5.0]
    timestamps = [
        None,
        -(2**31),
        -SPAN_S,
        -1,
        0,
        1,
        SPAN_S - 1,
        SPAN_S,
        YEAR_S - 1,
        YEAR_S,
        YEAR_S + 1,
        2**31 - 1,
    ]
    rows = [
        (
            rng.choice(ids),
            rng.choice(ids),
            rng.choice(rating_values),
            rng.choice(timestamps),
        )
        for _ in range(150)
    ]
    history = rows[:100] + rows[:20]
    actual = add_point_in_time_features(
        make_ratings_df(shuffling, rows), make_ratings_df(shuffling, history), span_s
    ).collect()
    assert Counter(row[:4] for row in actual) == Counter(rows)
    assert [row[4:] for row in actual] == [
        pytest.approx(expected_history_features(row[:4], history)) for row in actual
    ]


def test_features_shuffle_once_by_movie_and_once_by_user_without_hot_keys(shuffling):
    ratings = make_ratings_df(shuffling, [(i % 7, i % 5, 3.0, i) for i in range(20)])
    assert sorted(
        count_shuffled_rows(add_point_in_time_features(ratings, ratings), "epoch_s")
    ) == [40, 60]


def test_holdout_rows_are_written_but_excluded_from_feature_history(spark, tmp_path):
    history = make_ratings_df(spark, [(1, 1, 2.0, 10), (1, 1, 3.0, 30)])
    probe = make_ratings_df(spark, [(1, 1, 5.0, 20)])
    write_point_in_time_features(history, probe, str(tmp_path))
    features = read_table(spark, str(tmp_path)).select(
        "epoch_s", "source", "user_n", "movie_avg"
    )
    assert collect_sorted_rows(features) == [
        (10, "ratings", 0, None),
        (20, "probe_ratings", 1, 2.0),
        (30, "ratings", 1, 2.0),
    ]


def test_dense_core_cascades_removals_and_is_idempotent(shuffling):
    dense_block = [(user, movie, 3.0, None) for user in (1, 2) for movie in (1, 2)] + [
        (1, 1, 3.0, None)
    ]
    chain = [
        (user, movie, 4.0, 0) for user in range(3, 7) for movie in (user - 1, user)
    ]
    duplicate_and_null_rows = [(6, 6, 5.0, 1), (1, 6, None, 0)]
    core = dense_core(
        make_ratings_df(shuffling, dense_block + chain + duplicate_and_null_rows),
        min_movies=2,
        min_users=2,
    )
    assert collect_sorted_rows(core) == sorted((*row, 2, 2) for row in dense_block)
    assert collect_sorted_rows(
        dense_core(core, min_movies=2, min_users=2)
    ) == collect_sorted_rows(core)


def test_dense_core_applies_separate_user_and_movie_thresholds(spark):
    ratings = make_ratings_df(spark, [(1, 1, 3.0), (1, 2, 3.0), (2, 1, 3.0)])
    assert collect_sorted_rows(
        dense_core(ratings, min_movies=2, min_users=1).select("user_id", "movie_id")
    ) == [(1, 1), (1, 2)]


@pytest.mark.parametrize("few_leaving", [0, 1])
def test_dense_core_matches_reference_with_and_without_low_degree_pre_pruning(
    spark, monkeypatch, few_leaving
):
    monkeypatch.setattr("halfstar.operators.dense_core.FEW_LEAVING", few_leaving)
    rng = random.Random(1)
    pairs = {(rng.randrange(40), rng.randrange(30)) for _ in range(170)}
    pruned_high_degree_pairs = {(99, movie) for movie in range(100, 110)} | {
        (99, 0),
        (99, 1),
    }
    pairs |= pruned_high_degree_pairs
    core = dense_core(
        make_ratings_df(spark, [(*pair, 3.0) for pair in pairs]),
        min_movies=3,
        min_users=3,
    )
    assert (
        collect_sorted_rows(core.drop("rating", "epoch_s"))
        == reference_k_core(pairs, 3)
        != []
    )


def test_dense_core_prunes_chain_without_full_scan_per_iteration(spark, monkeypatch):
    scan_sizes = []

    def with_ends_in_spy(members, pairs):
        scan_sizes.append(pairs.count())
        return _with_ends_in(members, pairs)

    monkeypatch.setattr("halfstar.operators.dense_core._with_ends_in", with_ends_in_spy)
    dense_block = [(-user, -movie, 3.0) for user in range(100) for movie in range(5)]
    chain = [(user, movie, 4.0) for user in range(1, 5) for movie in (user - 1, user)]
    assert dense_core(
        make_ratings_df(spark, dense_block + chain), min_movies=2, min_users=2
    ).count() == len(dense_block)
    assert scan_sizes == [len(dense_block + chain), *[7] * 8, len(dense_block + chain)]
