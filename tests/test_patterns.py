"""Test residual components against a dense SVD, and taste segments against a NumPy reference."""

import numpy as np
import pandas as pd
import pytest
from halfstar.operators import kmeans
from halfstar.plans.modelling import write_segments
from halfstar.sources.dataset import Dataset
from halfstar.sources.local import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.frames import (
    to_pandas,
    make_movies_df,
    load_ratings_with_movies,
    make_ratings_df,
)


def load_ratings_with_residuals(dataset: Dataset) -> pd.DataFrame:
    ratings = load_ratings_with_movies(dataset)
    residual = ratings.rating - ratings.rating.mean()
    for key in ("movie_id", "user_id"):
        grouped = residual.groupby(ratings[key])
        residual = residual - grouped.transform("sum") / (
            grouped.transform("count") + 5
        )
    return ratings.assign(residual=residual)


def assert_top_singular_vectors(
    matrix: np.ndarray, values: np.ndarray, vectors: np.ndarray
) -> None:
    expected = np.linalg.svd(matrix, compute_uv=False)[:10]
    np.testing.assert_allclose(values, expected[expected >= 1e-4], rtol=0.002)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-6)
    assert (
        np.linalg.norm(matrix.T @ (matrix @ vectors) - values**2 * vectors, axis=0)
        <= 0.006 * values**2
    ).all()


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_segments_are_compact_converged_and_deterministic(
    request, shuffling, tables, tmp_path
):
    dataset = request.getfixturevalue(tables)
    ratings = load_ratings_with_residuals(dataset)
    by_genre = ratings.assign(
        genre=ratings.genres.str.split("|").map(set, na_action="ignore")
    ).explode("genre")
    grouped = by_genre.groupby(["user_id", "genre"]).residual
    tastes = (
        (grouped.sum() / (grouped.count() + 5))
        .unstack()
        .reindex(np.unique(ratings.user_id))
        .fillna(0)
    )

    segments = write_segments(dataset.ratings, dataset.movies, str(tmp_path))
    users = to_pandas(segments.users).set_index("user_id").sort_index()
    centroids = tastes.groupby(users.segment).mean()
    distances = np.linalg.norm(
        tastes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert users.index.equals(tastes.index) and centroids.index.tolist() == list(
        range(1, 9)
    )
    np.testing.assert_allclose(
        users.distance, distances[range(len(users)), users.segment - 1], atol=1e-8
    )
    assert (distances.min(axis=1) > users.distance - 1e-8).mean() >= 0.99
    assert (
        np.square(users.distance).sum()
        <= 0.8 * np.square((tastes - tastes.mean()).to_numpy()).sum()
    )
    assert collect_sorted_rows(segments.sizes) == sorted(
        users.segment.value_counts().items()
    )
    profiles = to_pandas(segments.profiles).pivot(
        index="segment", columns="genre", values="taste"
    )
    np.testing.assert_allclose(profiles, centroids, atol=1e-8)

    rerun_dataset = Dataset(shuffling, dataset.folder)
    rerun_segments = write_segments(
        rerun_dataset.ratings.repartition(5), rerun_dataset.movies, str(tmp_path)
    )
    assert collect_sorted_rows(
        rerun_segments.users.drop("distance")
    ) == collect_sorted_rows(segments.users.drop("distance"))


@pytest.mark.parametrize(("n_rare", "sizes"), [(2, [1, 1, 500]), (3, [1, 1, 1, 500])])
def test_kmeans_forms_clusters_from_unsampled_points(spark, monkeypatch, n_rare, sizes):
    monkeypatch.setattr(kmeans, "SAMPLE_POINTS", 5)
    rows = [(n, [0], [0.1]) for n in range(500)] + [
        (500 + n, [n], [7.0]) for n in range(n_rare)
    ]
    points = create_local_dataframe(
        spark, rows, "id long, dimensions array<int>, values array<double>"
    )
    assert sorted(kmeans.fit_kmeans(points, 3, k=4).sizes) == sizes


def test_users_without_any_genre_share_one_segment(spark, tmp_path):
    ratings = make_ratings_df(spark, [(1, 1, 5.0), (2, 2, 1.0), (3, 1, None)])
    segments = write_segments(
        ratings, make_movies_df(spark, [(1, "Film", None)]), str(tmp_path)
    )
    assert (
        collect_sorted_rows(segments.users),
        collect_sorted_rows(segments.sizes),
    ) == ([(1, 1, 0.0), (2, 1, 0.0)], [(1, 2)])
