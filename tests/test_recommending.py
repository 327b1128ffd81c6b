"""Test nearest-neighbour search and recommendations against brute-force implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from halfstar.models.factors import MOVIE_AND_USER
from halfstar.models.fitting import fit
from halfstar.models.recommend import recommend
from tests.comparing import collect_sorted_rows
from tests.frames import make_movies_df, make_ratings_df


@pytest.mark.parametrize("k", [3, 70])
def test_recommendations_skip_long_runs_of_rated_movies(spark, k):
    n_movies = 200
    rated_by_user = {
        1: range(n_movies),
        2: range(128),
        3: [*range(63), *range(64, 130), *range(131, 198)],
        4: [199],
        5: range(0, n_movies, 2),
    }
    ratings = make_ratings_df(
        spark,
        [
            (user, movie, 5 - movie / 50)
            for user, rated in rated_by_user.items()
            for movie in rated
        ],
    )
    movies = make_movies_df(
        spark, [(movie, None, None) for movie in range(n_movies + 5)]
    )
    recommendations = recommend(
        fit(ratings, factors=MOVIE_AND_USER, lam=0), ratings, movies, k
    )
    assert collect_sorted_rows(recommendations.drop("pred")) == [
        (user, rank, movie)
        for user, rated in rated_by_user.items()
        for rank, movie in enumerate(
            sorted(set(range(n_movies)) - set(rated))[:k], start=1
        )
    ]
