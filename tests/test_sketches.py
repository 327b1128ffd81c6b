"""Tests comparing sketch-based estimates with exact results."""

import numpy as np
import pytest

from halfstar.operators.sketches import (
    estimate_activity_quantiles,
    estimate_audience_by_genre,
    find_heavy_hitters,
)
from halfstar.operators.totals import user_totals
from halfstar.queries import profiles
from halfstar.queries.shared_sql import RATED_AT
from tests.comparing import collect_sorted_rows, run_sql
from tests.frames import to_pandas, make_movies_df, load_ratings_with_movies

EXACT_AUDIENCE_SQL = f"""
SELECT genre, year({RATED_AT}) AS rating_year, count(*) AS n,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM ratings JOIN (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) USING (movie_id)
WHERE epoch_s IS NOT NULL GROUP BY GROUPING SETS ((genre, rating_year), (genre))
"""


@pytest.fixture(params=["medium", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def test_audience_estimates_are_within_five_percent(data):
    estimated = to_pandas(profiles.approx_audience(data.spark, data.folder))
    exact = run_sql(data.folder, EXACT_AUDIENCE_SQL).to_pandas()
    merged = estimated.merge(
        exact, on=["genre", "rating_year", "n"], suffixes=("", "_exact")
    )
    assert len(merged) == len(estimated) == len(exact)
    for column in ("n_users", "n_movies"):
        assert (
            abs(merged[column] - merged[f"{column}_exact"])
            <= 0.05 * merged[f"{column}_exact"]
        ).all()


def test_audience_estimate_is_accurate_when_cardinality_far_exceeds_sketch_size(spark):
    ratings_df = spark.range(300_000).selectExpr(
        "id AS user_id", "id % 2 AS movie_id", "0L AS epoch_s"
    )
    audience_df = estimate_audience_by_genre(
        ratings_df, make_movies_df(spark, [(0, None, "A|A"), (1, None, "A|B")])
    )
    estimates = {
        row.genre: row.n_users
        for row in audience_df.where("rating_year IS NULL").collect()
    }
    assert estimates == pytest.approx({"A": 300_000, "B": 150_000}, rel=0.03)


def test_quantile_estimates_are_observed_values_within_rank_error(data):
    estimates = profiles.approx_activity_quantiles(data.spark, data.folder).collect()
    ratings = load_ratings_with_movies(data)
    assert len(estimates) == 28
    for row in estimates:
        values = np.sort(
            ratings.groupby(f"{row.grain}_id").rating.agg(
                "size" if row.measure == "n" else "mean"
            )
        )
        ranks = 1 + np.flatnonzero(np.abs(values - row.estimate) < 1e-9)
        assert row.n_groups == len(values)
        assert (
            np.abs(ranks - len(values) * row.pct / 100).min() <= 0.001 * len(values) + 1
        )


def test_quantile_rank_error_is_bounded_for_many_groups(spark):
    totals_df = user_totals(
        spark.range(1, 200_001).selectExpr("id AS user_id", "double(id) AS rating")
    )
    for row in (
        estimate_activity_quantiles({"user": totals_df})
        .where("measure = 'avg_rating'")
        .collect()
    ):
        assert row.estimate == pytest.approx(2000 * row.pct, abs=200)


def test_finds_heavy_hitters_among_many_infrequent_ids(spark):
    skewed_id_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS id"
    )
    ids_df = spark.range(0, 100_000, 1, 7).selectExpr(skewed_id_expr)
    assert collect_sorted_rows(find_heavy_hitters(ids_df, {"any": "id"})) == [
        ("any", -1, 500, 100_000)
    ]
