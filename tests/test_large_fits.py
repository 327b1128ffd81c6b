"""Tests for the large-table code paths of queries that fit the additive model."""

import pytest
from pyspark.sql import DataFrame

from halfstar.queries.index import all_queries
from halfstar.sources.scratch import materialize_in_buckets
from tests.comparing import assert_same_rows, run_sql
from tests.plans import count_shuffled_rows

FITTING_QUERIES = (
    "prediction_range",
    "effect_histograms",
    "top_predicted",
    "model_leaderboard",
)


@pytest.mark.parametrize("name", FITTING_QUERIES)
def test_results_match_sql_when_most_ratings_skip_shuffle_by_movie(
    shuffling, small, monkeypatch, name
):
    def materialize_spy(df: DataFrame, *keys: str, n_buckets: int) -> DataFrame:
        shuffled_fractions.append(sum(count_shuffled_rows(df, "user_id")) / df.count())
        return materialize_in_buckets(df, *keys, n_buckets=n_buckets)

    shuffled_fractions = []
    query = all_queries()[name]
    n_movies = small.ratings.select("movie_id").distinct().count()
    monkeypatch.setattr(
        "halfstar.operators.joins.MAX_COMMON_KEYS", n_movies // 2, raising=False
    )
    monkeypatch.setattr(
        "halfstar.operators.bucketed_rows.materialize_in_buckets", materialize_spy
    )
    assert_same_rows(
        query.run(shuffling, small.folder), run_sql(small.folder, query.sql)
    )
    [fraction_shuffled_by_movie] = shuffled_fractions
    assert 0 < fraction_shuffled_by_movie < 0.5
