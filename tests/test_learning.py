"""Test regressions against direct solutions, and forests, factors and model selection on holdout accuracy."""

import numpy as np
import pandas as pd
import pytest

from halfstar.functions.stats import rmse
from halfstar.models.fitting import fit
from halfstar.plans import modelling
from halfstar.queries import shared_sql as sql
from halfstar.sources.tables import read_table
from tests.comparing import run_sql
from tests.frames import to_pandas, load_ratings_with_movies

TERMS_SQL = f"""
SELECT is_train, rating, 1.0::DOUBLE AS intercept, movie_id_effect AS movie_effect, user_id_effect AS user_effect,
       log10(1 + movie_id_n) AS log_count, year({sql.RATED_AT}) - release_year AS age
FROM {sql.with_fitted_effects(sql.TWO_FACTORS)} WHERE age IS NOT NULL
"""


@pytest.fixture(params=["small", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def baseline_rmse(dataset) -> float:
    query = f"SELECT {sql.rmse(sql.clamped())} FROM {sql.with_fitted_effects(sql.TWO_FACTORS)} WHERE NOT is_train"
    return run_sql(dataset.folder, query)[0][0].as_py()


def auc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_random_forest_auc_beats_movie_mean_baseline(medium, tmp_path):
    predictions = modelling.classify_likes(
        medium.ratings, medium.probe_ratings, medium.movies, str(tmp_path)
    )
    history = load_ratings_with_movies(medium)
    probe = to_pandas(predictions).dropna(subset="rating")
    movie_means = probe.movie_id.map(history.groupby("movie_id").rating.mean()).fillna(
        history.rating.mean()
    )
    is_liked = probe.rating >= 4
    assert auc(is_liked, probe.p_like) > auc(is_liked, movie_means) + 0.03
    metrics = read_table(medium.spark, f"{tmp_path}/{modelling.RESULT}").first()
    assert metrics.sensitivity == pytest.approx(probe.predicted_like[is_liked].mean())
    assert metrics.specificity == pytest.approx(
        1 - probe.predicted_like[~is_liked].mean()
    )
