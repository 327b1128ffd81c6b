"""Tests for error metrics that have no reference SQL query."""

import numpy as np
import pytest

from halfstar.models.bootstrap import bootstrap_rmse_interval
from halfstar.queries import shared_sql as sql
from halfstar.queries.evaluation import rmse_bootstrap_interval
from halfstar.sources.local import create_local_dataframe
from tests.comparing import run_sql


def make_predictions_df(spark, errors):
    rows = [(3.0, 3.0 + error) for error in errors] + [(None, 3.0)]
    return create_local_dataframe(spark, rows, "rating double, pred_clamped double")


@pytest.mark.parametrize(
    "errors",
    [
        np.random.default_rng(1).standard_t(5, 600),
        np.r_[
            np.full(400, 0.75), np.zeros(100), np.random.default_rng(2).normal(size=500)
        ],
        np.random.default_rng(3).uniform(1, 1.0001, 600),
    ],
    ids=["heavy tails", "many copies", "one bin"],
)
def test_rmse_interval_matches_row_level_bootstrap(spark, errors):
    bootstrap_rmses = np.sqrt(
        np.mean(
            np.random.default_rng(9).choice(errors, (4000, len(errors))) ** 2, axis=1
        )
    )
    row = bootstrap_rmse_interval(make_predictions_df(spark, errors)).first()
    assert (row.n_probe, row.rmse) == (
        len(errors),
        pytest.approx(np.sqrt(np.mean(errors**2))),
    )
    assert [row.lo, row.hi] == pytest.approx(
        np.quantile(bootstrap_rmses, [0.025, 0.975]), abs=0.3 * bootstrap_rmses.std()
    )
    assert (
        row
        == bootstrap_rmse_interval(
            make_predictions_df(spark, errors[::-1]).repartition(3)
        ).first()
    )


def test_holdout_rmse_interval_is_close_to_normal_approximation(small):
    squared_error_sql = f"SELECT ({sql.clamped()} - rating) ** 2 AS x FROM {sql.with_fitted_effects(sql.TWO_FACTORS)} WHERE NOT is_train"
    squared_errors = run_sql(small.folder, squared_error_sql)["x"].to_numpy()
    rmse = np.sqrt(squared_errors.mean())
    se = squared_errors.std(ddof=1) / (2 * rmse * np.sqrt(len(squared_errors)))
    row = rmse_bootstrap_interval(small.spark, small.folder).first()
    assert [row.lo, row.rmse, row.hi] == pytest.approx(
        [rmse - 1.96 * se, rmse, rmse + 1.96 * se], abs=0.3 * se
    )
    assert row.beats_goal == (row.hi < 0.8649)
