"""Tuning of the regularisation strength (lambda) and ablation of the model's effects."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import EffectModel
from halfstar.models.factors import FINAL_ORDER, TUNING_ORDER, label
from halfstar.models.fitting import (
    DEFAULT_LAM,
    ModelBank,
    ModelSpec,
    fit_many,
    fold_rmses,
)
from halfstar.operators.splits import with_folds
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.scratch import scratch_scope

# Default search grid for lambda: 3.0, 3.1 ... 7.0.
LAMBDAS = tuple(tenths / 10 for tenths in range(30, 71))


@dataclass(frozen=True)
class SweepResult:
    """The fully fitted model and its unclamped test RMSE for each lambda."""

    lams: Sequence[float]
    rmses: Sequence[float | None]
    _bank: ModelBank

    @property
    def best_step(self) -> int:
        """The index of the lowest RMSE."""
        return _find_best_lambda_index(self.lams, self.rmses)

    @property
    def best_rmse(self) -> float | None:
        """The lowest RMSE, or None if there were no test ratings."""
        return self.rmses[self.best_step]

    @property
    def best_lam(self) -> float:
        """The lambda with the lowest RMSE."""
        return self.lams[self.best_step]

    @cached_property
    def best_model(self) -> EffectModel:
        """The model with the lowest RMSE."""
        return self._bank.model(self.best_step)

    @cached_property
    def plain_model(self) -> EffectModel:
        """The unregularised model, fitted alongside the others as a baseline."""
        return self._bank.model(len(self.lams))

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the validation curve as ``step, lam, rmse, is_best``."""
        best_step = self.best_step
        rows = [
            (step, lam, rmse, step == best_step)
            for step, (lam, rmse) in enumerate(zip(self.lams, self.rmses))
        ]
        return create_local_dataframe(
            spark, rows, "step int, lam double, rmse double, is_best boolean"
        )


def sweep_lambdas(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame | None = None,
    lams: Sequence[float] = LAMBDAS,
    factors: Sequence[str] = TUNING_ORDER,
) -> SweepResult:
    """Fit models for all lambdas together on ``train`` and evaluate them on ``test`` in one pass."""
    models = fit_many(
        train, [ModelSpec(tuple(factors), lam) for lam in (*lams, 0.0)], movies
    )
    return SweepResult(lams, models.rmses(test, movies)[:-1], models)


@scratch_scope()
def cross_validate(
    ratings: DataFrame,
    movies: DataFrame | None = None,
    lams: Sequence[float] = LAMBDAS,
    factors: Sequence[str] = TUNING_ORDER,
    folds: int = 5,
) -> DataFrame:
    """Return the mean, min and max RMSE over the non-empty folds for each lambda, flagging the best one."""
    spark = ratings.sparkSession
    rmses_by_fold = fold_rmses(
        *with_folds(ratings, folds),
        [ModelSpec(tuple(factors), lam) for lam in lams],
        movies,
    )
    rmses_by_step = [
        [rmses[step] for rmses in rmses_by_fold] for step in range(len(lams))
    ]
    rmse_stats = [
        (fmean(rmses), min(rmses), max(rmses)) if rmses else (None, None, None)
        for rmses in rmses_by_step
    ]
    best_step = _find_best_lambda_index(lams, [mean for mean, _, _ in rmse_stats])
    return create_local_dataframe(
        spark,
        [
            (step, lam, *rmse_stats[step], step == best_step)
            for step, lam in enumerate(lams)
        ],
        "step int, lam double, mean_rmse double, min_rmse double, max_rmse double, is_best boolean",
    )


def run_ablation(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Return the clamped test RMSE with all five effects, without each in turn, and with year fitted before genres."""
    ablations = {
        f"no_{label(excluded)}": tuple(
            factor for factor in TUNING_ORDER if factor != excluded
        )
        for excluded in TUNING_ORDER
    }
    variants = {"all": TUNING_ORDER, **ablations, "year_first": FINAL_ORDER}
    models = fit_many(
        train, [ModelSpec(factors, lam) for factors in variants.values()], movies
    )
    rows = zip(variants, models.rmses(test, movies, clamped=True))
    return create_local_dataframe(
        train.sparkSession, rows, "variant string, rmse double"
    )


def _find_best_lambda_index(
    lams: Sequence[float], rmses: Sequence[float | None]
) -> int:
    """Return the index of the lowest RMSE, choosing the smallest lambda on a tie or if every RMSE is None."""
    return min(
        range(len(lams)),
        key=lambda step: (rmses[step] is None, rmses[step] or 0.0, lams[step]),
    )
