"""The additive model with smooth curves instead of one effect per release year and per week.

A curve needs a handful of parameters instead of hundreds, borrows strength from neighboring levels, and is
defined for years and weeks not seen in training.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from halfstar.functions.scale import clamp
from halfstar.functions.stats import rmse
from halfstar.models.effects import EffectModel
from halfstar.models.factors import RELEASE_YEAR, TUNING_ORDER, WEEK
from halfstar.models.fitting import DEFAULT_LAM, ModelSpec, fit_many
from halfstar.operators.splines import Spline, fit_spline
from halfstar.operators.totals import filter_rated
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.scratch import materialize

_AXES = {RELEASE_YEAR: "double(release_year)", WEEK: "double(unix_date(week))"}


@dataclass(frozen=True)
class SmoothModel:
    """An effect model plus a spline per time factor. Factors with too few levels to fit a spline are omitted."""

    base: EffectModel
    curves: Mapping[str, Spline]

    def prediction(self) -> Column:
        """Return the unclamped prediction. Requires the base model's effects, ``release_year`` and ``week``."""
        return self.base.prediction() + _sum_curves(self.curves)

    def predict(self, df: DataFrame, movies: DataFrame | None = None) -> DataFrame:
        """Add a ``pred`` column, clamped to the rating scale."""
        joined = self.base.with_effects(df, movies, keep=list(_AXES))
        return joined.select(*df.columns, self.prediction().alias("pred")).withColumn(
            "pred", clamp("pred")
        )


def fit_smooth(
    base: EffectModel,
    ratings: DataFrame,
    movies: DataFrame | None = None,
    residuals: DataFrame | None = None,
) -> SmoothModel:
    """Fit a spline over release year, then one over week, to the residuals of ``base``.

    Both use a single pass that sums the residuals per year and week. Levels are weighted by rating count. Pass
    precomputed ``residuals`` (`ModelBank.residuals`) to avoid joining the ratings to the effects again.
    """
    if residuals is None:
        joined = base.with_effects(filter_rated(ratings), movies, keep=list(_AXES))
        residuals = joined.withColumn("residual", col("rating") - base.prediction())
    cells = materialize(
        residuals.groupBy(*_AXES).agg(
            count("*").alias("n"), F.sum("residual").alias("total")
        )
    )
    curves: dict[str, Spline] = {}
    for factor, axis in _AXES.items():
        mean_residual = F.sum(col("total") - col("n") * _sum_curves(curves)) / F.sum(
            "n"
        )
        levels = cells.groupBy(expr(f"{axis} AS level")).agg(
            F.sum("n").alias("weight"), mean_residual.alias("mean")
        )
        if curve := fit_spline(levels, "level", "mean", "weight"):
            curves[factor] = curve
    return SmoothModel(base, curves)


def compare_time_effects(
    train: DataFrame, test: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compare the clamped test RMSE of ``none``, ``per_level`` and ``smooth`` terms for release year and week.

    Each row also gives the (effective) parameter counts of the two terms and the RMSE ``change`` from ``per_level``.
    """
    bank = fit_many(train, [ModelSpec(TUNING_ORDER, lam)], movies)
    n_base_factors = len(TUNING_ORDER) - len(_AXES)
    per_level_model = bank.model(0)
    smooth_model = fit_smooth(
        per_level_model.leading(n_base_factors),
        train,
        movies,
        bank.residuals(0, n_base_factors),
    )
    variants = {
        "none": (smooth_model.base, [0.0 for _ in _AXES]),
        "per_level": (
            per_level_model,
            [per_level_model.effects[factor].count() for factor in _AXES],
        ),
        "smooth": (
            smooth_model,
            [
                (
                    smooth_model.curves[factor].edf
                    if factor in smooth_model.curves
                    else 0.0
                )
                for factor in _AXES
            ],
        ),
    }
    predictions = per_level_model.with_effects(filter_rated(test), movies).withColumns(
        {name: model.prediction() for name, (model, _) in variants.items()}
    )
    errors = predictions.select(
        *(rmse(clamp(name)).alias(name) for name in variants)
    ).first()
    comparison = create_local_dataframe(
        train.sparkSession,
        [
            (name, *parameter_counts, errors[name])
            for name, (_, parameter_counts) in variants.items()
        ],
        "time_terms string, year_parameters double, week_parameters double, rmse double",
    )
    return comparison.withColumn("change", col("rmse") - errors["per_level"])


def _sum_curves(curves: Mapping[str, Spline]) -> Column:
    """Sum the spline values for each row. A null year or week contributes 0."""
    values = (curve.at(expr(_AXES[factor])) for factor, curve in curves.items())
    return sum(map(zeroifnull, values), lit(0.0))
