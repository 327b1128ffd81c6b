"""Bootstrap confidence interval for the RMSE, using one scan of the predictions for any number of resamples.

A resample's RMSE depends only on how often each error magnitude is drawn. Spark therefore aggregates the squared
errors into a bounded number of narrow logarithmic bins, and each resample is a multinomial draw over the bins
plus a normal approximation of the small within-bin variation.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, var_pop

from halfstar.models.evaluation import GOAL_RMSE
from halfstar.sources.local import create_local_dataframe

_BINS_PER_DOUBLING = 16
_MIN_BINNED_VALUE = 1e-12
_DECIMALS = 10  # Round off floating-point noise from Spark's summation order so results are reproducible


def bootstrap_rmse_interval(
    predictions: DataFrame,
    pred_col: str = "pred_clamped",
    confidence: float = 0.95,
    n_resamples: int = 2000,
    seed: int = 0,
    goal_rmse: float = GOAL_RMSE,
) -> DataFrame:
    """Return one row with the exact ``rmse``, its percentile interval ``[lo, hi]``, and whether ``hi < goal_rmse``."""
    errors = predictions.selectExpr(f"pow({pred_col} - rating, 2) AS squared").dropna()
    bin_id = expr(
        f"round(log2(greatest(squared, {_MIN_BINNED_VALUE})) * {_BINS_PER_DOUBLING}) AS size"
    )
    bins = (
        errors.groupBy(bin_id)
        .agg(count("*"), avg("squared"), var_pop("squared"))
        .toArrow()
        .sort_by("size")
    )
    _, counts, means, variances = (column.to_numpy() for column in bins.columns)

    n = int(counts.sum())
    row = (0, None, None, None, None)
    if n:
        rng = np.random.default_rng(seed)
        draws = rng.multinomial(n, counts / n, size=n_resamples)
        totals = rng.normal(draws @ means, np.sqrt(draws @ variances)).clip(min=0)
        lo, hi = np.quantile(
            np.sqrt(totals / n), [(1 - confidence) / 2, (1 + confidence) / 2]
        ).round(_DECIMALS)
        row = (
            n,
            np.sqrt(counts @ means / n).round(_DECIMALS),
            lo,
            hi,
            bool(hi < goal_rmse),
        )
    schema = "n_probe bigint, rmse double, lo double, hi double, beats_goal boolean"
    return create_local_dataframe(predictions.sparkSession, [row], schema)
