"""Statistical column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, log, rint, sqrt, try_divide, when

from halfstar.functions.columns import ColumnOrName, as_column

TIE_SCALE = 1e9


def rmse(pred: ColumnOrName, actual: ColumnOrName = "rating") -> Column:
    """Aggregate function: return the root mean squared error over rows where ``actual`` is not null.

    The result is null if any such row lacks a prediction, so a model cannot improve its score by skipping rows.
    """
    error = as_column(pred) - as_column(actual)
    return when(count(error) == count(actual), sqrt(avg(error * error)))


def fraction_where(condition: Column, weight: ColumnOrName | None = None) -> Column:
    """Aggregate function: return the optionally weighted fraction of rows matching ``condition``, ignoring nulls."""
    if weight is None:
        return avg(condition.cast("double"))
    weight = as_column(weight)
    return try_divide(
        F.sum(weight * condition.cast("int")),
        F.sum(when(condition.isNotNull(), weight)),
    )


def shrunk_deviation(
    total: ColumnOrName, n: ColumnOrName, prior_mean: Column | float | None, lam: float
) -> Column:
    """Return the deviation of ``total / n`` from ``prior_mean``, shrunk toward zero by a pseudo-count of ``lam``."""
    n = as_column(n)
    return (as_column(total) - n * prior_mean) / (n + lam)


def tie_key(score: ColumnOrName) -> Column:
    """Return a sort key that compares scores at nine decimal places, so summation order does not affect ranking."""
    return rint(as_column(score) * TIE_SCALE)


def floor_log(value: ColumnOrName, base: int) -> Column:
    """Return the largest integer ``k`` with ``base ** k <= value``, exact at powers; null unless ``value > 0``."""
    value = as_column(value)
    exponent = rint(log(float(base), value))
    return (exponent - (F.pow(float(base), exponent) > value).cast("int")).cast("int")
