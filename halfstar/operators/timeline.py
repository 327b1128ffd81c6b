"""Rating time series, rolled up from `halfstar.operators.totals.half_day_totals`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from halfstar.functions.times import DATE_ROUNDING_FUNCTIONS
from halfstar.operators.features import with_week
from halfstar.operators.totals import avg_rating, roll_up


def rating_over_time(
    by_half_day: DataFrame, units: Sequence[str] = tuple(DATE_ROUNDING_FUNCTIONS)
) -> DataFrame:
    """Return the rating count and mean rating per ``unit`` and ``period``.

    ``period`` is the timestamp rounded to the nearest unit boundary, or null if the timestamp is null.
    """
    periods = [
        struct(
            lit(unit).alias("unit"),
            DATE_ROUNDING_FUNCTIONS[unit]("epoch_s").alias("period"),
        )
        for unit in units
    ]
    per_period = roll_up(
        by_half_day.select("*", inline(array(*periods))), "unit", "period"
    )
    return per_period.select("unit", "period", "n", avg_rating())


def weekly_volume(by_half_day: DataFrame) -> DataFrame:
    """Return the rating count per week, omitting weeks with no ratings."""
    return roll_up(with_week(by_half_day), "week").select("week", "n")
