"""UTC calendar features derived from Unix timestamps in seconds.

Timestamps are rounded to the *nearest* boundary rather than truncated, and ties round up. All expressions
use arithmetic on seconds and dates, so they are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    trunc,
    unix_date,
    when,
    year,
)

from halfstar.functions.columns import ColumnOrName, as_column

DAY_S = 86_400
HALF_DAY_S = DAY_S // 2
WEEK_S = 7 * DAY_S
FIRST_SUNDAY = 3  # 1970-01-04, in days since 1970-01-01


def utc_date(epoch_s: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(as_column(epoch_s) / DAY_S).cast("int"))


def utc_year(epoch_s: ColumnOrName) -> Column:
    """Return the UTC calendar year of a timestamp."""
    return year(utc_date(epoch_s))


def nearest_day(epoch_s: ColumnOrName) -> Column:
    """Return the date of the nearest midnight."""
    return utc_date(as_column(epoch_s) + HALF_DAY_S)


def nearest_week(epoch_s: ColumnOrName) -> Column:
    """Return the date of the nearest Sunday 00:00. The rounding cutoff is Wednesday at noon."""
    weeks = floor((as_column(epoch_s) + HALF_DAY_S) / WEEK_S).cast("int")
    return date_from_unix_date(weeks * 7 + FIRST_SUNDAY)


def nearest_month(epoch_s: ColumnOrName) -> Column:
    """Return the nearest month start, using the actual length of the month."""
    return _nearest_period_start(as_column(epoch_s), "month", months=1)


def nearest_year(epoch_s: ColumnOrName) -> Column:
    """Return the nearest 1 January, accounting for leap years."""
    return _nearest_period_start(as_column(epoch_s), "year", months=12)


def week_cutoff_epoch_s(week: ColumnOrName) -> Column:
    """Return the exclusive upper bound (Wednesday noon) of the timestamps that round to the Sunday ``week``."""
    return unix_date(week).cast("bigint") * DAY_S + WEEK_S // 2


def _nearest_period_start(epoch_s: Column, unit: str, months: int) -> Column:
    period_start = trunc(utc_date(epoch_s), unit)
    next_period_start = add_months(period_start, months)
    midpoint_s = (unix_date(period_start) + unix_date(next_period_start)).cast(
        "bigint"
    ) * HALF_DAY_S
    return when(epoch_s >= midpoint_s, next_period_start).otherwise(period_start)


DATE_ROUNDING_FUNCTIONS = {
    "day": nearest_day,
    "week": nearest_week,
    "month": nearest_month,
    "year": nearest_year,
}
