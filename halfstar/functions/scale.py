"""Rating scale constants and expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from halfstar.functions.columns import ColumnOrName, as_column

# Ratings range from 0.5 to 5 stars in steps of 0.5; 4 stars or more counts as "liked".
MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5
MIN_LIKED_RATING = 4.0
VALID_RATINGS = tuple(
    MIN_RATING + RATING_STEP * i
    for i in range(round((MAX_RATING - MIN_RATING) / RATING_STEP) + 1)
)


def is_valid_rating(rating: ColumnOrName) -> Column:
    """Return whether the rating is one of the ten half-star values, or null for null input."""
    return as_column(rating).isin(*VALID_RATINGS)


def clamp(
    value: ColumnOrName, lower: float = MIN_RATING, upper: float = MAX_RATING
) -> Column:
    """Clamp a value to ``[lower, upper]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def is_liked(rating: ColumnOrName) -> Column:
    """Return whether the rating is at least `MIN_LIKED_RATING`."""
    return as_column(rating) >= MIN_LIKED_RATING
