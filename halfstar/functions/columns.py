"""Helpers for converting Python values to columns and SQL literals."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return ``value`` as a column, treating a string as a column name."""
    return col(value) if isinstance(value, str) else value


def sql_double(value: float | None) -> str:
    """Format a number as a SQL double literal without loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"
