"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "ratings",
    "probe_ratings",
    "movies",
    "rating_lines",
    "movie_lines",
    "rating_feed",
)
TOLERANCE = 1e-9


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in an in-memory DuckDB database with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{source}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame, expected: pa.Table, tolerance: float = TOLERANCE
) -> None:
    """Assert that columns, types and rows match; floating-point values may differ by ``tolerance``."""
    left = _canonicalize(actual.toArrow())
    right = _canonicalize(expected)
    assert left.column_names == right.column_names
    assert left.schema.types == right.schema.types
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert (
                left[name].is_null().equals(right[name].is_null())
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                left[name].to_numpy(),
                right[name].to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            pairs = zip(left[name].to_pylist(), right[name].to_pylist())
            mismatch = next((pair for pair in pairs if pair[0] != pair[1]), None)
            assert mismatch is None, f"{name} differs: {mismatch}"


def collect_sorted_rows(df: DataFrame, *sort_cols: str) -> list[tuple]:
    """Collect rows as tuples, sorted by ``sort_cols`` (all columns by default) with nulls first."""
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def _canonicalize(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and sort rows by the non-float columns, then by the rounded float columns."""
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    exact_cols = [column for column in columns if not pa.types.is_floating(column.type)]
    rounded_cols = [
        pc.round(column, 6) for column in columns if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + rounded_cols)}
    )
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns, table.column_names).take(indices)
