"""Tests for SQL-expressible queries against their reference SQL in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from halfstar.llm import queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import SCHEMAS

parametrize_sql_definitions = pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL, id="warc"),
        pytest.param(queries.repeated_lines, queries.REPEATED_LINES_SQL, id="lines"),
        pytest.param(
            queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL, id="benchmark"
        ),
        pytest.param(
            queries.repeated_substrings,
            queries.REPEATED_SUBSTRINGS_SQL,
            id="substrings",
        ),
    ],
)


def run_reference_sql(dataset, sql):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{dataset.path(table)}') SELECT {names(table)}"
            )
        return pa.table(connection.sql(sql))


def names(table):
    return ", ".join(field.split()[0] for field in SCHEMAS[table].split(", "))


@parametrize_sql_definitions
def test_query_matches_reference_sql(corpus, query, sql):
    assert_same_rows(query(corpus.spark, corpus.folder), run_reference_sql(corpus, sql))


@parametrize_sql_definitions
def test_query_matches_reference_sql_with_broadcast_disabled(
    nothing_broadcast, odd_corpus, query, sql
):
    assert_same_rows(
        query(nothing_broadcast, odd_corpus.folder), run_reference_sql(odd_corpus, sql)
    )
