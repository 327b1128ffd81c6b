"""Tests for the physical plans that jobs rely on at scale, and for results on large-table code paths."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from halfstar.operators.joins import (
    MAX_BROADCAST_ROWS,
    _find_hot_keys,
    broadcast_if_small,
    join_large_tables,
    join_on,
    lookup,
)
from halfstar.operators.ranking import top_k_per_group
from halfstar.queries.index import all_queries
from halfstar.session import map_concurrently
from halfstar.sources.local import create_local_dataframe
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

JOIN_HEAVY_QUERIES = ("yearly_backtest",)


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def hot_rows(shuffling) -> DataFrame:
    """Return a skewed DataFrame where a third of the rows are identical and another third have a null key.

    As in a large scan, there are more input partitions than shuffle partitions.
    """
    shuffling.conf.set("spark.sql.shuffle.partitions", "32")
    shuffling.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 999 END AS key"
    return shuffling.range(0, 60_000, 1, 128).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, xxhash64(id)) AS x"
    )


@pytest.mark.parametrize("data_type", ["bigint", "string"])
def test_lookup_distributes_hot_keys_and_duplicate_rows_across_partitions(
    hot_rows, data_type
):
    df = hot_rows.withColumn("key", col("key").cast(data_type))
    counts = df.groupBy("key").count()
    joined_df = lookup(df, counts, "key")
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(count("count")).collect()
    )
    assert max(n for _, n in partition_counts) < 2 * 60_000 / 32
    assert_same_rows(joined_df, join_on(df, counts, "key").toArrow())


def test_find_hot_keys_returns_all_keys_above_skew_threshold(shuffling, monkeypatch):
    monkeypatch.setattr("halfstar.operators.joins.CENSUS_FRACTION", 1.0)
    monkeypatch.setattr(
        "halfstar.operators.joins.shuffle_partitions", lambda spark: 20_000
    )
    df = shuffling.range(100_000).selectExpr("IF(id < 90000, id % 3000, id) AS key")
    assert len(_find_hot_keys(df, ("key",))) == 3000


def test_salted_join_matches_int_and_bigint_keys(hot_rows):
    df = hot_rows.selectExpr("int(key) AS key")
    assert (
        lookup(df, hot_rows.groupBy("key").count(), "key", how="inner").count()
        == 60_000
    )


def test_aqe_splits_skewed_join_between_aggregations_on_join_key(hot_rows):
    hot_rows.sparkSession.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    hot_rows.sparkSession.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k"
    )
    joined_df = join_on(hot_rows, hot_rows.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max("x"), F.max("count"))
    )


def test_join_large_tables_joins_only_tables_too_large_to_broadcast(spark, shuffling):
    def run_join(session):
        tables = [
            session.range(2).selectExpr("id", "1 AS a"),
            session.range(1, 3).selectExpr("id", "2 AS b"),
        ]
        return join_large_tables(tables, "id")

    assert len(run_join(spark)) == 2
    assert [collect_sorted_rows(table) for table in run_join(shuffling)] == [
        [(0, 1, None), (1, 1, 2), (2, None, 2)]
    ]


@pytest.mark.parametrize(
    ("data_type", "value"), [("bigint", 2**63 - 1), ("int", 0), ("string", "")]
)
def test_lookup_uses_null_safe_equality(spark, data_type, value):
    lookup_df = create_local_dataframe(
        spark, [(None, "null"), (value, "value")], f"key {data_type}, tag string"
    )
    assert collect_sorted_rows(lookup(lookup_df.select("key"), lookup_df, "key")) == [
        (None, "null"),
        (value, "value"),
    ]


def test_broadcast_hint_applies_only_within_row_limit(shuffling):
    def get_join_plan(max_rows: int) -> str:
        return get_final_plan(
            shuffling.range(9).join(
                broadcast_if_small(shuffling.range(3), max_rows), "id"
            )
        )

    assert "Broadcast" in get_join_plan(MAX_BROADCAST_ROWS)
    assert "Broadcast" not in get_join_plan(MAX_BROADCAST_ROWS + 1)


def test_top_k_per_group_applies_limit_before_shuffle(hot_rows):
    plan = get_final_plan(top_k_per_group(hot_rows, ["key"], 2, ["x"]))
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("weekly_volume", "epoch_s"),
        ("rating_histogram", "rating"),
        ("most_rated_titles", "movie_id,rating"),
        ("genres_per_movie", "movie_id"),
    ],
)
def test_reports_prune_unused_rating_columns(small, name, columns):
    plan = get_final_plan(all_queries()[name].run(small.spark, small.folder))
    scans = re.findall(r"FileScan parquet \[([^]]*)\].*ratings\.parquet", plan)
    assert {re.sub(r"#\d+L?", "", scan) for scan in scans} == {columns}


def test_results_match_sql_when_tables_are_too_large_to_broadcast(
    shuffling, awkward, monkeypatch
):
    monkeypatch.setattr("halfstar.operators.joins.CENSUS_FRACTION", 1.0)
    shuffling.conf.set("spark.sql.shuffle.partitions", "8")

    def check_query(name: str) -> None:
        query = all_queries()[name]
        assert_same_rows(
            query.run(shuffling, awkward.folder), run_sql(awkward.folder, query.sql)
        )

    map_concurrently(shuffling, check_query, JOIN_HEAVY_QUERIES)
