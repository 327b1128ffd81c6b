"""Tests for top-k selection, row numbers, running totals and order statistics."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc_nulls_last

from halfstar.operators import ranking
from halfstar.sources.local import create_local_dataframe
from tests.comparing import collect_sorted_rows


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE coalescing disabled, so even small shuffles keep multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session


def test_row_numbers_follow_global_sort_order_across_partitions(uncoalesced):
    rows = [
        (i, None if i % 11 == 0 else i % 4)
        for i in random.Random(1).sample(range(500), 500)
    ]
    numbered_df = ranking.add_row_numbers(
        create_local_dataframe(uncoalesced, rows, "id int, n int"),
        [desc_nulls_last("n"), "id"],
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert collect_sorted_rows(numbered_df, "place") == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert len(numbered_df.inputFiles()) == 7


def test_running_total_accumulates_across_partitions(uncoalesced):
    df = uncoalesced.range(300).selectExpr("id", "id % 5 AS n")
    totals = ranking.add_running_total(df, ["id"], "n", "through")
    assert [row[2] for row in collect_sorted_rows(totals, "id")] == list(
        accumulate(i % 5 for i in range(300))
    )


@pytest.mark.parametrize("local_limit", [1000, 10])
def test_values_at_positions_match_on_local_and_distributed_paths(
    uncoalesced, monkeypatch, local_limit
):
    monkeypatch.setattr(ranking, "MAX_LOCAL_TALLY", local_limit)
    values = sorted(random.Random(2).choices(range(60), k=200) + [30] * 100)
    positions = [300, 1, 150, 150, 37]
    actual = ranking.get_values_at_positions(
        create_local_dataframe(uncoalesced, zip(values), "x int"), ["x"], positions
    )
    expected_values = [values[position - 1] for position in positions]
    assert actual == [
        {"x": x, "n": values.count(x), "through": sum(value <= x for value in values)}
        for x in expected_values
    ]


def test_latest_per_key_treats_null_as_oldest(spark):
    df = create_local_dataframe(
        spark,
        [(1, None, "a"), (1, -5, "b"), (2, None, "c")],
        "key int, time int, tag string",
    )
    assert collect_sorted_rows(ranking.latest_per_key(df, ["key"], ["time"])) == [
        (1, -5, "b"),
        (2, None, "c"),
    ]
