"""Tests for column expressions."""

from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from halfstar.functions.catalog import count_genres, release_year
from halfstar.functions.scale import clamp, is_valid_rating
from halfstar.functions.stats import floor_log, rmse, fraction_where, tie_key
from halfstar.functions.times import HALF_DAY_S, DATE_ROUNDING_FUNCTIONS
from halfstar.sources.local import create_local_dataframe


def evaluate(spark, values, data_type, expression):
    return [
        row[0]
        for row in create_local_dataframe(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def brute_force_nearest_boundaries(epoch_seconds: int) -> tuple[date, ...]:
    timestamp = datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)
    midnights = [
        timestamp.replace(hour=0, minute=0, second=0) + timedelta(days)
        for days in range(190, -190, -1)
    ]
    boundary_predicates = (
        lambda day: True,
        lambda day: day.isoweekday() == 7,
        lambda day: day.day == 1,
        lambda day: (day.month, day.day) == (1, 1),
    )
    return tuple(
        min(filter(predicate, midnights), key=lambda day: abs(day - timestamp)).date()
        for predicate in boundary_predicates
    )


def round_to_boundaries(spark, epoch_seconds):
    return [
        tuple(row)
        for row in evaluate(
            spark,
            epoch_seconds,
            "bigint",
            struct(*(f("x") for f in DATE_ROUNDING_FUNCTIONS.values())),
        )
    ]


def test_date_rounding_rounds_half_up(spark):
    cases = {
        "2024-01-03 11:59:59": "2024-01-03 2023-12-31 2024-01-01 2024-01-01",
        "2024-01-03 12:00:00": "2024-01-04 2024-01-07 2024-01-01 2024-01-01",
        "2024-01-16 11:59:59": "2024-01-16 2024-01-14 2024-01-01 2024-01-01",
        "2024-01-16 12:00:00": "2024-01-17 2024-01-14 2024-02-01 2024-01-01",
        "2024-02-15 12:00:00": "2024-02-16 2024-02-18 2024-03-01 2024-01-01",
        "2023-07-02 11:59:59": "2023-07-02 2023-07-02 2023-07-01 2023-01-01",
        "2023-07-02 12:00:00": "2023-07-03 2023-07-02 2023-07-01 2024-01-01",
        "1969-12-31 11:59:59": "1969-12-31 1969-12-28 1970-01-01 1970-01-01",
    }
    epoch_seconds = [
        int(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp())
        for text in cases
    ]
    assert [
        " ".join(map(str, dates)) for dates in round_to_boundaries(spark, epoch_seconds)
    ] == list(cases.values())


@settings(max_examples=5, deadline=None, database=None)
@given(half_days=st.lists(st.integers(-49_000, 49_000), min_size=30, max_size=60))
def test_date_rounding_matches_brute_force_search(spark, half_days):
    epoch_seconds = [
        half_day * HALF_DAY_S + offset
        for half_day in half_days
        for offset in (-1, 0, 1)
    ]
    assert round_to_boundaries(spark, epoch_seconds) == [
        brute_force_nearest_boundaries(value) for value in epoch_seconds
    ]


def test_date_rounding_propagates_nulls(spark):
    assert round_to_boundaries(spark, [None]) == [
        (None,) * len(DATE_ROUNDING_FUNCTIONS)
    ]


def test_release_year_is_the_first_four_ascii_digits_in_parentheses(spark):
    years_by_title = {"2124: X (1968)": 1968, "B (1984) (1956)": 1984, "((0007))": 7}
    unmatched_titles = [
        "C (12345)",
        "D (1972-1974)",
        "E ( 1966 )",
        "F (１９９４)",
        "1999",
        "",
        None,
    ]
    assert evaluate(
        spark, [*years_by_title, *unmatched_titles], "string", release_year("x")
    ) == [*years_by_title.values()] + [None] * len(unmatched_titles)


def test_count_genres_counts_delimited_values_except_no_genres_placeholder(spark):
    counts = {
        "A|B": 2,
        "A|A": 2,
        "A|": 2,
        "": 1,
        "(no genres listed)": 0,
        "(No Genres Listed)": 1,
        None: None,
    }
    assert evaluate(spark, counts, "string", count_genres("x")) == list(counts.values())


def test_clamp_and_is_valid_rating_propagate_nulls(spark):
    values = [-1.0, 0.5, 3.25, 5.0, 6.0, None]
    assert evaluate(spark, values, "double", clamp("x")) == [
        0.5,
        0.5,
        3.25,
        5.0,
        5.0,
        None,
    ]
    assert evaluate(spark, values, "double", is_valid_rating("x")) == [
        False,
        True,
        False,
        True,
        False,
        None,
    ]


@pytest.mark.parametrize(("base", "powers"), [(2, range(-12, 50)), (10, range(16))])
def test_floor_log_is_exact_at_and_just_below_powers_of_base(spark, base, powers):
    values = [
        float(base) ** power * factor for power in powers for factor in (1, 1 - 1e-15)
    ]
    expected = [power - offset for power in powers for offset in (0, 1)]
    assert evaluate(spark, [*values, 0.0, -4.0], "double", floor_log("x", base)) == [
        *expected,
        None,
        None,
    ]


def test_tie_key_ignores_only_floating_point_error(spark):
    noisy, baseline, higher = evaluate(
        spark, [0.1 + 0.2, 0.3, 0.300000002], "double", tie_key("x")
    )
    assert noisy == baseline < higher


def test_rmse_skips_null_ratings_but_propagates_null_predictions(spark):
    def compute_rmse(rows):
        return (
            create_local_dataframe(spark, rows, "pred double, rating double")
            .select(rmse("pred"))
            .first()[0]
        )

    assert compute_rmse([(1.0, 4.0), (4.0, 3.0), (2.0, None)]) == 5**0.5
    assert compute_rmse([(1.0, 4.0), (None, 3.0)]) is None


def test_fraction_where_ignores_nulls(spark):
    df = create_local_dataframe(
        spark, [(True, 3), (False, 1), (None, 100)], "holds boolean, n int"
    )
    assert tuple(
        df.select(
            fraction_where(col("holds")), fraction_where(col("holds"), "n")
        ).first()
    ) == (0.5, 0.75)
