"""Tests for bucketing rows by user and fitting additive models without reshuffling them."""

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from halfstar.functions.times import WEEK_S
from halfstar.models import fitting
from halfstar.operators.bucketed_rows import summarize_in_buckets
from halfstar.operators.joins import join_on
from halfstar.sources.scratch import materialize, materialize_in_buckets
from tests.comparing import assert_same_rows
from tests.frames import make_movies_df, make_ratings_df
from tests.plans import count_shuffled_rows

MANY_SPECS = [fitting.ModelSpec(lam=lam) for lam in range(17)]


def make_input_tables(session: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return ratings and movies DataFrames. The ratings include a null user and an unknown movie."""
    ratings = [
        (i % 17 or None, i % 11, i * i % 9 / 2 + 0.5, i % 13 * WEEK_S)
        for i in range(300)
    ]
    movies = [(i, f"Film ({1990 + i % 7})", "ABC"[i % 3]) for i in range(10)]
    return make_ratings_df(session, ratings), make_movies_df(session, movies)


def track_shuffle_sizes(monkeypatch: pytest.MonkeyPatch, column: str) -> list[int]:
    """Record the row counts of shuffles that include ``column`` for each DataFrame materialized during fitting."""
    shuffle_sizes = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        shuffle_sizes.extend(count_shuffled_rows(df, column))
        return materialize(df)

    monkeypatch.setattr(fitting, "materialize", materialize_spy)
    return shuffle_sizes


def capture_bucketed_rows(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Capture the DataFrames passed to `materialize_in_buckets` during fitting."""
    captured_dfs = []

    def materialize_spy(df: DataFrame, *keys: str, n_buckets: int) -> DataFrame:
        captured_dfs.append(df)
        return materialize_in_buckets(df, *keys, n_buckets=n_buckets)

    monkeypatch.setattr(
        "halfstar.operators.bucketed_rows.materialize_in_buckets", materialize_spy
    )
    return captured_dfs


def test_bucketing_balances_hot_and_null_keys_and_joins_aggregates_without_shuffling_rows(
    shuffling,
):
    shuffling.conf.set("spark.sql.shuffle.partitions", "4")
    key_expr = "CASE WHEN id % 10 < 7 THEN -1 WHEN id % 10 > 7 THEN id % 97 END AS key"
    skewed_df = shuffling.range(0, 8000, 1, 16).selectExpr(key_expr, "id AS x")

    def sum_by_key(df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy("key", *extra_keys).agg(F.sum("x").alias("total"))

    totals_df, joined_df = summarize_in_buckets(
        skewed_df, "key", sum_by_key, 8000, skewed_df
    )
    assert count_shuffled_rows(joined_df, "x") == []
    assert_same_rows(totals_df, sum_by_key(skewed_df).toArrow())
    assert_same_rows(
        joined_df, join_on(skewed_df, sum_by_key(skewed_df), "key").toArrow()
    )
    assert (
        max(
            n
            for _, n in joined_df.groupBy(spark_partition_id())
            .agg(count("total"))
            .collect()
        )
        < 4000
    )


def test_later_fit_passes_do_not_shuffle_ratings(spark, shuffling, monkeypatch):
    expected = fitting.fit(*make_input_tables(spark)).levels().toArrow()
    shuffle_sizes = track_shuffle_sizes(monkeypatch, "_deviation")
    assert_same_rows(fitting.fit(*make_input_tables(shuffling)).levels(), expected)
    assert shuffle_sizes == []


def test_leading_effect_residuals_do_not_shuffle_ratings(shuffling):
    ratings_df, movies_df = make_input_tables(shuffling)
    fitted_models = fitting.fit_many(ratings_df, [fitting.ModelSpec()], movies_df)
    residuals_df = fitted_models.residuals(0, 3)
    base_model = fitted_models.model(0).leading(3)
    assert count_shuffled_rows(residuals_df, "_deviation") == []
    enriched_df = base_model.with_effects(
        ratings_df, movies_df, keep=["release_year", "week"]
    )
    expected_df = enriched_df.withColumn(
        "residual", col("rating") - base_model.prediction()
    )
    assert_same_rows(residuals_df, expected_df.select(residuals_df.columns).toArrow())


def test_movie_join_only_shuffles_ratings_of_rarely_rated_movies(
    spark, shuffling, monkeypatch
):
    def fit_levels(session: SparkSession) -> DataFrame:
        ratings = [
            (i % 17, i % 3 or None if i < 270 else i // 2, i * i % 9 / 2 + 0.5)
            for i in range(300)
        ]
        return fitting.fit(
            make_ratings_df(session, ratings), make_input_tables(session)[1]
        ).levels()

    monkeypatch.setattr("halfstar.operators.joins.MAX_COMMON_KEYS", 5, raising=False)
    captured_dfs = capture_bucketed_rows(monkeypatch)
    assert_same_rows(fit_levels(shuffling), fit_levels(spark).toArrow())
    assert [count_shuffled_rows(df, "user_id") for df in captured_dfs] == [[30]]


def test_ratings_are_bucketed_as_exact_half_star_values(shuffling, monkeypatch):
    captured_dfs = capture_bucketed_rows(monkeypatch)
    fitting.fit(*make_input_tables(shuffling))
    [df] = captured_dfs
    assert {
        value % 0.5 for row in df.collect() for value in row if isinstance(value, float)
    } == {0.0}


def test_ratings_of_common_movies_are_bucketed_without_movie_attributes(
    shuffling, monkeypatch
):
    captured_dfs = capture_bucketed_rows(monkeypatch)
    fitting.fit(*make_input_tables(shuffling))
    assert [set(df.columns) for df in captured_dfs] == [
        {"user_id", "movie_id", "week", "rating", "_piece"}
    ]


def test_fit_many_does_not_shuffle_sums_per_level_combination(
    spark, shuffling, monkeypatch
):
    expected = fitting.fit(*make_input_tables(spark), lam=3).levels().toArrow()
    shuffle_sizes = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        if {"genres", "release_year"} <= set(df.columns):
            shuffle_sizes.extend(count_shuffled_rows(df, "genres"))
        return materialize(df)

    monkeypatch.setattr(fitting, "materialize", materialize_spy)
    ratings_df, movies_df = make_input_tables(shuffling)
    assert_same_rows(
        fitting.fit_many(ratings_df, MANY_SPECS, movies_df).model(3).levels(), expected
    )
    assert shuffle_sizes == []


def test_scoring_many_models_does_not_materialize_or_shuffle_user_effects(
    spark, shuffling, monkeypatch
):
    def fit_and_score(session: SparkSession) -> DataFrame:
        # User 5 is a hot key only in the test set; users 17 to 19 and movie 11 are unseen in training.
        rows = [
            (5 if i % 2 else i // 2 % 20 or None, i % 12, 3.0, i % 15 * WEEK_S)
            for i in range(120)
        ]
        test_df = make_ratings_df(session, rows)
        ratings_df, movies_df = make_input_tables(session)
        fitted_models = fitting.fit_many(ratings_df, MANY_SPECS, movies_df)
        predictions = (
            fitted_models.prediction(spec_index).alias(f"pred{spec_index}")
            for spec_index in range(len(MANY_SPECS))
        )
        return fitted_models.with_effects(test_df, movies_df).select(
            *test_df.columns, fitted_models.support("user_id").alias("n"), *predictions
        )

    def materialize_spy(df: DataFrame) -> DataFrame:
        materialized_columns.update(df.columns)
        return materialize(df)

    expected = fit_and_score(spark).toArrow()
    materialized_columns = set()
    shuffling.conf.set("spark.sql.shuffle.partitions", "3")
    monkeypatch.setattr("halfstar.operators.joins.CENSUS_FRACTION", 1.0)
    monkeypatch.setattr(fitting, "materialize", materialize_spy)
    scored_df = fit_and_score(shuffling)
    assert_same_rows(scored_df, expected)
    assert "_value1" not in materialized_columns
    assert count_shuffled_rows(scored_df, "_value1") == []
