"""Tests for the outputs published by retraining and diagnostics, including after a crash or rerun."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import EffectModel
from halfstar.plans import modelling
from halfstar.plans.retraining import COMPARISON, retrain_and_publish, split_by_log_time
from halfstar.queries.index import all_queries
from halfstar.sources import schemas
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.tables import GROUP_COMMITS_DIR, read_table, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.frames import make_movies_df, make_ratings_df
from tests.stopping import SimulatedCrash, stop_before_commit


def make_feed_df(spark: SparkSession, ratings: list[float | None]) -> DataFrame:
    """Build a rating feed for one user and movie, with a single log timestamp and every event duplicated."""
    events = [
        (event_id, 2, 2, rating, event_id, datetime(2009, 1, 1, tzinfo=UTC))
        for event_id, rating in enumerate(ratings)
    ]
    return create_local_dataframe(spark, events * 2, schemas.FEED_SCHEMA.toDDL())


def test_split_rounds_up_latest_tenth_and_breaks_ties_by_higher_id(spark):
    train_df, holdout_df = split_by_log_time(make_feed_df(spark, [3.0] * 11 + [None]))
    assert collect_sorted_rows(holdout_df.select("epoch_s")) == [(9,), (10,)]
    assert collect_sorted_rows(train_df.select("epoch_s")) == [
        (event_id,) for event_id in range(9)
    ]


def test_publishes_better_model_and_preserves_it_after_crash(spark, tmp_path):
    history_df = make_ratings_df(spark, [(1, 1, 1.0)] * 3)
    movies_df = make_movies_df(spark, [])
    model_path = f"{tmp_path}/model"

    def retrain(newest: float) -> None:
        retrain_and_publish(
            history_df,
            make_feed_df(spark, [5.0] * 9 + [newest]),
            movies_df,
            str(tmp_path),
        )

    def get_serving_state() -> tuple:
        published_row = (
            read_table(spark, f"{tmp_path}/{COMPARISON}").filter("published").first()
        )
        return (
            published_row.model,
            EffectModel.load(spark, model_path)
            .predict(history_df, movies_df)
            .first()
            .pred
            > 1,
        )

    retrain(newest=4.5)
    assert get_serving_state() == ("retrained", True)
    comparison_rows = read_table(spark, f"{tmp_path}/{COMPARISON}").collect()
    models_by_name = {
        row.model: EffectModel.load(spark, f"{model_path}/{row.version}")
        for row in comparison_rows
    }
    assert {name: (model.n, model.mu) for name, model in models_by_name.items()} == {
        "serving": (3, 1),
        "retrained": (12, 4),
    }

    with stop_before_commit(GROUP_COMMITS_DIR), pytest.raises(SimulatedCrash):
        retrain(newest=1.0)
    assert get_serving_state() == ("retrained", True)

    retrain(newest=1.0)
    assert get_serving_state() == ("serving", False)


def test_diagnostics_overwrite_existing_tables_and_match_sql_reports(small, tmp_path):
    reports = ("effect_histograms", "prediction_range", "genre_count_histograms")
    queries = {
        modelling.FACTOR_SUMMARY: "study_diagnostics",
        **{name: name for name in reports},
    }
    write_tables(
        small.spark, str(tmp_path), dict.fromkeys(queries, small.spark.range(3))
    )
    modelling.write_diagnostics(
        small.ratings, small.probe_ratings, small.movies, str(tmp_path)
    )
    for table, query in queries.items():
        expected = run_sql(small.folder, all_queries()[query].sql)
        assert_same_rows(read_table(small.spark, f"{tmp_path}/{table}"), expected)
