"""Tests for batch job outputs, crash recovery and idempotent reruns."""

from pathlib import Path

import pandas as pd
import pytest

from halfstar.models.effects import EffectModel
from halfstar.models.factors import FINAL_ORDER
from halfstar.plans import ingest, merges, modelling, refresh, study
from halfstar.plans.checks import DataCheckError
from halfstar.plans.datasets import write_feature_table, write_split
from halfstar.plans.report import write_report
from halfstar.queries import distributions, genres, profiles, studies
from halfstar.queries.ingest import REFRESH_MOVIE_EFFECTS_SQL
from halfstar.session import map_concurrently
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.tables import COMMIT_MARKER, GROUP_COMMITS_DIR, Table, read_table
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.frames import to_pandas, make_lines_df, make_movies_df, make_ratings_df
from tests.stopping import SimulatedCrash, stop_before_commit


def list_commits(folder: Path) -> set[str]:
    return {
        str(marker.parent.relative_to(folder))
        for marker in folder.rglob(f"{COMMIT_MARKER}*")
    }


def test_load_facts_overwrites_on_rerun_after_crash(spark, tmp_path):
    ratings = make_lines_df(spark, ["1::1::4::9", "1::1::4::9", "2::7::3::9", "?"])
    movies = make_lines_df(spark, ["1::A::B"])
    with stop_before_commit(ingest.REJECTED_RATINGS), pytest.raises(SimulatedCrash):
        ingest.load_facts(ratings, movies, str(tmp_path))
    ingest.load_facts(ratings, movies, str(tmp_path))
    facts = read_table(spark, f"{tmp_path}/{ingest.FACTS}")
    assert collect_sorted_rows(facts) == [(1, 1, 4.0, 9, "A", "B")] * 2 + [
        (2, 7, 3.0, 9, None, None)
    ]
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/{ingest.REJECTED_RATINGS}")
    ) == [(4, "?", "field_count")]


def test_rerun_with_new_input_leaves_tables_unchanged_until_group_commit(
    spark, tmp_path
):
    def run_ingest(movie_id: int) -> None:
        ratings = make_lines_df(
            spark, [f"1::{movie_id}::3::{epoch_s}" for epoch_s in range(20)]
        )
        ingest.prepare_dev_holdout(
            ratings, make_lines_df(spark, [f"{movie_id}::A::B"]), str(tmp_path)
        )

    run_ingest(1)
    with stop_before_commit(GROUP_COMMITS_DIR), pytest.raises(SimulatedCrash):
        run_ingest(2)
    assert len(list((tmp_path / GROUP_COMMITS_DIR).glob("[!.]*"))) == 1
    for name in (ingest.RATINGS, ingest.MOVIES, "dev", "holdout"):
        assert collect_sorted_rows(
            read_table(spark, f"{tmp_path}/{name}").select("movie_id").distinct()
        ) == [(1,)]


def test_feature_table_write_fails_on_duplicate_movie_ids(spark, tmp_path):
    movies = make_movies_df(spark, [(1, "A (1990)", "A"), (1, "B (1991)", "B")])
    with pytest.raises(DataCheckError, match="Expected 1 rows"):
        write_feature_table(
            {"history": make_ratings_df(spark, [(1, 1, 3.0)])}, movies, str(tmp_path)
        )
    assert not Table(spark, str(tmp_path)).exists()


def test_split_is_not_committed_when_user_is_missing_from_training_set(spark, tmp_path):
    ratings = make_ratings_df(spark, [(1, 1, 3.0), (2, 1, 3.0)])
    with pytest.raises(DataCheckError, match="1 held-out"):
        write_split(
            ratings.selectExpr("*", "IF(user_id = 1, 'a', 'b') AS split"),
            ratings,
            str(tmp_path),
            ["a", "b"],
        )
    assert not list_commits(tmp_path)


def test_merge_catalog_is_atomic_and_idempotent(spark, tmp_path):
    def run_merge():
        lines = make_lines_df(spark, ["1::Same::", "2::::B", "4::New::D", "5::Short"])
        return collect_sorted_rows(
            merges.merge_catalog(
                Table(spark, f"{tmp_path}/movies"), lines, f"{tmp_path}/rejects"
            )
        )

    existing_rows = [(1, "Same", None), (2, "", "B"), (3, "Kept", "C")]
    Table(spark, f"{tmp_path}/movies").replace(make_movies_df(spark, existing_rows))
    with stop_before_commit("movies"), pytest.raises(SimulatedCrash):
        run_merge()
    assert collect_sorted_rows(read_table(spark, f"{tmp_path}/movies")) == existing_rows
    merged_rows = [(1, "Same", None), (2, None, "B"), (3, "Kept", "C"), (4, "New", "D")]
    outcomes = ["unchanged", "updated", "unchanged", "inserted"]
    assert run_merge() == [
        (*row, outcome) for row, outcome in zip(merged_rows, outcomes)
    ]
    assert run_merge() == [(*row, "unchanged") for row in merged_rows]
    assert collect_sorted_rows(read_table(spark, f"{tmp_path}/rejects")) == [
        (4, "5::Short", "field_count")
    ]


def test_merge_ratings_keeps_latest_rating_and_is_idempotent(spark, tmp_path):
    target = Table(spark, f"{tmp_path}/current")
    history = [
        (1, 1, 2.0, 50),
        (2, 1, 5.0, 50),
        (3, 1, 2.0, None),
        (4, 1, 2.0, 1),
        (4, 1, None, 99),
    ]
    target.replace(merges.get_latest_ratings(make_ratings_df(spark, history)))
    lines = make_lines_df(
        spark, ["1::1::5::49", "2::1::1::50", "2::1::3::50", "3::1::1::0", "4::1::9::7"]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            merges.merge_ratings(target, lines, f"{tmp_path}/rejects")
        ) == [
            (1, 1, 2.0, 50, "stored"),
            (2, 1, 3.0, 50, "delivered"),
            (3, 1, 1.0, 0, "delivered"),
            (4, 1, 2.0, 1, "stored"),
        ]
        assert collect_sorted_rows(read_table(spark, f"{tmp_path}/rejects")) == [
            (5, "4::1::9::7", "off_scale")
        ]


def test_refresh_counts_events_exactly_once_across_crashes_appends_and_expiry(
    awkward, empty, tmp_path
):
    def run_refresh(history, feed):
        return refresh.refresh_movie_effects(history, feed, str(tmp_path))

    run_refresh(awkward.ratings, awkward.rating_feed.where("event_id < 100"))
    with stop_before_commit("totals/000005"), pytest.raises(SimulatedCrash):
        run_refresh(empty.ratings, awkward.rating_feed)
    expected = run_sql(awkward.folder, REFRESH_MOVIE_EFFECTS_SQL)
    assert_same_rows(run_refresh(empty.ratings, awkward.rating_feed), expected)
    assert_same_rows(
        run_refresh(empty.ratings, awkward.rating_feed.where("event_id >= 100")),
        expected,
    )


def refresh_with_events(spark, folder: Path, event_ids) -> tuple:
    """Run a refresh with synthetic events. IDs below 100 are logged in one month, the rest in the next."""
    events = create_local_dataframe(spark, zip(event_ids), "event_id long").selectExpr(
        "*",
        "1L AS movie_id",
        "1D + event_id % 4 AS rating",
        "timestamp_seconds(event_id DIV 100 * 3e6) AS logged_at",
    )
    effects = refresh.refresh_movie_effects(
        make_ratings_df(spark, [(1, 1, 5.0)]), events, str(folder)
    ).first()
    return effects.n_new, round(effects.avg_rating * effects.n)


def expected_totals(event_ids) -> tuple:
    return len(set(event_ids)), 5 + sum(1 + event_id % 4 for event_id in set(event_ids))


@pytest.mark.parametrize(
    "parts",
    [
        [range(7), range(7, 9)],
        [range(2), range(2, 9)],
        [range(4), range(4, 8)],
        [range(5), [100, 101], [4, 5, 5, 101]],
    ],
    ids=["large_first", "small_first", "equal", "straggler"],
)
def test_refresh_handles_month_split_across_batches(spark, tmp_path, parts):
    delivered_ids = []
    for batch in parts:
        delivered_ids += batch
        assert refresh_with_events(spark, tmp_path, batch) == expected_totals(
            delivered_ids
        )


def test_refresh_recovers_from_crash_at_each_commit(spark, tmp_path):
    event_ids = [1, 2, 3, 100, 101]
    for n_commits in (
        0,
        1,
        1,
        2,
        3,
        1,
        2,
        3,
    ):  # Crash at the history commit, then at all three commits of each month
        with stop_before_commit(after=n_commits), pytest.raises(SimulatedCrash):
            refresh_with_events(spark, tmp_path, event_ids)
    assert refresh_with_events(spark, tmp_path, event_ids) == expected_totals(event_ids)


def test_report_rerun_overwrites_all_tables(awkward, small, tmp_path):
    queries = {
        "sections": lambda spark, folder: spark.createDataFrame(
            run_sql(folder, studies.EXPLORATION_REPORT_SQL)
        ),
        "summary": profiles.dataset_summary,
        "rated_once": profiles.rated_once,
        "most_rated": profiles.most_rated_titles,
        "activity_stats": profiles.activity_stats,
        "rating_over_time": profiles.rating_over_time,
        "release_years": profiles.release_year_profile,
        "genre_error_bars": genres.genre_error_bars,
        "genre_breadth": genres.genre_breadth,
        "rate_spline": distributions.rate_rating_spline,
        "daily_spline": distributions.daily_rating_spline,
        "time_trends": distributions.rating_time_trends,
        "release_year_trend": distributions.release_year_trend,
        "rating_histogram": distributions.rating_histogram,
        "mean_rating_histograms": distributions.mean_rating_histograms,
        "activity_histograms": distributions.activity_log_histograms,
        "genre_count_histograms": distributions.genre_count_histograms,
    }
    for dataset in (awkward, small):
        assert set(write_report(dataset.ratings, dataset.movies, str(tmp_path))) == set(
            queries
        )

    def check_table(name: str) -> None:
        expected = queries[name](small.spark, small.folder).toArrow()
        assert_same_rows(
            read_table(small.spark, f"{tmp_path}/{name}").select(expected.column_names),
            expected,
            1e-7,
        )

    map_concurrently(small.spark, check_table, queries)


def test_holdout_ratings_do_not_leak_into_final_model(small, tmp_path):
    lambda_curve = create_local_dataframe(
        small.spark, [(4.0, 0.9, True)], "lam double, rmse double, is_best boolean"
    )
    holdouts = {
        "true": small.probe_ratings,
        "spoiled": small.probe_ratings.replace(4.0, 0.5, "rating"),
    }
    for name, holdout in holdouts.items():
        modelling.write_final_model(
            small.ratings, holdout, small.movies, lambda_curve, f"{tmp_path}/{name}"
        )
    original_df, perturbed_df = (
        read_table(small.spark, f"{tmp_path}/{name}/predictions").drop("rating")
        for name in holdouts
    )
    assert_same_rows(perturbed_df, original_df.toArrow())


def test_study_from_text_files_resumes_after_crash_and_skips_completed_stages(
    awkward, tmp_path
):
    spark, folder = awkward.spark, tmp_path / "study"
    input_paths = [tmp_path / "ratings.dat", tmp_path / "movies.dat"]
    for path, table in zip(input_paths, ("rating_lines", "movie_lines")):
        lines = pd.read_parquet(awkward.path(table)).sort_values("line_no").line
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")

    def run_study():
        return study.run_study(spark, *map(str, input_paths), str(folder))

    with stop_before_commit("final/result"), pytest.raises(SimulatedCrash):
        run_study()
    commits_before = list_commits(folder)
    assert_same_rows(run_study(), run_sql(awkward.folder, studies.FULL_STUDY_SQL))
    assert {
        commit.split("/")[0] for commit in list_commits(folder) - commits_before
    } == {"final"}

    tables = {commit.rpartition("/")[0] for commit in commits_before}
    assert tables >= {
        "data/train",
        "data/test",
        "data/holdout",
        "data/quarantine/movie_lines",
        "rating_rates",
    }
    assert tables >= {
        "report/sections",
        "report/time_trends",
        "tuning/leaderboard",
        "tuning/top_predicted",
    }
    assert (
        tuple(EffectModel.load(spark, f"{folder}/final/model").effects) == FINAL_ORDER
    )

    def read_output(name: str) -> pd.DataFrame:
        return to_pandas(read_table(spark, f"{folder}/{name}"))

    lambda_curve = read_output("tuning/lambda_curve")
    predictions = read_output("final/predictions").pred
    assert sorted(lambda_curve.lam) == [tenths / 10 for tenths in range(30, 71)]
    assert (
        list(lambda_curve.rmse[lambda_curve.is_best])
        == [lambda_curve.rmse.min()]
        == list(read_output("final/result").test_rmse)
    )
    assert sorted(read_output("tuning/prediction_range").n_effects) == list(range(6))
    assert read_output("tuning/effect_histograms").factor.nunique() == len(FINAL_ORDER)
    assert list(read_output("final/prediction_range").iloc[0, :2]) == [
        predictions.min(),
        predictions.max(),
    ]

    input_paths[0].write_text("1::1::1::1\n")
    with pytest.raises(ValueError, match="other input files"):
        run_study()
