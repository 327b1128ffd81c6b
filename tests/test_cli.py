"""End-to-end CLI tests in which each command reads the output of an earlier one."""

import pytest

from halfstar.cli import main
from halfstar.sources.tables import read_table
from halfstar.streaming import feed
from tests.comparing import collect_sorted_rows


def test_pipeline_runs_from_ingestion_to_live_monitoring(small, tmp_path, capsys):
    data_dir, spark = f"{tmp_path}/data", small.spark
    main(["prepare", small.path("rating_lines"), small.path("movie_lines"), data_dir])
    main(
        [
            "train",
            f"{data_dir}/dev",
            f"{data_dir}/holdout",
            f"{data_dir}/movies",
            f"{tmp_path}/final",
        ]
    )
    assert "pct_within" in capsys.readouterr().out

    main(
        [
            "score",
            f"{tmp_path}/final/model",
            small.path("probe_ratings"),
            f"{data_dir}/movies",
            f"{tmp_path}/scored",
        ]
    )
    assert (
        read_table(spark, f"{tmp_path}/scored").dropna(subset="pred").count()
        == small.probe_ratings.count()
    )

    main(
        [
            "watch-feed",
            small.path("rating_feed"),
            f"{data_dir}/movies",
            f"{tmp_path}/final/model",
            f"{tmp_path}/live",
        ]
    )
    daily_error_df = feed.DAILY_ERROR.open(spark, f"{tmp_path}/live").read()
    assert (
        daily_error_df.groupBy().sum("n_events").first()[0]
        == small.rating_feed.dropna(subset="rating").distinct().count()
    )


def test_past_features_rules_and_judge_lists_read_core_output(small, tmp_path, capsys):
    core_path = f"{tmp_path}/core"
    probe_path = small.path("probe_ratings")
    main(["core", small.path("ratings"), core_path])
    main(["past-features", core_path, probe_path, f"{tmp_path}/features"])
    n_rows = read_table(small.spark, core_path).count() + small.probe_ratings.count()
    assert read_table(small.spark, f"{tmp_path}/features").count() == n_rows

    main(["rules", core_path, f"{tmp_path}/rules"])
    assert (
        read_table(small.spark, f"{tmp_path}/rules")
        .groupBy()
        .min("confidence")
        .first()[0]
        >= 0.5
    )
    main(["judge-lists", core_path, probe_path, f"{tmp_path}/lists"])
    assert "hit_rate" in capsys.readouterr().out


def test_merge_ratings_creates_table_on_initial_load(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text("1::2::3::4\n1::2::5::3\n")
    main(
        [
            "merge-ratings",
            f"{tmp_path}/current",
            f"{tmp_path}/ratings.dat",
            f"{tmp_path}/rejects",
        ]
    )
    assert collect_sorted_rows(read_table(spark, f"{tmp_path}/current")) == [
        (1, 2, 3.0, 4, "delivered")
    ]


def test_query_prints_or_writes_results(small, tmp_path, capsys):
    main(["query", "most_rated_titles", small.folder])
    assert "avg_rating" in capsys.readouterr().out
    main(["query", "most_rated_titles", small.folder, "--output", str(tmp_path)])
    assert read_table(small.spark, str(tmp_path)).count() == 6


def test_export_segments_and_components_read_deliver_output(small, tmp_path, capsys):
    main(
        [
            "deliver",
            *map(small.path, ("ratings", "movies", "rating_lines", "movie_lines")),
            str(tmp_path),
        ]
    )
    assert "added" in capsys.readouterr().out
    main(["export", f"{tmp_path}/ratings", f"{tmp_path}/matrix"])
    assert (
        f"{read_table(small.spark, f'{tmp_path}/ratings').count()} ratings"
        in capsys.readouterr().out
    )
    main(
        [
            "segments",
            f"{tmp_path}/ratings",
            f"{tmp_path}/movies",
            f"{tmp_path}/segments",
        ]
    )
    assert "n_users" in capsys.readouterr().out
    main(["components", f"{tmp_path}/ratings", f"{tmp_path}/components"])
    assert "singular_value" in capsys.readouterr().out
