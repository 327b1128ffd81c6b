"""Tests for streaming jobs over multiple micro-batches, covering cross-batch duplicates, crashes and restarts."""

import logging
import re
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from halfstar.models.factors import MOVIE, MOVIE_AND_USER
from halfstar.models.fitting import fit
from halfstar.queries import streams
from halfstar.sources import schemas
from halfstar.sources.dataset import Dataset
from halfstar.streaming import feed, landing
from halfstar.streaming.side_tables import SNAPSHOTS_DIR
from halfstar.streaming.sinks import LiveTable
from halfstar.streaming.sources import read_line_stream, read_feed
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.frames import make_movies_df, write_parquet
from tests.stopping import stop_before_commit


@pytest.fixture(scope="module")
def model(awkward):
    return fit(awkward.ratings, factors=MOVIE_AND_USER)


def write_feed_chunk(awkward, input_dir: Path, chunk_index: int) -> None:
    """Write one third of the feed to ``input_dir``. Feed rows, including duplicates, are in random order."""
    events = pq.read_table(awkward.path("rating_feed"))
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        events.take(list(range(chunk_index, events.num_rows, 3))),
        input_dir / f"{chunk_index}.parquet",
    )


@pytest.mark.parametrize(
    ("job", "needs_model", "output", "sql"),
    [
        (
            feed.keep_latest_ratings,
            False,
            feed.LATEST_RATINGS,
            streams.STREAM_LATEST_RATINGS_SQL,
        ),
        (
            feed.keep_weekly_ratings,
            False,
            feed.WEEKLY_RATINGS,
            streams.STREAM_WEEKLY_RATINGS_SQL,
        ),
        (
            feed.keep_user_effects,
            True,
            feed.USER_EFFECTS,
            streams.STREAM_USER_EFFECTS_SQL,
        ),
        (feed.keep_daily_error, True, feed.DAILY_ERROR, streams.STREAM_MODEL_ERROR_SQL),
    ],
    ids=["latest", "weekly", "users", "error"],
)
def test_output_table_recovers_after_crash(
    awkward, model, tmp_path, job, needs_model, output, sql
):
    spark = awkward.spark
    input_dir = tmp_path / "rating_feed.parquet"
    output_dir = str(tmp_path / "out")
    (tmp_path / "ratings.parquet").symlink_to(awkward.path("ratings"))

    def run_job():
        job(
            read_feed(spark, str(input_dir), batch_bytes=1),
            *[model] * needs_model,
            output_dir,
        ).awaitTermination()

    write_feed_chunk(awkward, input_dir, 0)
    run_job()
    expected_after_first_batch = run_sql(str(tmp_path), sql)
    write_feed_chunk(awkward, input_dir, 1)
    write_feed_chunk(awkward, input_dir, 2)
    with stop_before_commit(output.name), pytest.raises(StreamingQueryException):
        run_job()
    assert_same_rows(output.open(spark, output_dir).read(), expected_after_first_batch)
    run_job()
    assert_same_rows(
        output.open(spark, output_dir).read(), run_sql(awkward.folder, sql)
    )


def test_replaying_committed_batch_is_idempotent(awkward, tmp_path, monkeypatch):
    spark = awkward.spark
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    original_add = LiveTable.add

    def add_then_crash(table, rows, label):
        original_add(table, rows, label)
        raise RuntimeError("stopped")

    for chunk_index in range(3):
        write_feed_chunk(awkward, input_dir, chunk_index)
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(LiveTable, "add", add_then_crash)
        feed.keep_weekly_ratings(
            read_feed(spark, str(input_dir), batch_bytes=1), output_dir
        ).awaitTermination()
    feed.keep_weekly_ratings(
        read_feed(spark, str(input_dir)), output_dir
    ).awaitTermination()
    expected = run_sql(awkward.folder, streams.STREAM_WEEKLY_RATINGS_SQL)
    assert_same_rows(feed.WEEKLY_RATINGS.open(spark, output_dir).read(), expected)


def test_events_are_stored_exactly_once_across_restarts(awkward, tmp_path):
    for chunk_index in range(3):
        write_feed_chunk(awkward, tmp_path / "in", chunk_index)
        feed.enrich_events(
            read_feed(awkward.spark, f"{tmp_path}/in"), awkward.movies, str(tmp_path)
        ).awaitTermination()
    stored_df = feed.EVENTS.open(awkward.spark, str(tmp_path)).read()
    assert_same_rows(stored_df, run_sql(awkward.folder, streams.STREAM_ENRICH_FEED_SQL))


def test_hot_keys_in_batch_are_salted_without_changing_results(
    shuffling, awkward, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr("halfstar.operators.joins.CENSUS_FRACTION", 1.0)
    caplog.set_level(logging.INFO, "halfstar")
    shuffling.conf.set("spark.sql.shuffle.partitions", "8")
    data = Dataset(shuffling, awkward.folder)
    events_df = read_feed(shuffling, data.path("rating_feed"))
    model = fit(data.ratings, factors=MOVIE_AND_USER)
    query = feed.maintain_all_tables(events_df, model, data.movies, str(tmp_path))
    query.awaitTermination()
    assert re.search("[1-9] values of movie_id are hot", caplog.text)
    assert sorted(
        op["operatorName"] for op in query.lastProgress["stateOperators"]
    ) == ["dedupe", "stateStoreSave"]
    for output, sql in {
        feed.EVENTS: streams.STREAM_ENRICH_FEED_SQL,
        feed.LATEST_RATINGS: streams.STREAM_LATEST_RATINGS_SQL,
        feed.WEEKLY_RATINGS: streams.STREAM_WEEKLY_RATINGS_SQL,
        feed.USER_EFFECTS: streams.STREAM_USER_EFFECTS_SQL,
        feed.DAILY_ERROR: streams.STREAM_MODEL_ERROR_SQL,
    }.items():
        assert_same_rows(
            output.open(shuffling, str(tmp_path)).read(), run_sql(awkward.folder, sql)
        )


def write_event_file(input_dir: Path, file_index: int, movie_ids: list[int]) -> None:
    """Write feed file number ``file_index`` with one event for each entry in ``movie_ids``."""
    input_dir.mkdir(exist_ok=True)
    events = [
        (10**6 * file_index + i, 1, movie_id, 4.0, 0, datetime.now(UTC))
        for i, movie_id in enumerate(movie_ids)
    ]
    write_parquet(events, schemas.FEED_SCHEMA, input_dir / f"{file_index}.parquet")


def test_batch_of_any_size_reads_only_its_keys_from_large_lookup_table(
    shuffling, tmp_path
):
    movies_df = shuffling.range(100_000).selectExpr(
        "id AS movie_id", "string(-id) AS title", "'Drama' AS genres"
    )
    for file_index, movie_ids in enumerate(
        [[5], [*range(10)], [*range(0, 110_000, 50), *[50] * 3000]]
    ):
        write_event_file(tmp_path / "in", file_index, movie_ids)
        query = feed.enrich_events(
            read_feed(shuffling, f"{tmp_path}/in"), movies_df, f"{tmp_path}/out"
        )
        query.awaitTermination()
        [progress] = query.recentProgress
        [snapshot_source] = (
            source
            for source in progress["sources"]
            if SNAPSHOTS_DIR in source["description"]
        )
        [state_operator] = (
            op
            for op in progress["stateOperators"]
            if op["operatorName"] == "stateStoreSave"
        )
        if file_index:
            assert snapshot_source["numInputRows"] == 0
            assert state_operator["numRowsUpdated"] == len(set(movie_ids)) + 1
            assert (
                state_operator["customMetrics"]["rocksdbGetCount"]
                <= 2 * state_operator["numRowsUpdated"]
            )
            assert (
                state_operator["customMetrics"]["rocksdbTotalBytesReadThroughIterator"]
                == 0
            )
    stored_rows = feed.EVENTS.open(shuffling, f"{tmp_path}/out").read().collect()
    assert len(stored_rows) == 5211
    assert all(
        row.title == (str(-row.movie_id) if row.movie_id < 100_000 else None)
        for row in stored_rows
    )


def test_restart_with_new_catalog_replaces_state_for_new_and_replayed_batches(
    shuffling, tmp_path
):
    def run_job(*catalog: tuple) -> None:
        events_df = read_feed(shuffling, f"{tmp_path}/in")
        feed.enrich_events(
            events_df, make_movies_df(shuffling, catalog), f"{tmp_path}/out"
        ).awaitTermination()

    old_catalog = [(1, "Old", None), (2, "Withdrawn", None)]
    new_catalog = [(1, "New", None), (3, "Added", None)]
    write_event_file(tmp_path / "in", 0, [1, 2, 3])
    run_job(*old_catalog)
    write_event_file(tmp_path / "in", 1, [1, 2, 3])
    with stop_before_commit(feed.EVENTS.name), pytest.raises(StreamingQueryException):
        run_job(*old_catalog)
    write_event_file(tmp_path / "in", 2, [1, 2, 3])
    run_job(*new_catalog)
    titles = [
        row.title
        for row in feed.EVENTS.open(shuffling, f"{tmp_path}/out")
        .read()
        .orderBy("event_id")
        .collect()
    ]
    assert titles == ["Old", "Withdrawn", None] + ["New", None, "Added"] * 2
    assert len(list(tmp_path.glob(f"out/{SNAPSHOTS_DIR}/*"))) == 2


def test_landed_files_are_ingested_exactly_once_after_mid_batch_crash(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()

    def run_job():
        landing.ingest_rating_files(
            read_line_stream(spark, str(input_dir)), output_dir
        ).awaitTermination()

    (input_dir / "a.dat").write_text("1::1::4::10\n1::1::4::10\n\n")
    run_job()
    (input_dir / "b.dat").write_text("2::1::4::5\n2::2::0.5::7\n2::3::9::7\n")
    with stop_before_commit(landing.DISTRIBUTION.name), pytest.raises(
        StreamingQueryException
    ):
        run_job()
    run_job()
    outputs = (landing.RATINGS, landing.QUARANTINE, landing.DISTRIBUTION)
    tables = {output.name: output.open(spark, output_dir).read() for output in outputs}
    assert tables["ratings"].count() == 4
    assert collect_sorted_rows(tables["quarantine"]) == [
        ("a.dat", "", "field_count"),
        ("b.dat", "2::3::9::7", "off_scale"),
    ]
    assert collect_sorted_rows(tables["distribution"]) == [
        (None, 2, None, None),
        (0.5, 1, 7, 7),
        (4.0, 3, 5, 10),
    ]


def test_long_running_job_uses_rocksdb_state_store_and_preserves_session_config(
    awkward, tmp_path
):
    spark = awkward.spark
    original_conf = spark.conf.getAll
    query = feed.keep_weekly_ratings(
        read_feed(spark, awkward.path("rating_feed")), str(tmp_path), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert any(
            name.startswith("rocksdb")
            for name in query.recentProgress[0]["stateOperators"][0]["customMetrics"]
        )
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_user_effects_require_movie_and_user_model(awkward, tmp_path):
    with pytest.raises(ValueError, match="Expected a model"):
        feed.keep_user_effects(
            awkward.rating_feed, fit(awkward.ratings, factors=[MOVIE]), str(tmp_path)
        )
