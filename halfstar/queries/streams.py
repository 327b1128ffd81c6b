"""Streaming jobs that process the available feed and return their output table after the final micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import EffectModel
from halfstar.models.factors import MOVIE_AND_USER
from halfstar.models.fitting import fit
from halfstar.queries import shared_sql as sql
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import scratch_path
from halfstar.streaming import feed
from halfstar.streaming.sources import read_feed

_EVENTS_SQL = "(SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(logged_at)) AS logged_at) FROM rating_feed)"

_HISTORY_AND_EVENTS_SQL = f"""(
    SELECT *, 5 AS lam
    FROM (SELECT *, true AS is_train FROM ratings UNION ALL BY NAME SELECT *, false AS is_train FROM {_EVENTS_SQL})
    WHERE rating IS NOT NULL
)"""


def stream_enrich_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rating events and enrich them with title, genres, release year and rating week."""
    data = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "enriched")
    feed.enrich_events(_read_events(data), data.movies, output_dir).awaitTermination()
    return feed.EVENTS.open(spark, output_dir).read()


STREAM_ENRICH_FEED_SQL = (
    f"SELECT * EXCLUDE (logged_at) FROM {sql.described(_EVENTS_SQL)}"
)


def stream_weekly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count, mean rating and late event count per week."""
    output_dir = scratch_path(spark, "weekly")
    feed.keep_weekly_ratings(
        _read_events(Dataset(spark, data_dir)), output_dir
    ).awaitTermination()
    return feed.WEEKLY_RATINGS.open(spark, output_dir).read()


STREAM_WEEKLY_RATINGS_SQL = f"""
SELECT week, count(*) AS n, avg(rating) AS avg_rating, count(*) FILTER (logged_at >= week + INTERVAL 84 HOUR) AS n_late
FROM (SELECT *, {sql.WEEK} AS week FROM {_EVENTS_SQL}) GROUP BY week
"""


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating event per user and movie."""
    output_dir = scratch_path(spark, "latest")
    feed.keep_latest_ratings(
        _read_events(Dataset(spark, data_dir)), output_dir
    ).awaitTermination()
    return feed.LATEST_RATINGS.open(spark, output_dir).read()


STREAM_LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, event_id, rating, epoch_s FROM rating_feed WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC NULLS LAST, event_id DESC) = 1
"""


def stream_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update user effects from rating events, keeping the historical movie effects fixed."""
    data = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "users")
    model = fit(data.ratings, factors=MOVIE_AND_USER)
    feed.keep_user_effects(_read_events(data), model, output_dir).awaitTermination()
    return feed.USER_EFFECTS.open(spark, output_dir).read()


STREAM_USER_EFFECTS_SQL = f"""
SELECT user_id, count(*) AS n, count(*) FILTER (NOT is_train) AS n_new, sum(rating - pred) / (n + 5) AS effect
FROM {sql.with_effects(_HISTORY_AND_EVENTS_SQL, ["movie_id"])} GROUP BY user_id HAVING n_new > 0
"""


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a saved movie and user model's daily RMSE on rating events with the target RMSE."""
    data = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "error")
    fit(data.ratings, factors=MOVIE_AND_USER).save(spark, f"{output_dir}/model")
    model = EffectModel.load(spark, f"{output_dir}/model")
    feed.keep_daily_error(_read_events(data), model, output_dir).awaitTermination()
    return feed.DAILY_ERROR.open(spark, output_dir).read()


STREAM_MODEL_ERROR_SQL = f"""
SELECT logged_at::DATE AS log_date, count(*) AS n_events, {sql.rmse(sql.clamped())} AS rmse,
       avg({sql.clamped()} - rating) AS mean_error, rmse < 0.8649 AS meets_goal
FROM {sql.with_effects(_HISTORY_AND_EVENTS_SQL, sql.TWO_FACTORS)} WHERE NOT is_train GROUP BY log_date
"""


def _read_events(data: Dataset) -> DataFrame:
    return read_feed(data.spark, data.path("rating_feed"))
