"""Streaming jobs for the live rating feed. Each takes the stream from `halfstar.streaming.sources.read_feed`.

Streaming state holds the event ids seen so far and any static lookup tables that are too large to broadcast. Each
micro-batch of new events looks up only its own users and movies, and is then processed as a regular DataFrame: its
hot keys are salted, and its partial aggregates are appended to the output under its batch label.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_seconds, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.times import utc_date, week_cutoff_epoch_s
from halfstar.models.effects import EffectModel
from halfstar.models.evaluation import GOAL_RMSE
from halfstar.models.factors import MOVIE, MOVIE_AND_USER, USER
from halfstar.operators.features import add_features, with_week
from halfstar.operators.ranking import latest_per_key
from halfstar.operators.totals import filter_rated
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.streaming import sinks
from halfstar.streaming.side_tables import LookupTable, LookupTables
from halfstar.streaming.sinks import OutputTable, summed_by
from halfstar.streaming.sources import deduplicate_events

EVENTS = OutputTable("events")
LATEST_RATINGS = OutputTable(
    "latest_ratings",
    lambda df: latest_per_key(df, [USER, MOVIE], ["epoch_s", "event_id"]),
)
WEEKLY_RATINGS = OutputTable(
    "weekly_ratings",
    summed_by("week"),
    ("week", "n", "try_divide(stars, n_rated) AS avg_rating", "n_late"),
)
USER_EFFECTS = OutputTable(
    "user_effects",
    summed_by(USER, n_past=F.max, past_residual=F.max, lam=F.max),
    (
        USER,
        "n_past + n_new AS n",
        "n_new",
        "(past_residual + residual) / (n_past + n_new + lam) AS effect",
    ),
)
DAILY_ERROR = OutputTable(
    "daily_error",
    summed_by("log_date", goal=F.max),
    (
        "log_date",
        "n_events",
        "sqrt(squared_error / n_events) AS rmse",
        "error / n_events AS mean_error",
        "sqrt(squared_error / n_events) < goal AS meets_goal",
    ),
)

_CATALOG = "catalog"

# The lookup table rows for a micro-batch, and a transform that returns the rows to append to each output table.
_LookupResults = Mapping[str, DataFrame]
_BatchTransform = Callable[[DataFrame, _LookupResults], Mapping[OutputTable, DataFrame]]


def enrich_events(
    events: DataFrame, movies: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated events, enriched with title, genres, release year and week, to `EVENTS`."""
    lookup_tables = _build_lookup_tables(movies=movies)
    return _start_feed_stream(
        events,
        lookup_tables,
        lambda batch, lookups: {EVENTS: _enrich_batch(batch, lookups[_CATALOG])},
        folder,
        every,
    )


def keep_latest_ratings(
    events: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `LATEST_RATINGS`: the latest rating per user and movie, by ``epoch_s`` and then ``event_id``.

    The output table resolves the latest row per key, so late and duplicate events need no streaming state.
    """
    table = LATEST_RATINGS.open(events.sparkSession, folder)
    return sinks.start(
        events, lambda batch, label: table.add(_ratings(batch), label), folder, every
    )


def keep_weekly_ratings(
    events: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `WEEKLY_RATINGS`: event count, mean rating and late event count per week.

    An event is late if it was logged after its week closed. Late events are never dropped.
    """
    return _start_feed_stream(
        events,
        {},
        lambda batch, _: {WEEKLY_RATINGS: _compute_weekly_counts(batch)},
        folder,
        every,
    )


def keep_user_effects(
    events: DataFrame, model: EffectModel, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `USER_EFFECTS`: each active user's effect over their historical and live ratings combined.

    The first two factors of ``model`` must be movie and user. Its mean and movie effects stay fixed.
    """
    _check_leading_factors(model)

    def transform_batch(
        batch: DataFrame, lookups: _LookupResults
    ) -> Mapping[OutputTable, DataFrame]:
        return {
            USER_EFFECTS: _compute_user_residuals(
                batch, _restrict_model_effects(model, lookups)
            )
        }

    return _start_feed_stream(
        filter_rated(events),
        _build_lookup_tables(model),
        transform_batch,
        folder,
        every,
    )


def keep_daily_error(
    events: DataFrame,
    model: EffectModel,
    folder: str,
    every: str | None = None,
    movies: DataFrame | None = None,
    goal: float = GOAL_RMSE,
) -> StreamingQuery:
    """Maintain `DAILY_ERROR`: RMSE and bias of clamped predictions per UTC log date, and whether RMSE meets ``goal``."""

    def transform_batch(
        batch: DataFrame, lookups: _LookupResults
    ) -> Mapping[OutputTable, DataFrame]:
        return {
            DAILY_ERROR: _compute_prediction_errors(
                batch,
                _restrict_model_effects(model, lookups),
                lookups.get(_CATALOG),
                goal,
            )
        }

    return _start_feed_stream(
        filter_rated(events),
        _build_lookup_tables(model, movies),
        transform_batch,
        folder,
        every,
    )


def maintain_all_tables(
    events: DataFrame,
    model: EffectModel,
    movies: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain all five tables in a single streaming query that reads and deduplicates the feed once."""
    _check_leading_factors(model)

    def transform_batch(
        batch: DataFrame, lookups: _LookupResults
    ) -> Mapping[OutputTable, DataFrame]:
        batch_model = _restrict_model_effects(model, lookups)
        batch_movies = lookups[_CATALOG]
        return {
            EVENTS: _enrich_batch(batch, batch_movies),
            LATEST_RATINGS: _ratings(batch),
            WEEKLY_RATINGS: _compute_weekly_counts(batch),
            USER_EFFECTS: _compute_user_residuals(batch, batch_model),
            DAILY_ERROR: _compute_prediction_errors(
                batch, batch_model, batch_movies, GOAL_RMSE
            ),
        }

    return _start_feed_stream(
        events, _build_lookup_tables(model, movies), transform_batch, folder, every
    )


def _start_feed_stream(
    events: DataFrame,
    lookup_tables: Mapping[str, LookupTable],
    transform_batch: _BatchTransform,
    folder: str,
    every: str | None,
) -> StreamingQuery:
    spark, output_tables = events.sparkSession, {}
    static_tables = LookupTables(spark, lookup_tables, folder)

    @scratch_scope()
    def write_batch(batch: DataFrame, label: str) -> None:
        for output, df in transform_batch(
            *static_tables.split(materialize(batch))
        ).items():
            output_tables.setdefault(output, output.open(spark, folder)).add(df, label)

    return sinks.start(
        static_tables.alongside(deduplicate_events(events), events),
        write_batch,
        folder,
        every,
    )


def _check_leading_factors(model: EffectModel) -> None:
    if tuple(model.effects)[: len(MOVIE_AND_USER)] != MOVIE_AND_USER:
        raise ValueError(
            f"Expected a model that begins with {MOVIE_AND_USER}, not one of {tuple(model.effects)}"
        )


def _build_lookup_tables(
    model: EffectModel | None = None, movies: DataFrame | None = None
) -> dict[str, LookupTable]:
    """Build lookups for the static tables that grow with the data. The model's other factors have low cardinality."""
    lookup_tables = {
        key: LookupTable(model.effects[key], key)
        for key in MOVIE_AND_USER
        if model and key in model.effects
    }
    return (
        lookup_tables
        if movies is None
        else lookup_tables
        | {_CATALOG: LookupTable(movies.select(MOVIE, "title", "genres"), MOVIE)}
    )


def _restrict_model_effects(model: EffectModel, lookups: _LookupResults) -> EffectModel:
    return replace(
        model,
        effects={
            factor: lookups.get(factor, table)
            for factor, table in model.effects.items()
        },
    )


def _enrich_batch(batch: DataFrame, movies: DataFrame) -> DataFrame:
    return add_features(batch, movies).drop("logged_at", "rated_at")


def _ratings(batch: DataFrame) -> DataFrame:
    return filter_rated(batch).drop("logged_at")


def _compute_weekly_counts(batch: DataFrame) -> DataFrame:
    is_late = coalesce(
        unix_seconds("logged_at") >= week_cutoff_epoch_s("week"), lit(False)
    )
    events = with_week(batch).withColumn("n_late", is_late.cast("bigint"))
    return events.selectExpr(
        "week",
        "1L AS n",
        "bigint(rating IS NOT NULL) AS n_rated",
        "rating AS stars",
        "n_late",
    )


def _compute_user_residuals(batch: DataFrame, model: EffectModel) -> DataFrame:
    predictions = model.leading(1).predict(filter_rated(batch))
    batch_residuals = predictions.groupBy(USER).agg(
        expr("count(*) AS n_new"), expr("sum(rating - pred) AS residual")
    )
    return batch_residuals.join(model.effects[USER], USER, "left").select(
        *batch_residuals.columns,
        zeroifnull("n").alias("n_past"),
        zeroifnull(col("effect") * (col("n") + model.lam)).alias("past_residual"),
        lit(float(model.lam)).alias("lam"),
    )


def _compute_prediction_errors(
    batch: DataFrame, model: EffectModel, movies: DataFrame | None, goal: float
) -> DataFrame:
    error = col("pred_clamped") - col("rating")
    return model.predict(filter_rated(batch), movies).select(
        utc_date(unix_seconds("logged_at")).alias("log_date"),
        lit(1).alias("n_events"),
        error.alias("error"),
        (error * error).alias("squared_error"),
        lit(float(goal)).alias("goal"),
    )
