"""Incrementally refresh regularized movie effects from monthly feed batches, without rescanning the history.

`TOTALS` holds each movie's rating count and sum, and `MERGED` has one table per month with the IDs of the events in
those totals. Each batch commits both atomically, so the feed can be replayed in full or in part, in any order and any
number of times: every event is counted exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, substring_index, unix_seconds

from halfstar.functions.stats import shrunk_deviation
from halfstar.functions.times import utc_date
from halfstar.models.fitting import DEFAULT_LAM
from halfstar.operators.joins import union_all
from halfstar.operators.totals import filter_rated
from halfstar.session import map_concurrently, run_concurrently
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import StagedWrite, Table, commit_atomically, write_table

TOTALS = "totals"
MERGED = "merged"
EFFECTS = "effects"


@scratch_scope()
def refresh_movie_effects(
    history: DataFrame, feed: DataFrame, folder: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Merge new feed events into the stored totals, batched by UTC month of ``logged_at``, and rewrite `EFFECTS`.

    ``history`` is read only to initialize the totals. Events that are already merged can be dropped from the feed.
    """
    spark = history.sparkSession
    totals = Table(spark, f"{folder}/{TOTALS}")
    events, _ = run_concurrently(
        spark,
        lambda: _filter_new_events(feed, folder),
        lambda: _initialize_totals(totals, history),
    )
    batches = {
        f"{MERGED}/{month}": events.filter(col("month") == month)
        for month in _collect_months(events)
    }

    def stage_event_ids(name: str) -> StagedWrite:
        merged_ids = Table(spark, f"{folder}/{name}")
        merged_ids.compact()
        return merged_ids.stage_addition(batches[name].select("event_id"))

    for name, staged_ids in zip(
        batches, map_concurrently(spark, stage_event_ids, batches)
    ):
        delta = batches[name].selectExpr(
            "movie_id", "1L AS n", "1L AS n_new", "rating AS total"
        )
        commit_atomically(
            spark,
            folder,
            {
                name: staged_ids,
                TOTALS: totals.stage(
                    _sum_totals_by_movie(totals.read().unionByName(delta))
                ),
            },
        )
    return write_table(_effects(totals.read(), lam), f"{folder}/{EFFECTS}")


def _initialize_totals(totals: Table, history: DataFrame) -> None:
    if not totals.exists():
        totals.replace(
            _sum_totals_by_movie(
                filter_rated(history).selectExpr(
                    "movie_id", "1L AS n", "0L AS n_new", "rating AS total"
                )
            )
        )


def _filter_new_events(feed: DataFrame, folder: str) -> DataFrame:
    """Return the deduplicated rating events that have not been merged yet.

    Redelivered events keep their ``logged_at``, so merged IDs are read only for the months present in ``feed``.
    """
    month = substring_index(utc_date(unix_seconds("logged_at")).cast("string"), "-", 2)
    events = filter_rated(feed).select(
        "event_id", "movie_id", "rating", month.alias("month")
    )
    tables = (
        Table(feed.sparkSession, f"{folder}/{MERGED}/{month}")
        for month in _collect_months(events)
    )
    if merged_ids := [table.read() for table in tables if table.exists()]:
        events = events.join(union_all(merged_ids), "event_id", "anti")
    return materialize(events.distinct().sortWithinPartitions("month"))


def _collect_months(events: DataFrame) -> list[str]:
    return sorted(row.month for row in events.select("month").distinct().collect())


def _sum_totals_by_movie(totals: DataFrame) -> DataFrame:
    return totals.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in ("n", "n_new", "total"))
    )


def _effects(totals: DataFrame, lam: float) -> DataFrame:
    """Recompute all movie effects. Each batch shifts the global mean, which also affects movies with no new ratings."""
    effect = shrunk_deviation(
        "total", "n", totals.selectExpr("sum(total) / sum(n)").scalar(), lam
    )
    return totals.select(
        "movie_id",
        "n",
        "n_new",
        expr("total / n AS avg_rating"),
        effect.alias("effect"),
    )
