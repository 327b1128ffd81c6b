"""Point-in-time user and movie features, computed only from earlier ratings to prevent data leakage.

The features are running totals. Input rows are unioned with the history and windowed by key, which avoids a join.

Hot users and movies are handled separately to avoid skew. Their per-second sums are materialized and bucketed into
time spans. Each span is seeded with the totals of the earlier spans and then accumulated independently. A window
partition therefore holds at most one row per second of a span, or one row per span, regardless of skew.
"""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    desc,
    expr,
    floor,
    inline,
    lit,
    struct,
)

from halfstar.operators.joins import has_hot_keys, is_hot_key, lookup
from halfstar.operators.totals import filter_rated
from halfstar.session import shuffle_partitions
from halfstar.sources.scratch import materialize

YEAR_S = 365 * 86_400
SPAN_S = 2**20
ROWS_PER_SORT = 2_000_000
ROWS_PER_WINDOW = 8_000_000

_TOTAL_COLUMNS = ("n", "total", "n_expired")


def add_point_in_time_features(
    df: DataFrame, history: DataFrame, span_s: int = SPAN_S
) -> DataFrame:
    """Add counts and means of the strictly earlier non-null ratings in ``history`` to each row of ``df``.

    ``user_n`` and ``user_avg`` cover the row's user; ``movie_n`` and ``movie_avg`` cover its movie.
    ``movie_n_year`` counts the movie's ratings that are at most 365 days older than the row. Ratings from the same
    second are excluded. With no prior ratings, counts are 0 and means are null. Rows with a null timestamp get null
    features and never count as history. ``span_s`` only controls partitioning and does not affect the result.
    """
    user_features = {"user_n": "n", "user_avg": "try_divide(total, n)"}
    movie_features = {
        "movie_n": "n",
        "movie_avg": "try_divide(total, n)",
        "movie_n_year": "n - n_expired",
    }
    all_keys = df.select("user_id", "movie_id").union(
        history.select("user_id", "movie_id")
    )
    n_rows = all_keys.count()
    min_partitions = shuffle_partitions(df.sparkSession)
    n_partitions, n_skew_partitions = (
        max(min_partitions, ceil(n_rows / size))
        for size in (ROWS_PER_SORT, ROWS_PER_WINDOW)
    )

    result = df
    for key, features, ttl_s in (
        ("movie_id", movie_features, YEAR_S),
        ("user_id", user_features, None),
    ):
        if not has_hot_keys(all_keys, key, n_skew_partitions):
            result = _add_window_features(
                result, history, key, features, n_partitions, ttl_s
            )
            continue
        is_hot = is_hot_key(all_keys, key, n_skew_partitions)
        input_df = df if result is df else materialize(result)
        totals = _compute_prior_totals(
            df.filter(is_hot), history.filter(is_hot), key, span_s, ttl_s
        )
        totals = totals.selectExpr(
            key, "epoch_s", *(f"{sql} AS {name}" for name, sql in features.items())
        )
        result = _add_window_features(
            input_df.filter(~is_hot),
            history.filter(~is_hot),
            key,
            features,
            n_partitions,
            ttl_s,
        )
        result = result.unionByName(
            lookup(input_df.filter(is_hot), totals, key, "epoch_s")
        )
    return result.select(*df.columns, *user_features, *movie_features)


def _add_window_features(
    df: DataFrame,
    history: DataFrame,
    key: str,
    features: Mapping[str, str],
    n_partitions: int,
    ttl_s: int | None,
) -> DataFrame:
    """Add ``features``, given as SQL expressions over `_TOTAL_COLUMNS`, using a window partitioned by ``key``."""
    payload = struct(*df.drop(key, "epoch_s").columns).alias("rest")
    query_rows = df.select(key, inline(array(_build_delta(wanted=True))), payload)
    timeline = query_rows.unionByName(
        _build_history_deltas(history, key, ttl_s), allowMissingColumns=True
    )
    window = Window.partitionBy(key).orderBy(
        "epoch_s", desc("wanted")
    )  # Query rows precede same-second ratings
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = timeline.repartition(n_partitions, key).withColumns(
        {name: F.sum(name).over(running_window) for name in _TOTAL_COLUMNS}
    )
    return totals.filter("wanted").select(
        *(col(name).cast(df.schema[name].dataType) for name in (key, "epoch_s")),
        "rest.*",
        *(
            expr(f"IF(epoch_s IS NULL, NULL, {sql}) AS {name}")
            for name, sql in features.items()
        ),
    )


def _compute_prior_totals(
    df: DataFrame, history: DataFrame, key: str, span_s: int, ttl_s: int | None = None
) -> DataFrame:
    """Compute `_TOTAL_COLUMNS` over the strictly earlier history for each key and timestamp in ``df``.

    ``n_expired`` counts the ratings more than ``ttl_s`` seconds older than that timestamp.
    """
    timeline = _explode_deltas(df, key, _build_delta(wanted=True)).union(
        _build_history_deltas(history, key, ttl_s)
    )
    per_second = materialize(_sum_deltas(timeline, key, "epoch_s")).withColumn(
        "span", floor(col("epoch_s") / span_s)
    )

    per_span = _sum_deltas(per_second, key, "span")
    span_offsets = (
        per_span.withColumns(_preceding_sums([key], "span"))
        .filter("wanted AND n > 0")
        .drop("wanted")
    )
    with_offsets = per_second.unionByName(
        span_offsets, allowMissingColumns=True
    )  # Offsets sort first (null epoch_s)
    return with_offsets.withColumns(_preceding_sums([key, "span"], "epoch_s")).filter(
        "wanted"
    )


def _build_delta(
    delay_s: int = 0,
    n: int = 0,
    total: str = "0D",
    n_expired: int = 0,
    wanted: bool = False,
) -> Column:
    """Build a struct of increments to `_TOTAL_COLUMNS` at ``epoch_s + delay_s``; ``wanted`` marks a query row."""
    fields_sql = f"{n}L AS n, double({total}) AS total, {n_expired}L AS n_expired, {wanted} AS wanted"
    return expr(f"struct(epoch_s + {delay_s}L AS epoch_s, {fields_sql})")


def _explode_deltas(df: DataFrame, key: str, *deltas: Column) -> DataFrame:
    return df.filter("epoch_s IS NOT NULL").select(key, inline(array(*deltas)))


def _build_history_deltas(history: DataFrame, key: str, ttl_s: int | None) -> DataFrame:
    deltas = [
        _build_delta(n=1, total="rating"),
        *([_build_delta(delay_s=ttl_s, n_expired=1)] if ttl_s else []),
    ]
    return _explode_deltas(filter_rated(history), key, *deltas)


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    return deltas.groupBy(*keys).agg(*sums, bool_or("wanted").alias("wanted"))


def _preceding_sums(keys: list[str], order: str) -> dict[str, Column]:
    window = (
        Window.partitionBy(*keys)
        .orderBy(asc_nulls_first(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {name: coalesce(F.sum(name).over(window), lit(0)) for name in _TOTAL_COLUMNS}
