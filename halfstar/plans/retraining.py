"""Retrain on live ratings and evaluate on the most recent ones to choose which model to serve.

Output folder layout::

    model/                     the published model, read by `EffectModel.load` and the scoring jobs
    model/versions/RUN-NAME/   both models from every run, each also loadable on its own
    comparison/                evaluation metrics for the two models of the latest run

Publishing copies no effect tables. It points the model header at a version, in the same commit as the comparison.
"""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, expr, lit, struct, unix_micros

from halfstar.functions.scale import clamp
from halfstar.functions.stats import rmse
from halfstar.models.effects import EffectModel
from halfstar.models.factors import FINAL_ORDER
from halfstar.models.fitting import DEFAULT_LAM, fit
from halfstar.operators.ranking import get_values_at_positions
from halfstar.operators.totals import filter_rated
from halfstar.plans.modelling import MODEL
from halfstar.session import map_concurrently
from halfstar.sources.bundles import HEADER, build_pointer_header
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.schemas import RATING_COLUMNS
from halfstar.sources.scratch import materialize_with_metrics, scratch_scope
from halfstar.sources.tables import write_tables

COMPARISON = "comparison"
SERVING = "serving"
RETRAINED = "retrained"
TEST_FRACTION = Fraction(1, 10)

_RMSE_TOLERANCE = 1e-12
_COMPARISON_SCHEMA = "model string, n_train bigint, n_test bigint, n_cold bigint, rmse double, published boolean, version string"


@scratch_scope()
def retrain_and_publish(
    history: DataFrame,
    feed: DataFrame,
    movies: DataFrame,
    folder: str,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Fit on ``history`` with and without the older ``feed`` events, test on the rest and publish the better model.

    The retrained model must have a strictly lower RMSE. Returns the comparison table, where ``n_cold`` counts
    cold-start test events (unseen user or movie). An interrupted run leaves the last published model intact.
    """
    spark = history.sparkSession
    history = history.select(*RATING_COLUMNS)
    train_events, test_events = split_by_log_time(feed)
    train_sets = {SERVING: history, RETRAINED: history.unionByName(train_events)}
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    versions = {name: f"versions/{run_id}-{name}" for name in train_sets}

    def train_and_evaluate(name: str) -> Row:
        path = f"{folder}/{MODEL}/{versions[name]}"
        fit(train_sets[name], movies, FINAL_ORDER, lam).save(spark, path)
        return _evaluate_model(EffectModel.load(spark, path), test_events, movies)

    scores = dict(
        zip(train_sets, map_concurrently(spark, train_and_evaluate, train_sets))
    )
    best_name = _select_best_model(scores)
    rows = [
        (name, *scores[name], name == best_name, versions[name]) for name in train_sets
    ]
    tables = {
        COMPARISON: create_local_dataframe(spark, rows, _COMPARISON_SCHEMA),
        f"{MODEL}/{HEADER}": build_pointer_header(
            spark, f"{folder}/{MODEL}", versions[best_name]
        ),
    }
    return write_tables(spark, folder, tables)[COMPARISON]


def split_by_log_time(
    feed: DataFrame, test_fraction: Fraction = TEST_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the feed's rated events and split them chronologically into train and test sets.

    The test set is the latest ``test_fraction`` (rounded up) by ``logged_at``. On ties, the higher event ID is newer.
    """
    deduplicated = (
        filter_rated(feed)
        .select(
            "event_id", unix_micros("logged_at").alias("logged_us"), *RATING_COLUMNS
        )
        .distinct()
    )
    events, counts = materialize_with_metrics(deduplicated, n=count("*"))
    is_test = lit(False)
    if n_test := ceil(test_fraction * counts["n"]):
        sort_cols = ["logged_us", "event_id"]
        [cutoff] = get_values_at_positions(
            events, sort_cols, [counts["n"] - n_test + 1]
        )
        is_test = struct(*sort_cols) >= struct(
            *(lit(cutoff[name]).cast("bigint").alias(name) for name in sort_cols)
        )
    return events.filter(~is_test).select(*RATING_COLUMNS), events.filter(
        is_test
    ).select(*RATING_COLUMNS)


def _evaluate_model(model: EffectModel, events: DataFrame, movies: DataFrame) -> Row:
    metrics = (
        lit(model.n).alias("n_train"),
        count("*").alias("n_test"),
        expr("count_if(user_effect IS NULL OR movie_effect IS NULL) AS n_cold"),
        rmse(clamp(model.prediction())).alias("rmse"),
    )
    return model.with_effects(events, movies).select(*metrics).first()


def _select_best_model(scores: Mapping[str, Row]) -> str:
    serving = scores[SERVING].rmse
    retrained = scores[RETRAINED].rmse
    return (
        RETRAINED
        if None not in (serving, retrained) and retrained < serving - _RMSE_TOLERANCE
        else SERVING
    )
