"""Command-line interface: ``python -m halfstar <command> ...``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.commands import run_command
from halfstar.models.components import residual_components
from halfstar.models.effects import EffectModel
from halfstar.models.list_quality import evaluate_recommendations
from halfstar.models.rules import mine_association_rules
from halfstar.plans import ingest, merges, modelling
from halfstar.plans.datasets import (
    write_dense_core,
    write_nested_split,
    write_point_in_time_features,
)
from halfstar.plans.deliveries import publish_delivery
from halfstar.plans.matrix_export import export_matrix
from halfstar.plans.refresh import refresh_movie_effects
from halfstar.plans.report import write_report
from halfstar.plans.retraining import retrain_and_publish
from halfstar.plans.study import run_study
from halfstar.queries.index import all_queries
from halfstar.sources import schemas
from halfstar.sources.delimited import read_lines
from halfstar.sources.tables import Table, write_table
from halfstar.streaming import feed, landing
from halfstar.streaming.sources import read_line_stream, read_feed


def study(
    spark: SparkSession, ratings_file: str, movies_file: str, output: str
) -> None:
    """Run or resume the end-to-end study, from the raw ratings and movies files to holdout evaluation."""
    run_study(spark, ratings_file, movies_file, output).show()


def load(spark: SparkSession, ratings_file: str, movies_file: str, output: str) -> None:
    """Validate the raw ratings and movies files and write the catalogue, fact and quarantine tables."""
    ingest.load_facts(
        read_lines(spark, ratings_file), read_lines(spark, movies_file), output
    )


def prepare(
    spark: SparkSession, ratings_file: str, movies_file: str, output: str
) -> None:
    """Validate the raw ratings and movies files and write the catalogue and the development and holdout sets."""
    ingest.prepare_dev_holdout(
        read_lines(spark, ratings_file), read_lines(spark, movies_file), output
    )


def split(spark: SparkSession, ratings: str, output: str) -> None:
    """Split a ratings table into train, test and holdout sets."""
    write_nested_split(_ratings(spark, ratings), output)


def core(spark: SparkSession, ratings: str, output: str) -> None:
    """Write the 10-core of a ratings table: the largest subset with at least ten movies per user and vice versa."""
    write_dense_core(_ratings(spark, ratings), output)


def past_features(spark: SparkSession, ratings: str, holdout: str, output: str) -> None:
    """Write each rating with point-in-time user and movie features, computed from earlier data only."""
    write_point_in_time_features(
        _ratings(spark, ratings), _ratings(spark, holdout), output
    )


def merge_movies(
    spark: SparkSession, table: str, movies_file: str, quarantine: str
) -> None:
    """Upsert a raw movies file into the catalogue table."""
    merges.merge_catalog(
        Table(spark, table), read_lines(spark, movies_file), quarantine
    )


def merge_ratings(
    spark: SparkSession, table: str, ratings_file: str, quarantine: str
) -> None:
    """Upsert a raw ratings file into the table of current ratings."""
    merges.merge_ratings(
        Table(spark, table), read_lines(spark, ratings_file), quarantine
    )


def deliver(
    spark: SparkSession,
    ratings: str,
    movies: str,
    ratings_file: str,
    movies_file: str,
    output: str,
) -> None:
    """Merge raw ratings and movies files into the tables, refit, publish new top-10 lists and count the changes."""
    lines = read_lines(spark, ratings_file), read_lines(spark, movies_file)
    publish_delivery(
        _ratings(spark, ratings), _read_movies(spark, movies), *lines, output
    ).groupBy("change").count().show()


def export(spark: SparkSession, ratings: str, output: str) -> None:
    """Export a ratings table in Matrix Market format, with user and movie index mappings."""
    matrix = export_matrix(_ratings(spark, ratings), output)
    print(
        f"{matrix.folder}: {matrix.n_rows} users, {matrix.n_columns} movies, {matrix.n_cells} ratings"
    )


def report(spark: SparkSession, ratings: str, movies: str, output: str) -> None:
    """Write the exploratory analysis report for a ratings table."""
    write_report(_ratings(spark, ratings), _read_movies(spark, movies), output)[
        "summary"
    ].show(vertical=True)


def leaderboard(spark: SparkSession, ratings: str, movies: str, output: str) -> None:
    """Compare the mean baseline with the nested and tuned models on an inner split."""
    results = modelling.write_leaderboard(
        _ratings(spark, ratings), _read_movies(spark, movies), output
    )
    results.orderBy("step").show(truncate=False)


def train(
    spark: SparkSession, ratings: str, holdout: str, movies: str, output: str
) -> None:
    """Tune, fit and save the final model, and score it on a holdout table."""
    modelling.tune_and_score(
        _ratings(spark, ratings),
        _ratings(spark, holdout),
        _read_movies(spark, movies),
        output,
    ).show()


def diagnose(
    spark: SparkSession, ratings: str, holdout: str, movies: str, output: str
) -> None:
    """Write prediction ranges for the final and nested models, and the distributions of effects and genre counts."""
    inputs = (
        _ratings(spark, ratings),
        _ratings(spark, holdout),
        _read_movies(spark, movies),
    )
    modelling.write_diagnostics(*inputs, output)[modelling.FACTOR_SUMMARY].show()


def retrain(
    spark: SparkSession, ratings: str, events: str, movies: str, output: str
) -> None:
    """Retrain with the feed events, and publish whichever model performs better on the latest events."""
    retrain_and_publish(
        _ratings(spark, ratings),
        _stored(spark, events),
        _read_movies(spark, movies),
        output,
    ).show()


def tastes(
    spark: SparkSession, ratings: str, holdout: str, movies: str, output: str
) -> None:
    """Write each user's genre preferences, and show the holdout error with and without them."""
    inputs = (
        _ratings(spark, ratings),
        _ratings(spark, holdout),
        _read_movies(spark, movies),
    )
    modelling.write_taste_model(*inputs, output)[modelling.RESULT].show()


def segments(spark: SparkSession, ratings: str, movies: str, output: str) -> None:
    """Cluster users into eight segments by genre preference, and write the segments with their sizes and profiles."""
    modelling.write_segments(
        _ratings(spark, ratings), _read_movies(spark, movies), output
    ).sizes.orderBy("segment").show()


def components(spark: SparkSession, ratings: str, output: str) -> None:
    """Write the top ten SVD components of the residuals after removing movie and user effects."""
    result = write_table(residual_components(_ratings(spark, ratings)), output)
    result.select("component", "singular_value", "share").distinct().orderBy(
        "component"
    ).show()


def score(
    spark: SparkSession, model: str, ratings: str, movies: str, output: str
) -> None:
    """Batch-score a ratings table with a saved model."""
    modelling.score_batch(
        model, _ratings(spark, ratings), _read_movies(spark, movies), output
    )


def recommend(spark: SparkSession, ratings: str, movies: str, output: str) -> None:
    """Write each user's top-10 recommendations, excluding movies they have already rated."""
    modelling.write_recommendations(
        _ratings(spark, ratings), _read_movies(spark, movies), output
    )


def judge_lists(spark: SparkSession, ratings: str, holdout: str, output: str) -> None:
    """Evaluate recommendations against the movies that users liked in a holdout table, and write the metrics."""
    metrics = evaluate_recommendations(
        _ratings(spark, ratings), _ratings(spark, holdout)
    )
    write_table(metrics, output).orderBy("method", "k").show()


def rules(spark: SparkSession, ratings: str, output: str) -> None:
    """Mine and write association rules between liked movies."""
    write_table(mine_association_rules(_ratings(spark, ratings)), output)


def refresh(spark: SparkSession, ratings: str, events: str, output: str) -> None:
    """Incrementally update the stored movie effects with feed events that have not been merged yet."""
    refresh_movie_effects(_ratings(spark, ratings), _stored(spark, events), output)


def watch_files(
    spark: SparkSession, landing_folder: str, output: str, every: str | None = None
) -> None:
    """Ingest raw rating files as they land: once, or at an interval such as '1 minute'."""
    landing.ingest_rating_files(
        read_line_stream(spark, landing_folder), output, every
    ).awaitTermination()


def watch_feed(
    spark: SparkSession,
    events: str,
    movies: str,
    model: str,
    output: str,
    every: str | None = None,
) -> None:
    """Update all five streaming tables from the event feed: once, or at an interval such as '1 minute'."""
    saved_model = EffectModel.load(spark, model)
    feed.maintain_all_tables(
        read_feed(spark, events),
        saved_model,
        _read_movies(spark, movies),
        output,
        every,
    ).awaitTermination()


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a data directory, and show the first rows or write the full result."""
    result = all_queries()[name].run(spark, data_dir)
    if output:
        write_table(result, output)
    else:
        result.show(truncate=60)


COMMANDS = (
    study,
    load,
    prepare,
    split,
    core,
    past_features,
    merge_movies,
    merge_ratings,
    deliver,
    export,
    report,
    leaderboard,
    train,
    diagnose,
    retrain,
    tastes,
    segments,
    components,
    score,
    recommend,
    judge_lists,
    rules,
    refresh,
    watch_files,
    watch_feed,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    query_summaries = {name: spec.summary for name, spec in all_queries().items()}
    run_command(
        "halfstar",
        "Load, profile, split and predict movie ratings.",
        COMMANDS,
        argv,
        {"name": query_summaries},
    )


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as a `Table`, falling back to plain Parquet."""
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def _ratings(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path).to(schemas.RATINGS_SCHEMA)


def _read_movies(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path).to(schemas.MOVIES_SCHEMA)
