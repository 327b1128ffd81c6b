"""Tune, fit, save and apply models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from halfstar.models import evaluation
from halfstar.models.effects import EffectModel
from halfstar.models.factorization import FactorModel, fit_factors
from halfstar.models.factors import FINAL_ORDER, GENRES, MOVIE_AND_USER, TUNING_ORDER
from halfstar.models.fitting import ModelSpec, fit, fit_many
from halfstar.models.forest import LIKE_THRESHOLD, fit_like_forest
from halfstar.models.recommend import RECOMMENDING_ORDER, recommend
from halfstar.models.segments import Segments, segment_users
from halfstar.models.tastes import TasteModel, fit_tastes, evaluate_taste_gain
from halfstar.models.tuning import sweep_lambdas
from halfstar.operators.histograms import genre_count_histograms
from halfstar.operators.splits import TEST_SEED, covered_split, part_of
from halfstar.operators.totals import movie_totals
from halfstar.plans.checks import check_id_coverage
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import (
    commit_atomically,
    stage_tables,
    write_table,
    write_tables,
)

EFFECT_HISTOGRAMS = "effect_histograms"
FACTOR_SUMMARY = "factor_summary"
LEADERBOARD = "leaderboard"
LAMBDA_CURVE = "lambda_curve"
MODEL = "model"
PREDICTIONS = "predictions"
PREDICTION_RANGE = "prediction_range"
RESULT = "result"


@scratch_scope()
def write_leaderboard(
    history: DataFrame, movies: DataFrame, folder: str, seed: int = TEST_SEED
) -> DataFrame:
    """Split ``history`` and write a leaderboard comparing the mean, nested and tuned models with the target error."""
    train, test = _split_train_test(history, seed)
    sweep, _ = run_concurrently(
        history.sparkSession,
        lambda: sweep_lambdas(train, test, movies),
        lambda: check_id_coverage(train, test),
    )
    return write_table(
        evaluation.leaderboard(sweep, test, movies), f"{folder}/{LEADERBOARD}"
    )


@scratch_scope()
def write_tuning_report(
    train: DataFrame, test: DataFrame, movies: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write the leaderboard, the error for each lambda and the model diagnostics, all from a single fit."""
    spark = train.sparkSession
    sweep = sweep_lambdas(train, test, movies)
    tables = {
        LEADERBOARD: evaluation.leaderboard(sweep, test, movies),
        LAMBDA_CURVE: sweep.curve(spark),
        PREDICTION_RANGE: evaluation.nested_model_errors(
            sweep.plain_model, test, movies
        ),
        EFFECT_HISTOGRAMS: sweep.plain_model.histograms(),
        "worst_residuals": evaluation.worst_residuals(sweep.plain_model, test, movies),
        "top_predicted": evaluation.top_predicted(sweep, test, movies),
    }
    return write_tables(spark, folder, tables)


@scratch_scope()
def tune_and_score(
    history: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    folder: str,
    seed: int = TEST_SEED,
) -> DataFrame:
    """Tune lambda on an inner split of ``history``, write the validation curve and call `write_final_model`."""
    sweep = sweep_lambdas(*_split_train_test(history, seed), movies)
    curve = write_table(sweep.curve(history.sparkSession), f"{folder}/{LAMBDA_CURVE}")
    return write_final_model(history, holdout, movies, curve, folder)


@scratch_scope()
def write_final_model(
    history: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    curve: DataFrame,
    folder: str,
) -> DataFrame:
    """Fit on all of ``history`` with the best lambda in ``curve`` and score ``holdout``, which is never trained on.

    Writes the model, its holdout predictions, their unclamped range and a single-row result, and returns the result.
    """
    spark = history.sparkSession
    best = curve.filter("is_best").first()
    model = fit(history, movies, FINAL_ORDER, best.lam)
    predictions, _ = run_concurrently(
        spark,
        lambda: write_table(model.predict(holdout, movies), f"{folder}/{PREDICTIONS}"),
        lambda: model.save(spark, f"{folder}/{MODEL}"),
    )
    tuning_cols = (
        lit(best.lam).alias("lam"),
        lit(best.rmse).cast("double").alias("test_rmse"),
    )
    tables = {
        PREDICTION_RANGE: evaluation.prediction_range(predictions),
        RESULT: evaluation.holdout_score(predictions).select(*tuning_cols, "*"),
    }
    return write_tables(spark, folder, tables)[RESULT]


@scratch_scope()
def write_diagnostics(
    history: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    folder: str,
    seed: int = TEST_SEED,
) -> dict[str, DataFrame]:
    """Write a study's diagnostic tables to ``folder``, overwriting any previous run, and return them by name.

    The factor summary describes the tuned final model. The effect histograms and the nested models' ranges describe
    the unregularized model, which is fitted in the same passes. ``holdout`` is not used for tuning or training.
    """
    with scratch_scope():
        lam = sweep_lambdas(*_split_train_test(history, seed), movies).best_lam
    models = fit_many(
        history, [ModelSpec(FINAL_ORDER, lam), ModelSpec(TUNING_ORDER, 0.0)], movies
    )
    final_model = models.model(0)
    unregularized_model = models.model(1)
    by_movie = materialize(movie_totals(history, movies).select(GENRES, "n"))
    tables = {
        FACTOR_SUMMARY: evaluation.factor_summary(final_model, holdout, movies),
        PREDICTION_RANGE: evaluation.nested_model_errors(
            unregularized_model, holdout, movies
        ),
        EFFECT_HISTOGRAMS: unregularized_model.histograms(),
        "genre_count_histograms": genre_count_histograms(by_movie),
    }
    return write_tables(history.sparkSession, folder, tables)


def score_batch(
    model_path: str, rows: DataFrame, movies: DataFrame, path: str
) -> DataFrame:
    """Score ``rows`` with the model saved at ``model_path`` and write the predictions to ``path``."""
    return write_table(
        EffectModel.load(rows.sparkSession, model_path).predict(rows, movies), path
    )


@scratch_scope()
def write_recommendations(
    ratings: DataFrame, movies: DataFrame, path: str, k: int = 10
) -> DataFrame:
    """Fit the additive model and write each user's top ``k`` unrated movies."""
    return write_table(
        recommend(fit(ratings, movies, RECOMMENDING_ORDER), ratings, movies, k), path
    )


@scratch_scope()
def write_factor_model(ratings: DataFrame, path: str) -> FactorModel:
    """Fit a factor model, save it with its user and movie factor tables, and return the reloaded model."""
    fit_factors(ratings).save(ratings.sparkSession, path)
    return FactorModel.load(ratings.sparkSession, path)


@scratch_scope()
def write_taste_model(
    ratings: DataFrame, holdout: DataFrame, movies: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Fit and save user genre preferences. Write and return holdout predictions and errors with and without them."""
    spark = ratings.sparkSession
    fit_tastes(ratings, movies).save(spark, f"{folder}/{MODEL}")
    predictions = TasteModel.load(spark, f"{folder}/{MODEL}").predict(holdout, movies)
    staged = stage_tables(spark, folder, {PREDICTIONS: predictions})
    staged |= stage_tables(
        spark, folder, {RESULT: evaluate_taste_gain(staged[PREDICTIONS].rows)}
    )
    return commit_atomically(spark, folder, staged)


@scratch_scope()
def write_segments(ratings: DataFrame, movies: DataFrame, folder: str) -> Segments:
    """Cluster users by genre preference and write the segment assignments, sizes and profiles."""
    segments = segment_users(fit_tastes(ratings, movies))
    return Segments(**write_tables(ratings.sparkSession, folder, segments._asdict()))


@scratch_scope()
def classify_likes(
    ratings: DataFrame, rows: DataFrame, movies: DataFrame, folder: str
) -> DataFrame:
    """Train a random forest on ``ratings`` and write predictions for ``rows``, with sensitivity, specificity and F1."""
    forest = fit_like_forest(
        fit(ratings, movies, (*MOVIE_AND_USER, GENRES)), ratings, movies
    )
    predictions = write_table(forest.classify(rows, movies), f"{folder}/{PREDICTIONS}")
    write_table(
        evaluation.like_confusion(predictions, "p_like", [LIKE_THRESHOLD]),
        f"{folder}/{RESULT}",
    )
    return predictions


def _split_train_test(history: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    split = covered_split(history, seed)
    return part_of(split, "train"), part_of(split, "test")
