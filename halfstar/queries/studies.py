"""End-to-end jobs: data exploration, model comparison, final model training, and the full pipeline."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans import modelling, report
from halfstar.plans.retraining import retrain_and_publish
from halfstar.plans.study import run_study
from halfstar.queries import shared_sql as sql
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import scratch_path


def _inner_fit_sql(history: str, lambdas_sql: str, movies: str = "movies") -> str:
    """Build a subquery that fits on the train rows of the history's inner split and predicts its test rows."""
    fit_sql = sql.with_fitted_effects(
        sql.FIVE_FACTORS,
        lambdas_sql,
        "(FROM sides WHERE NOT held)",
        "(FROM sides WHERE held)",
        movies,
    )
    return f"(WITH sides AS {sql.held_out(history, seed=2024)} FROM {fit_sql} WHERE NOT is_train)"


def _best_lambda_sql(history: str, movies: str = "movies") -> str:
    return f"""(
        SELECT lam, {sql.rmse()} AS test_rmse
        FROM ({sql.LAMBDA_GRID}) LEFT JOIN {_inner_fit_sql(history, sql.LAMBDA_GRID, movies)} USING (lam)
        GROUP BY lam ORDER BY test_rmse, lam LIMIT 1
    )"""


def _final_result_sql(history: str, holdout: str, movies: str = "movies") -> str:
    return f"""
    WITH best AS {_best_lambda_sql(history, movies)},
    errors AS (
        SELECT abs({sql.clamped()} - rating) AS error, sqrt(avg(error ** 2) OVER ()) AS overall
        FROM {sql.with_fitted_effects(sql.YEAR_FIRST_FACTORS, "SELECT lam FROM best", history, holdout, movies)}
        WHERE NOT is_train AND rating IS NOT NULL
    )
    SELECT * FROM best, (
        SELECT count(*) AS n_holdout, min(overall) AS rmse, rmse - 0.8649 AS difference,
               100 * avg((error < overall)::INTEGER) AS pct_within
        FROM errors
    )
    """


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploration report and return its counts and means by section and item."""
    dataset = Dataset(spark, data_dir)
    return report.write_report(
        dataset.ratings, dataset.movies, scratch_path(spark, "report")
    )[report.SECTIONS]


EXPLORATION_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{section}' AS section, item::VARCHAR AS item, count(*) AS n, avg(rating) AS avg_rating
    FROM (SELECT rating, {item_expr} AS item FROM {sql.described()}) GROUP BY item
    """
    for section, item_expr in {
        "all": "'all'",
        "movie": "movie_id",
        "user": "user_id",
        "title": "title",
        "genres": "genres",
        "genre": f"unnest({sql.GENRE_ARRAY})",
        "n_genres": sql.N_GENRES,
        "release_year": "release_year",
        "week": "week",
    }.items()
)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean baseline, five nested models and the tuned model to the target RMSE on an inner split."""
    dataset = Dataset(spark, data_dir)
    return modelling.write_leaderboard(
        dataset.ratings, dataset.movies, scratch_path(spark, "leaderboard")
    )


MODEL_LEADERBOARD_SQL = f"""
WITH scored AS {_inner_fit_sql("ratings", sql.LAMBDA_GRID + " UNION ALL SELECT 0")},
nested AS (
    SELECT step, rating, list_sum([mu, {", ".join(f"{factor}_effect" for factor in sql.FIVE_FACTORS)}][:step]) AS pred
    FROM range(1, 7) steps(step) LEFT JOIN (FROM scored WHERE lam = 0) ON true
),
errors(step, rmse) AS (
    SELECT 0, 0.8649::DOUBLE
    UNION ALL SELECT step, {sql.rmse(f"if(step >= 3, {sql.clamped()}, pred)")} FROM nested GROUP BY step
    UNION ALL SELECT 7, min(rmse) FROM (SELECT {sql.rmse()} AS rmse FROM scored WHERE lam > 0 GROUP BY lam)
)
SELECT step::INTEGER AS step,
       if(step = 0, 'goal', array_to_string(['mean', 'movie', 'user', 'genres', 'release_year', 'week'][:step], ' + '))
           || if(step = 7, ', shrunk', '') AS model,
       rmse, rmse - 0.8649 AS difference
FROM errors
"""


def tune_and_score_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on an inner split, refit on the full history, and report the error on the holdout set."""
    dataset = Dataset(spark, data_dir)
    return modelling.tune_and_score(
        dataset.ratings,
        dataset.probe_ratings,
        dataset.movies,
        scratch_path(spark, "final"),
    )


TUNE_AND_SCORE_FINAL_MODEL_SQL = _final_result_sql("ratings", "probe_ratings")


def full_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study, from ingesting the raw rating and movie files to the final holdout evaluation."""
    dataset = Dataset(spark, data_dir)
    return run_study(
        spark,
        dataset.path("rating_lines"),
        dataset.path("movie_lines"),
        scratch_path(spark, "study"),
    )


FULL_STUDY_SQL = f"""
WITH accepted AS (SELECT * EXCLUDE (line_no) FROM ({sql.WELL_FORMED_RATINGS})),
catalog AS ({sql.DELIVERED_MOVIES}),
outer_sides AS {sql.held_out("accepted", seed=1)},
dev AS (SELECT * EXCLUDE (drawn, held) FROM outer_sides WHERE NOT held)
SELECT (SELECT count(*) FROM rating_lines) - (SELECT count(*) FROM accepted) AS n_rejected, *
FROM (SELECT count(*) FILTER (NOT held) AS n_train, count(*) FILTER (held) AS n_test FROM {sql.held_out("dev", 2024)}),
     ({_final_result_sql("dev", "(FROM outer_sides WHERE held)", "catalog")})
"""


def study_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the study's diagnostics and return the tuned model's effects and unclamped prediction range by factor."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "diagnostics")
    return modelling.write_diagnostics(
        dataset.ratings, dataset.probe_ratings, dataset.movies, output_dir
    )[modelling.FACTOR_SUMMARY]


STUDY_DIAGNOSTICS_SQL = f"""
WITH best AS MATERIALIZED {_best_lambda_sql("ratings")},
fit AS MATERIALIZED {sql.with_fitted_effects(sql.YEAR_FIRST_FACTORS, "SELECT lam FROM best")}
""" + " UNION ALL ".join(
    f"""
    SELECT '{factor.removesuffix("_id")}' AS factor, (SELECT lam FROM best) AS lam, *
    FROM (
        SELECT count(*) AS n_levels, min(effect) AS min_effect, max(effect) AS max_effect
        FROM (SELECT min({factor}_effect) AS effect FROM fit WHERE is_train GROUP BY {factor})
    ), (
        SELECT count(*) FILTER ({factor}_n = 0) AS n_unseen, min(so_far) AS min_pred, max(so_far) AS max_pred
        FROM (SELECT *, mu + {" + ".join(f"{name}_effect" for name in sql.YEAR_FIRST_FACTORS[:n_factors])} AS so_far FROM fit)
        WHERE NOT is_train
    )
    """ for n_factors, factor in enumerate(sql.YEAR_FIRST_FACTORS, start=1)
)


def retrain_and_publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on history plus live ratings, evaluate both models on the latest events, and publish the better one."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "retraining")
    return retrain_and_publish(
        dataset.ratings, dataset.rating_feed, dataset.movies, output_dir
    ).drop("version")


_MODEL_SCORES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test,
           count(*) FILTER (user_id_n = 0 OR movie_id_n = 0) AS n_cold,
           sqrt(avg(({sql.clamped()} - rating) ** 2) FILTER (NOT is_train)) AS rmse
    FROM {sql.with_fitted_effects(sql.YEAR_FIRST_FACTORS, train=train_table, test="(FROM live WHERE is_newest)")}
    """
    for model, train_table in {"serving": "ratings", "retrained": "extended"}.items()
)

RETRAIN_AND_PUBLISH_MODEL_SQL = f"""
WITH live AS (
    SELECT *, row_number() OVER (ORDER BY logged_at DESC, event_id DESC) <= (count(*) OVER () + 9) // 10 AS is_newest
    FROM (SELECT DISTINCT * FROM rating_feed WHERE rating IS NOT NULL)
),
extended AS (FROM ratings UNION ALL BY NAME FROM live WHERE NOT is_newest),
scores AS MATERIALIZED ({_MODEL_SCORES_SQL})
SELECT scores.*, (model = 'retrained') = coalesce(gain > 1e-12, false) AS published
FROM scores, (SELECT min(rmse) FILTER (model = 'serving') - min(rmse) FILTER (model = 'retrained') AS gain FROM scores)
"""
