"""Diagnostics of the additive model on held-out ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.scale import VALID_RATINGS
from halfstar.models import backtest, evaluation
from halfstar.models.bootstrap import bootstrap_rmse_interval
from halfstar.models.factors import MOVIE, MOVIE_AND_USER
from halfstar.models.fitting import fit
from halfstar.models.list_quality import evaluate_recommendations
from halfstar.models.tuning import sweep_lambdas
from halfstar.queries import shared_sql as sql
from halfstar.sources.dataset import Dataset

_UNSHRUNK_SQL = f"(FROM {sql.with_fitted_effects(sql.FIVE_FACTORS, 'SELECT 0 AS lam')} WHERE NOT is_train)"


def prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each nested model's prediction range, out-of-range count, and RMSE with and without clamping."""
    data = Dataset(spark, data_dir)
    return evaluation.nested_model_errors(
        fit(data.ratings, data.movies, lam=0), data.probe_ratings, data.movies
    )


PREDICTION_RANGE_SQL = f"""
SELECT n_effects::INTEGER AS n_effects, min(p) AS min_pred, max(p) AS max_pred,
       count(*) FILTER (p < 0.5 - 1e-9 OR p > 5 + 1e-9) AS n_off_scale,
       {sql.rmse("p")} AS rmse, {sql.rmse(sql.clamped("p"))} AS rmse_clamped
FROM (
    SELECT *, mu + list_sum([0, {", ".join(f"{factor}_effect" for factor in sql.FIVE_FACTORS)}][:n_effects + 1]) AS p
    FROM range(6) models(n_effects) LEFT JOIN {_UNSHRUNK_SQL} ON true
)
GROUP BY n_effects
"""


def worst_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by absolute mean residual under the unregularized five-effect model."""
    data = Dataset(spark, data_dir)
    return evaluation.worst_residuals(
        fit(data.ratings, data.movies, lam=0), data.probe_ratings, data.movies
    )


WORST_RESIDUALS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(abs(residual), 9) DESC, title)::INTEGER AS place, *
FROM (
    SELECT title, count(*) AS n, avg(pred) AS avg_pred, avg(rating) - avg_pred AS residual
    FROM {_UNSHRUNK_SQL} GROUP BY title
)
QUALIFY place <= 10
"""


def top_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by mean prediction, before and after regularization."""
    data = Dataset(spark, data_dir)
    tuned = sweep_lambdas(data.ratings, data.probe_ratings, data.movies)
    return evaluation.top_predicted(tuned, data.probe_ratings, data.movies)


TOP_PREDICTED_SQL = f"""
WITH scored AS (FROM {sql.with_fitted_effects(sql.FIVE_FACTORS, sql.LAMBDA_GRID + " UNION ALL SELECT 0")} WHERE NOT is_train),
titles AS (
    SELECT lam, title, count(*) AS n, avg(pred) AS avg_pred, avg(rating) - avg_pred AS residual FROM scored
    WHERE lam IN (0, (SELECT lam FROM scored WHERE lam > 0 GROUP BY lam ORDER BY {sql.rmse()}, lam LIMIT 1))
    GROUP BY lam, title
)
SELECT if(lam = 0, 'before', 'after') AS stage,
       row_number() OVER (PARTITION BY lam ORDER BY round(avg_pred, 9) DESC, title)::INTEGER AS place, *
FROM titles QUALIFY place <= 10
"""


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out RMSE by number of training ratings per movie or user, with and without regularization."""
    data = Dataset(spark, data_dir)
    return evaluation.error_by_support(data.ratings, data.probe_ratings)


ERROR_BY_SUPPORT_SQL = f"""
SELECT grain, if(n = 0, 0, 10 ** (len(n::VARCHAR) - 1))::BIGINT AS support, count(*) // 2 AS n_probe,
       sqrt(avg(squared) FILTER (lam = 0)) AS rmse_plain, sqrt(avg(squared) FILTER (lam = 5)) AS rmse_shrunk
FROM (
    SELECT lam, ({sql.clamped()} - rating) ** 2 AS squared,
           unnest(['movie', 'user']) AS grain, unnest([movie_id_n, user_id_n]) AS n
    FROM {sql.with_fitted_effects(sql.TWO_FACTORS, "SELECT unnest([0, 5]) AS lam")} WHERE NOT is_train
)
GROUP BY ALL
"""


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the movie and user model on each year, training on all earlier years."""
    return backtest.yearly_backtest(Dataset(spark, data_dir).ratings)


YEARLY_BACKTEST_SQL = f"""
WITH dated AS (SELECT *, year({sql.RATED_AT})::INTEGER AS year FROM ratings WHERE rating IS NOT NULL),
trials AS (
    SELECT *, year < test_year AS is_train, 5 AS lam
    FROM dated JOIN (SELECT DISTINCT year AS test_year FROM dated) ON year <= test_year
)
SELECT test_year, count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test,
       count(*) FILTER (movie_id_n = 0 OR user_id_n = 0) AS n_cold,
       sqrt(avg(({sql.clamped()} - rating) ** 2) FILTER (NOT is_train)) AS rmse,
       sqrt(avg((mu - rating) ** 2) FILTER (NOT is_train)) AS rmse_mean_only
FROM {sql.with_effects("trials", sql.TWO_FACTORS, fit="test_year")} GROUP BY test_year HAVING n_train > 0
"""


def like_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensitivity, specificity and F1 for predicting "liked" at each half-star threshold."""
    return evaluation.like_confusion(
        _predict_with_movie_user_model(spark, data_dir), "pred_clamped", VALID_RATINGS
    )


LIKE_CONFUSION_SQL = f"""
SELECT cutoff, count(*) FILTER (called AND liked) AS tp, count(*) FILTER (called AND NOT liked) AS fp,
       count(*) FILTER (NOT called AND liked) AS fn, count(*) FILTER (NOT called AND NOT liked) AS tn,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (
    SELECT halves / 2 AS cutoff, rating >= 4 AS liked, round({sql.clamped()}, 9) >= cutoff AS called
    FROM range(1, 11) cutoffs(halves) LEFT JOIN (FROM {sql.with_fitted_effects(sql.TWO_FACTORS)} WHERE NOT is_train) ON true
)
GROUP BY cutoff
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's NDCG@10 on held-out movies and count the disliked movies in their top ten."""
    data = Dataset(spark, data_dir)
    return evaluation.ranking_quality(
        fit(data.ratings, factors=[MOVIE]), data.probe_ratings
    )


RANKING_QUALITY_SQL = f"""
SELECT user_id, count(*) AS n_movies,
       sum(gain / log2(listed + 1)) FILTER (listed <= 10)
           / nullif(greatest(sum(gain / log2(ideal + 1)) FILTER (ideal <= 10), 0), 0) AS ndcg,
       count(*) FILTER (listed <= 10 AND gain < 4)::INTEGER AS n_disliked
FROM (
    SELECT user_id, avg(rating) AS gain,
           row_number() OVER (PARTITION BY user_id ORDER BY round(min(movie_id_effect), 9) DESC, movie_id) AS listed,
           row_number() OVER (PARTITION BY user_id ORDER BY gain DESC) AS ideal
    FROM {sql.with_fitted_effects(["movie_id"])} WHERE NOT is_train GROUP BY user_id, movie_id
)
GROUP BY user_id HAVING n_movies >= 2
"""


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the movie and user model's held-out RMSE."""
    return bootstrap_rmse_interval(_predict_with_movie_user_model(spark, data_dir))


def _predict_with_movie_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return fit(data.ratings, factors=MOVIE_AND_USER).predict(data.probe_ratings)


def evaluate_recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and coverage of movie-effect and popularity recommendations on held-out likes."""
    data = Dataset(spark, data_dir)
    return evaluate_recommendations(data.ratings, data.probe_ratings)


EVALUATE_RECOMMENDATION_LISTS_SQL = """
WITH history AS (FROM ratings WHERE rating IS NOT NULL),
merits AS (
    SELECT 'most_rated' AS method, movie_id, count(*)::DOUBLE AS merit FROM history GROUP BY movie_id
    UNION ALL
    SELECT 'effect', movie_id, round(sum(rating - mu) / (count(*) + 5), 9)
    FROM history, (SELECT avg(rating) AS mu FROM history) GROUP BY movie_id
),
likes AS (
    SELECT user_id, movie_id, true AS hit FROM probe_ratings ANTI JOIN history USING (user_id, movie_id)
    GROUP BY user_id, movie_id HAVING avg(rating) >= 4
),
users AS (SELECT user_id, count(*) AS n_likes FROM likes GROUP BY user_id),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY method, user_id ORDER BY merit DESC, movie_id) AS place
    FROM (FROM users, merits) ANTI JOIN history USING (user_id, movie_id) QUALIFY place <= 20
),
cases AS (
    FROM (VALUES ('most_rated'), ('effect')) methods(method), (VALUES (1), (5), (10), (20)) lengths(k),
         (SELECT count(*) AS n_users FROM users)
)
SELECT c.method, k, n_users, count(hit) AS n_hits, n_hits / nullif(k * n_users, 0) AS "precision",
       coalesce(sum(1 / n_likes) FILTER (hit), 0) / nullif(n_users, 0) AS recall,
       count(DISTINCT user_id) FILTER (hit) / nullif(n_users, 0) AS hit_rate,
       count(DISTINCT movie_id) AS n_movies_listed
FROM cases c LEFT JOIN (FROM lists LEFT JOIN likes USING (user_id, movie_id)) l ON l.method = c.method AND place <= k
GROUP BY c.method, k, n_users
"""
