"""Samples and splits of the ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import splits
from halfstar.operators.sampling import stratified_draw
from halfstar.plans.datasets import write_dense_core, write_nested_split
from halfstar.queries.shared_sql import stratified_sample, held_out
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import scratch_path

_IS_COVERED_SQL = "user_id IN (SELECT user_id FROM ratings) AND movie_id IN (SELECT movie_id FROM ratings)"


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible 10% sample of the ratings, stratified by rating quartile."""
    ratings = Dataset(spark, data_dir).ratings
    return stratified_draw(
        ratings, splits.HOLDOUT_SEED, splits.HELD_OUT_FRACTION, copies_apart=True
    )


STRATIFIED_SPLIT_SQL = (
    f"SELECT * FROM {stratified_sample('ratings', seed=1, copies_apart=True)}"
)


def covered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings so that every user and movie in the test set also appears in the training set."""
    return splits.covered_split(Dataset(spark, data_dir).ratings, copies_apart=True)


COVERED_SPLIT_SQL = f"""
SELECT * EXCLUDE (held), if(held, 'test', 'train') AS split FROM {held_out("ratings", seed=2024, copies_apart=True)}
"""


def nested_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train, test and holdout sets, split roughly 81/9/10."""
    return write_nested_split(
        Dataset(spark, data_dir).ratings, scratch_path(spark, "split")
    )


NESTED_SPLIT_SQL = f"""
WITH outer_draw AS (SELECT * EXCLUDE (drawn) FROM {held_out("ratings", seed=1)})
SELECT * EXCLUDE (held), 'holdout' AS split FROM outer_draw WHERE held
UNION ALL
SELECT * EXCLUDE (drawn, held), if(held, 'test', 'train')
FROM {held_out("(SELECT * EXCLUDE (held) FROM outer_draw WHERE NOT held)", seed=2024)}
"""


def covered_probe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out ratings whose user and movie both appear in the rating history."""
    data = Dataset(spark, data_dir)
    return splits.covered_rows(data.probe_ratings, data.ratings)


COVERED_PROBE_ROWS_SQL = f"SELECT * FROM probe_ratings WHERE {_IS_COVERED_SQL}"


def return_uncovered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rating history with the held-out ratings of cold-start users or movies."""
    data = Dataset(spark, data_dir)
    return splits.return_uncovered(data.ratings, data.probe_ratings)


RETURN_UNCOVERED_ROWS_SQL = f"""
SELECT *, false AS returned FROM ratings UNION ALL SELECT *, true FROM probe_ratings WHERE NOT ({_IS_COVERED_SQL})
"""


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 10-core: the largest subset of ratings with at least ten movies per user and ten users per movie."""
    return write_dense_core(
        Dataset(spark, data_dir).ratings, scratch_path(spark, "core")
    )


DENSE_RATING_CORE_SQL = """
WITH RECURSIVE peeled AS (
    SELECT DISTINCT user_id, movie_id, false AS settled FROM ratings WHERE rating IS NOT NULL
    UNION ALL
    SELECT user_id, movie_id, bool_and(stays) OVER () FROM (
        SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY movie_id)) >= 10 AS stays
        FROM peeled WHERE NOT settled
    ) QUALIFY stays
),
core AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS n_user_movies,
           count(*) OVER (PARTITION BY movie_id) AS n_movie_users
    FROM peeled WHERE settled
)
SELECT user_id, movie_id, rating, epoch_s, n_user_movies, n_movie_users
FROM ratings JOIN core USING (user_id, movie_id) WHERE rating IS NOT NULL
"""
