"""Queries that validate, load and merge incoming data."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import validation
from halfstar.plans import ingest, merges, refresh
from halfstar.plans.datasets import write_feature_table, write_point_in_time_features
from halfstar.plans.deliveries import publish_delivery
from halfstar.plans.matrix_export import export_matrix
from halfstar.queries.shared_sql import (
    DELIVERED_MOVIES,
    RATED_AT,
    WELL_FORMED_RATINGS,
    described,
    held_out,
    top_ten_recommendations,
)
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import scratch_path
from halfstar.sources.tables import Table


def validate_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw rating lines and return the quarantined lines with their rejection reasons."""
    outputs = ingest.ingest_ratings(
        Dataset(spark, data_dir).rating_lines, scratch_path(spark, "delivery")
    )
    return outputs[ingest.REJECTED_RATINGS]


VALIDATE_RATING_LINES_SQL = r"""
SELECT line_no, line,
       CASE WHEN len(f) != 4 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], ' *[0-9]{1,18} *') THEN 'user_id'
            WHEN NOT regexp_full_match(f[2], ' *[0-9]{1,18} *') THEN 'movie_id'
            WHEN NOT regexp_full_match(f[3], ' *[0-9]+(\.[0-9]+)? *') THEN 'rating'
            WHEN try_cast(f[3] AS DOUBLE) * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
                 OR regexp_matches(f[3], '\.[0-9]+[1-9]') THEN 'off_scale'
            WHEN NOT regexp_full_match(f[4], ' *[0-9]{1,10} *') THEN 'epoch_s'
       END AS reason
FROM (SELECT *, string_split(line, '::') AS f FROM rating_lines) WHERE reason IS NOT NULL
"""


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historical ratings that fail each data quality check the reports and models rely on."""
    data = Dataset(spark, data_dir)
    return validation.audit_ratings(data.ratings, data.movies)


AUDIT_RATINGS_SQL = f"""
WITH counts AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (rating IS NULL) AS null_rating,
           count(*) FILTER (epoch_s IS NULL) AS null_time,
           count(*) FILTER (rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)) AS off_scale,
           count(*) FILTER (NOT known) AS unknown_movie,
           count(*) FILTER (known AND release_year IS NULL) AS no_release_year,
           count(*) FILTER (year({RATED_AT}) < release_year) AS before_release,
           count(*) - count(DISTINCT (user_id, movie_id, rating, epoch_s)) AS repeated_row,
           count(*) - count(DISTINCT (user_id, movie_id)) AS repeated_pair
    FROM (SELECT *, movie_id IN (SELECT movie_id FROM movies) AS known FROM {described()})
)
SELECT fault, n, n / nullif(n_rows, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME fault VALUE n)
"""


def load_rating_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table of valid incoming ratings, joined to the incoming titles and genres."""
    data = Dataset(spark, data_dir)
    return ingest.load_facts(
        data.rating_lines, data.movie_lines, scratch_path(spark, "facts")
    )


LOAD_RATING_FACTS_SQL = f"""
SELECT * EXCLUDE (line_no) FROM ({WELL_FORMED_RATINGS}) LEFT JOIN ({DELIVERED_MOVIES}) USING (movie_id)
"""


def prepare_dev_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incoming ratings as development and holdout sets, split roughly 90/10."""
    data = Dataset(spark, data_dir)
    return ingest.prepare_dev_holdout(
        data.rating_lines, data.movie_lines, scratch_path(spark, "prepared")
    )


PREPARE_DEV_HOLDOUT_SQL = f"""
SELECT * EXCLUDE (drawn, held), if(held, 'holdout', 'dev') AS split
FROM {held_out(f"({LOAD_RATING_FACTS_SQL})", seed=1)}
"""


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table for the historical and held-out ratings."""
    data = Dataset(spark, data_dir)
    sources = {"ratings": data.ratings, "probe_ratings": data.probe_ratings}
    return write_feature_table(sources, data.movies, scratch_path(spark, "features"))


BUILD_FEATURE_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{source}' AS source, * EXCLUDE (week), {RATED_AT} AS rated_at, week FROM {described(source)}"
    for source in ("ratings", "probe_ratings")
)


def merge_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming movies into the catalog and return it with each movie's merge outcome."""
    data = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "catalog")
    target = Table(spark, f"{output_dir}/movies")
    target.replace(data.movies)
    return merges.merge_catalog(target, data.movie_lines, f"{output_dir}/quarantine")


MERGE_MOVIE_CATALOG_SQL = f"""
WITH delivered AS ({DELIVERED_MOVIES})
SELECT d.*, CASE WHEN m.movie_id IS NULL THEN 'inserted'
                 WHEN d.title IS DISTINCT FROM m.title OR d.genres IS DISTINCT FROM m.genres THEN 'updated'
                 ELSE 'unchanged' END AS outcome
FROM delivered d LEFT JOIN movies m ON d.movie_id = m.movie_id
UNION ALL SELECT *, 'unchanged' FROM movies ANTI JOIN delivered USING (movie_id)
"""


def merge_rating_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming ratings and return the latest rating per user and movie."""
    data = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "current")
    target = Table(spark, f"{output_dir}/ratings")
    target.replace(merges.get_latest_ratings(data.ratings))
    return merges.merge_ratings(target, data.rating_lines, f"{output_dir}/quarantine")


MERGE_RATING_DELIVERY_SQL = f"""
SELECT * FROM (
    SELECT *, 'stored' AS source FROM ratings WHERE rating IS NOT NULL
    UNION ALL SELECT * EXCLUDE (line_no), 'delivered' FROM ({WELL_FORMED_RATINGS})
)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC NULLS LAST, source, rating DESC) = 1
"""


def delivery_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming files, refit the model and return the changes to each user's published top ten."""
    data = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "published")
    return publish_delivery(
        data.ratings, data.movies, data.rating_lines, data.movie_lines, output_dir
    )


_CURRENT_RATINGS_SQL = """
FROM ratings WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC NULLS LAST, rating DESC) = 1
"""

DELIVERY_TO_RECOMMENDATIONS_SQL = f"""
WITH current_ratings AS ({_CURRENT_RATINGS_SQL}),
merged_ratings AS ({MERGE_RATING_DELIVERY_SQL}),
merged_movies AS ({MERGE_MOVIE_CATALOG_SQL}),
old_lists AS ({top_ten_recommendations("current_ratings")}),
new_lists AS ({top_ten_recommendations("merged_ratings", "merged_movies")})
SELECT user_id, movie_id, o.place AS old_place, n.place AS new_place, n.pred,
       CASE WHEN o.place IS NULL THEN 'added' WHEN n.place IS NULL THEN 'dropped'
            WHEN o.place = n.place THEN 'kept' ELSE 'moved' END AS change
FROM old_lists o FULL JOIN new_lists n USING (user_id, movie_id)
"""


def export_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the user-by-movie matrix and return its entries with indices mapped back to IDs."""
    return export_matrix(
        Dataset(spark, data_dir).ratings, scratch_path(spark, "matrix")
    ).with_ids()


EXPORT_RATING_MATRIX_SQL = f"""
SELECT dense_rank() OVER (ORDER BY user_id) AS row_no, dense_rank() OVER (ORDER BY movie_id) AS col_no,
       user_id, movie_id, rating
FROM ({_CURRENT_RATINGS_SQL})
"""


def refresh_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh regularized movie effects by merging monthly feed batches into stored historical aggregates."""
    data = Dataset(spark, data_dir)
    return refresh.refresh_movie_effects(
        data.ratings, data.rating_feed, scratch_path(spark, "refresh")
    )


REFRESH_MOVIE_EFFECTS_SQL = """
WITH counted AS (
    SELECT movie_id, rating, false AS is_new FROM ratings WHERE rating IS NOT NULL
    UNION ALL SELECT movie_id, rating, true FROM (SELECT DISTINCT * FROM rating_feed) WHERE rating IS NOT NULL
)
SELECT movie_id, count(*) AS n, count(*) FILTER (is_new) AS n_new, avg(rating) AS avg_rating,
       sum(rating - (SELECT avg(rating) FROM counted)) / (n + 5) AS effect
FROM counted GROUP BY movie_id
"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rating with the count and mean of strictly earlier ratings for its user and for its movie."""
    data = Dataset(spark, data_dir)
    return write_point_in_time_features(
        data.ratings, data.probe_ratings, scratch_path(spark, "past_features")
    )


POINT_IN_TIME_FEATURES_SQL = """
WITH pooled AS (
    SELECT 'ratings' AS source, user_id, movie_id, rating, epoch_s, rating AS known FROM ratings
    UNION ALL SELECT 'probe_ratings', user_id, movie_id, rating, epoch_s, NULL FROM probe_ratings
)
SELECT * EXCLUDE (known), count(known) OVER of_user AS user_n, avg(known) OVER of_user AS user_avg,
       count(known) OVER of_movie AS movie_n, avg(known) OVER of_movie AS movie_avg,
       count(known) OVER last_year AS movie_n_year
FROM pooled WHERE epoch_s IS NOT NULL
WINDOW of_user AS (PARTITION BY user_id ORDER BY epoch_s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       of_movie AS (PARTITION BY movie_id ORDER BY epoch_s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       last_year AS (PARTITION BY movie_id ORDER BY epoch_s RANGE BETWEEN 31536000 PRECEDING AND 1 PRECEDING)
UNION ALL BY NAME SELECT * EXCLUDE (known) FROM pooled WHERE epoch_s IS NULL
"""
