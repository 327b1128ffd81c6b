"""Cluster users into segments with similar genre preferences."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

from halfstar.models.factors import USER
from halfstar.models.tastes import TasteModel
from halfstar.operators.joins import broadcast_if_small
from halfstar.operators.kmeans import fit_kmeans
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.scratch import materialize

N_SEGMENTS = 8
MAX_GENRES = 200_000


class Segments(NamedTuple):
    """Each user's ``segment`` and ``distance`` to its centroid, and each segment's ``n_users`` and ``taste`` per genre."""

    users: DataFrame
    sizes: DataFrame
    profiles: DataFrame


def segment_users(model: TasteModel, n_segments: int = N_SEGMENTS) -> Segments:
    """Cluster all users of ``model`` with k-means on their taste vectors, using 0 for genres they have not rated.

    Segments are numbered from 1 and are never empty. Identical vectors share a segment, so there are fewer than
    ``n_segments`` only if there are fewer distinct vectors. The centroids are sent to every task, so more than
    `MAX_GENRES` genres raises a ValueError.
    """
    spark = model.tastes.sparkSession
    tastes = materialize(model.tastes)
    genres = [
        row.genre
        for row in tastes.select("genre")
        .distinct()
        .orderBy("genre")
        .take(MAX_GENRES + 1)
    ]
    if len(genres) > MAX_GENRES:
        raise ValueError(
            f"The catalogue names over {MAX_GENRES} genres; that column seems to hold something else"
        )
    genre_indices = broadcast_if_small(
        create_local_dataframe(spark, enumerate(genres), "dimension int, genre string"),
        len(genres),
    )
    rounded_sql = "rint(taste * 1e9) / 1e9"  # Round so that equal tastes match regardless of summation order
    entries = tastes.join(genre_indices, "genre").selectExpr(
        USER, f"struct(dimension, {rounded_sql} AS value) AS entry"
    )
    entries = entries.unionByName(
        model.base.effects[USER].select(USER), allowMissingColumns=True
    )
    points = entries.groupBy(col(USER).alias("id")).agg(
        collect_list("entry").alias("entries")
    )
    points = materialize(
        points.selectExpr(
            "id", "entries.dimension AS dimensions", "entries.value AS values"
        )
    )

    clusters = fit_kmeans(points, len(genres), n_segments)
    centroids = enumerate(clusters.centres.tolist(), 1)
    profiles = (
        (segment, genre, taste)
        for segment, centroid in centroids
        for genre, taste in zip(genres, centroid)
    )
    return Segments(
        clusters.assign(points).selectExpr(
            f"id AS {USER}", "`group` + 1 AS segment", "distance"
        ),
        create_local_dataframe(
            spark, enumerate(clusters.sizes.tolist(), 1), "segment int, n_users bigint"
        ),
        create_local_dataframe(
            spark, profiles, "segment int, genre string, taste double"
        ),
    )
