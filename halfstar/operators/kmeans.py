"""K-means for sparse points, with clusters that are never empty and do not depend on partitioning.

The initial centres are the best of several k-means++ runs on a bounded sample. Lloyd's algorithm then runs over
all points. Each iteration is a single scan that shuffles only per-cluster sums.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, xxhash64

cloudpickle.register_pickle_by_value(
    sys.modules[__name__]
)  # so executors do not need this package installed

SAMPLE_POINTS = 4000
RESTARTS = 6
SETTLED_SHARE = 0.01

_SAMPLE_STEPS = 20
_CELLS_AT_ONCE = 1 << 20
_DECIMALS = 12  # centres are rounded so that floating-point summation order cannot affect tie-breaking
_SAME_POINT = 1e-10


@dataclass(frozen=True)
class Clusters:
    """Fitted clusters with their ``sizes`` and mean ``centres``. Points are assigned to the nearest of ``sites``."""

    sites: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def assign(self, points: DataFrame) -> DataFrame:
        """Return each point's ``id``, zero-based cluster index (``group``) and ``distance`` to the cluster centre."""
        return points.mapInArrow(
            partial(_assign_clusters, self.sites, self.centres),
            "id bigint, group int, distance double",
        )


def fit_kmeans(points: DataFrame, n_dimensions: int, k: int) -> Clusters:
    """Fit ``k`` clusters to materialized ``points``, or one per distinct point if there are fewer than ``k``.

    Each point has an ``id`` and a sparse vector of size ``n_dimensions``, given as ``values`` at the indices in
    ``dimensions``. Iteration stops when at most `SETTLED_SHARE` of the points would change cluster.
    """
    sample_size = min(SAMPLE_POINTS, _rows_per_block(n_dimensions))
    sample = (
        points.orderBy(xxhash64("id"), "id")
        .limit(sample_size)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    if not sum(map(len, sample)):
        return Clusters(*np.empty((2, 0, n_dimensions)), np.empty(0, int))
    centres = _init_centroids(_to_dense(sample[0], n_dimensions), k)
    clusters = None
    while True:
        sums, sizes, n_reassigned = _aggregate_cluster_stats(
            points, centres, clusters.sites if clusters else centres
        )
        if clusters and n_reassigned <= SETTLED_SHARE * sizes.sum():
            return clusters
        non_empty = np.flatnonzero(sizes)
        clusters = Clusters(
            centres[non_empty],
            (sums[non_empty] / sizes[non_empty, None]).round(_DECIMALS),
            sizes[non_empty],
        )
        centres = clusters.centres
        if (
            len(centres) < k
            and (farthest_point := _find_farthest_point(points, centres)) is not None
        ):
            centres = np.vstack([centres, farthest_point])
            clusters = None


def _init_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    rng, candidates = np.random.default_rng(0), []
    for _ in range(RESTARTS):
        centres = sample[[rng.integers(len(sample))]]
        while (
            len(centres) < k
            and (sq_distances := _squared_distances(sample, centres).min(axis=1)).any()
        ):
            centres = np.vstack(
                [
                    centres,
                    sample[
                        rng.choice(len(sample), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(_SAMPLE_STEPS):
            labels = _squared_distances(sample, centres).argmin(axis=1)
            centres = np.array(
                [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        candidates.append(centres)
    return min(
        candidates,
        key=lambda centres: _squared_distances(sample, centres).min(axis=1).sum(),
    )


def _aggregate_cluster_stats(
    points: DataFrame, centres: np.ndarray, previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the sum and count of the points nearest to each centre, and the total number of reassigned points."""
    partial_stats = points.mapInArrow(
        partial(_compute_partial_cluster_stats, centres, previous),
        "cell bigint, part double",
    )
    flat_indices, sums = (
        column.to_numpy()
        for column in partial_stats.groupBy("cell").sum("part").toArrow()
    )
    stats = np.bincount(
        flat_indices, sums, len(centres) * (centres.shape[1] + 2)
    ).reshape(len(centres), -1)
    return stats[:, :-2], stats[:, -2].astype(int), int(stats[:, -1].sum())


def _find_farthest_point(points: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    """Return the point farthest from its nearest centre, or None if every point coincides with a centre."""
    farthest = (
        Clusters(centres, centres, np.empty(0))
        .assign(points)
        .orderBy(desc("distance"), "id")
        .first()
    )
    if farthest.distance < _SAME_POINT:
        return None
    return _to_dense(
        points.filter(col("id") == farthest.id)
        .toArrow()
        .combine_chunks()
        .to_batches()[0],
        centres.shape[1],
    )


def _compute_partial_cluster_stats(
    centres: np.ndarray, previous: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    stats = np.zeros((len(centres), centres.shape[1] + 2))
    for _, points in _iter_dense_blocks(batches, centres.shape[1]):
        labels, prev_labels = (
            _squared_distances(points, sites).argmin(axis=1)
            for sites in (centres, previous)
        )
        stats += np.eye(len(centres))[labels].T @ np.column_stack(
            [points, np.ones(len(points)), labels != prev_labels]
        )
    yield pa.record_batch({"cell": np.flatnonzero(stats), "part": stats[stats != 0]})


def _assign_clusters(
    sites: np.ndarray, centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, points in _iter_dense_blocks(batches, centres.shape[1]):
        labels = _squared_distances(points, sites).argmin(axis=1).astype(np.int32)
        distances = np.linalg.norm(points - centres[labels], axis=1)
        yield pa.record_batch({"id": ids, "group": labels, "distance": distances})


def _iter_dense_blocks(
    batches: Iterator[pa.RecordBatch], n_dimensions: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    block_size = _rows_per_block(n_dimensions)
    for block in (
        batch[start : start + block_size]
        for batch in batches
        for start in range(0, len(batch), block_size)
    ):
        yield block["id"], _to_dense(block, n_dimensions)


def _rows_per_block(n_dimensions: int) -> int:
    return _CELLS_AT_ONCE // (n_dimensions + 1) + 1


def _to_dense(points: pa.RecordBatch, n_dimensions: int) -> np.ndarray:
    dense = np.zeros((len(points), n_dimensions))
    dimensions = points["dimensions"]
    row_indices = np.arange(len(points)).repeat(dimensions.value_lengths())
    dense[row_indices, dimensions.flatten().to_numpy()] = (
        points["values"].flatten().to_numpy()
    )
    return dense


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.square(points - centre).sum(axis=1) for centre in centres]
    )
