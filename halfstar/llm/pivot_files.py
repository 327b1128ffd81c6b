"""Task-local computations for the permutation index: pivot permutations, footrule distances and exact reranking."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import (
    binary_array,
    top_k_per_row,
    offsets_to_row_indices,
    to_utf8_bytes,
)

PIVOT_TYPE = np.dtype("<u2")
MAX_PIVOTS = 1 << 16
MAX_PREFIX = 255

_CELLS_PER_BATCH = 1 << 21
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class Pivots:
    """The pivot ``vectors`` and the length of the permutation ``prefix`` used to represent a vector."""

    vectors: np.ndarray
    prefix: int

    def orders(self, vectors: np.ndarray, length: int) -> Iterator[np.ndarray]:
        """Yield, in batches, the indices of each vector's ``length`` nearest pivots, sorted by distance."""
        centroid = self.vectors.mean(axis=0)
        pivots = self.vectors - centroid
        squared_norms = np.square(pivots).sum(axis=1)
        batch_size = _CELLS_PER_BATCH // len(pivots)
        for start in range(0, len(vectors), batch_size):
            distance_scores = (
                squared_norms
                - 2 * (vectors[start : start + batch_size] - centroid) @ pivots.T
            )
            nearest = np.argpartition(distance_scores, length - 1, axis=1)[:, :length]
            yield np.take_along_axis(
                nearest,
                np.take_along_axis(distance_scores, nearest, 1).argsort(axis=1),
                1,
            )


@dataclass(frozen=True)
class Entries:
    """A batch of postings or queries, each with its minimum and maximum id, vector and permutation prefix."""

    ids: np.ndarray
    last_ids: np.ndarray
    vectors: np.ndarray
    prefixes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, last_id_column: str = "vec_id") -> "Entries":
        """Build entries from a table with ``vec_id``, ``embedding``, ``prefix`` and the given ``last_id_column``."""
        prefixes = np.frombuffer(
            b"".join(to_utf8_bytes(table["prefix"])), PIVOT_TYPE
        ).reshape(len(table), -1)
        vectors = to_matrix(table["embedding"].combine_chunks())
        return cls(
            table["vec_id"].to_numpy(),
            table[last_id_column].to_numpy(),
            vectors,
            prefixes,
        )

    def __getitem__(self, index: np.ndarray | slice) -> "Entries":
        return Entries(
            self.ids[index],
            self.last_ids[index],
            self.vectors[index],
            self.prefixes[index],
        )


def to_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix."""
    return embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)


def pack_prefixes(prefixes: np.ndarray) -> pa.Array:
    """Serialize permutation prefixes to a binary column."""
    offsets = np.arange(len(prefixes) + 1) * prefixes.shape[1] * PIVOT_TYPE.itemsize
    return binary_array(prefixes.astype(PIVOT_TYPE).tobytes(), offsets).cast(
        pa.binary()
    )


def footrule_distances(postings: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the pairwise Spearman footrule distances between the prefixes in ``postings`` and ``queries``.

    The distance is the sum of absolute differences in pivot rank. A pivot missing from a prefix is ranked just after
    it, so the distance depends only on the pivots the two prefixes share.
    """
    prefix_length = queries.shape[1]
    rank_weights = np.arange(prefix_length, 0, -1, dtype=np.uint8)
    query_weights = np.zeros(
        (int(max(postings.max(), queries.max())) + 1, len(queries)), np.uint8
    )
    query_weights[queries, np.arange(len(queries))[:, None]] = rank_weights
    overlap = np.minimum(query_weights[postings.T], rank_weights[:, None, None]).sum(
        axis=0, dtype=np.uint16
    )
    return prefix_length * (prefix_length + 1) - 2 * overlap


def search_files(
    postings: Entries,
    file_ids: np.ndarray,
    queries: Entries,
    probe_files: pa.ListArray,
    k: int,
    max_footrule: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest postings in each of its ``probe_files``.

    Returns query indices, posting indices and distances. ``postings`` must be sorted by ``file_ids`` and then by id,
    and a vector may appear in several files. Postings within ``max_footrule`` of the query are reranked, as are the
    ``k`` with the smallest footrule distance in each file. A vector whose only id is the query's is skipped.
    """
    probed_file_ids = probe_files.flatten().to_numpy()
    order = np.argsort(probed_file_ids, kind="stable")
    probed_file_ids = probed_file_ids[order]
    probe_query_indices = offsets_to_row_indices(probe_files.offsets.to_numpy())[order]
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for start, end in pairwise(
        np.flatnonzero(np.diff(file_ids, prepend=-1, append=-1)).tolist()
    ):
        file_queries = probe_query_indices[
            slice(
                *np.searchsorted(
                    probed_file_ids, [file_ids[start], file_ids[start] + 1]
                )
            )
        ]
        batch_size = max(
            1,
            min(
                _QUERY_BATCH_SIZE,
                4 * _CELLS_PER_BATCH // postings.prefixes[start:end].size,
            ),
        )
        for batch in (
            file_queries[i : i + batch_size]
            for i in range(0, len(file_queries), batch_size)
        ):
            query_indices, posting_indices, distances = _search_file(
                postings[start:end], queries[batch], k, max_footrule
            )
            results.append((batch[query_indices], start + posting_indices, distances))
    return tuple(map(np.concatenate, zip(*results)))


def exact_nearest(
    vectors: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and distances for a brute-force ``k``-nearest-neighbour search."""
    centred = vectors - vectors[0]
    distance_scores = (
        np.square(centred).sum(axis=1) - 2 * (queries - vectors[0]) @ centred.T
    )
    nearest = np.argpartition(distance_scores, min(k, len(vectors)) - 1, axis=1)[:, :k]
    query_indices = np.arange(len(queries)).repeat(nearest.shape[1])
    vector_indices = nearest.ravel()
    return (
        query_indices,
        vector_indices,
        _distances(queries, query_indices, vectors, vector_indices),
    )


def _search_file(
    postings: Entries, queries: Entries, k: int, max_footrule: int
) -> tuple[np.ndarray, ...]:
    is_self_match = (queries.ids[:, None] == postings.ids) & (
        postings.ids == postings.last_ids
    )
    footrules = np.where(
        is_self_match,
        np.iinfo(np.uint16).max,
        footrule_distances(postings.prefixes, queries.prefixes).T,
    )
    kth = min(k, len(postings.ids)) - 1
    thresholds = np.maximum(
        np.partition(footrules, kth, axis=1)[:, [kth]], max_footrule
    )
    query_indices, posting_indices = np.nonzero(
        (footrules <= thresholds) & ~is_self_match
    )
    distances = _distances(
        queries.vectors, query_indices, postings.vectors, posting_indices
    )
    top_k = top_k_per_row(query_indices, k, distances)
    return query_indices[top_k], posting_indices[top_k], distances[top_k]


def _distances(
    queries: np.ndarray,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    vector_indices: np.ndarray,
) -> np.ndarray:
    distances = np.empty(len(query_indices))
    batch_size = _CELLS_PER_BATCH // 32 // vectors.shape[1] + 1
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(query_indices), batch_size)
    ):
        distances[batch] = np.sqrt(
            np.square(
                queries[query_indices[batch]] - vectors[vector_indices[batch]]
            ).sum(axis=1)
        )
    return distances
