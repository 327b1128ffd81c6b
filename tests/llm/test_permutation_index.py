"""Tests for nearest-neighbour search against a brute-force reference."""

from heapq import nsmallest

import numpy as np
import pytest

from halfstar.llm import permutation_index, queries
from halfstar.llm.permutation_index import EXHAUSTIVE, PermutationIndex
from halfstar.llm.pivot_files import footrule_distances
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import read_records

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results: list[tuple], vectors: dict[int, list[float]]) -> float:
    """Return recall@10, and assert that the reported ranks and distances are correct."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = []
    for query_id in ids[ids % 100 == 0]:
        distances = dict(
            zip(vectors, np.linalg.norm(matrix - vectors[query_id], axis=1).tolist())
        )
        del distances[query_id]
        _, ranks, neighbours, scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(
            [distances[neighbour] for neighbour in neighbours], abs=1e-12
        )
        hits += [
            expected_id in neighbours
            for expected_id in nsmallest(
                10, distances, key=lambda vec_id: (distances[vec_id], vec_id)
            )
        ]
    return np.mean(hits)


def test_recall_on_sample_embeddings(medium):
    results = collect_sorted_rows(queries.nearest_vectors(medium.spark, medium.folder))
    assert (
        compute_recall(
            results, dict(read_records(medium, "embeddings", "vec_id", "embedding"))
        )
        >= 0.9
    )


def test_recall_across_shards_and_blocks_with_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "QUERIES_PER_BLOCK", 40)
    matrix = np.random.default_rng(0).normal(size=(9000, 48))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = materialize(
        create_local_dataframe(spark, vectors.items(), VECTORS_SCHEMA)
    )
    index = PermutationIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert index.postings.select("shard").distinct().count() > 1
    assert index.members.count() == len(vectors)
    assert compute_recall(collect_sorted_rows(index.search(queries_df)), vectors) >= 0.9
    assert (
        compute_recall(
            collect_sorted_rows(index.search(queries_df, effort=EXHAUSTIVE)), vectors
        )
        == 1
    )


def test_search_cost_scales_subquadratically_on_clustered_vectors(spark):
    def count_postings_read(n_rows: int) -> int:
        rng = np.random.default_rng(0)
        centres = rng.normal(size=(20, 64))
        axes = rng.normal(size=(20, 6, 64)) / 8
        cluster_ids = rng.integers(20, size=n_rows)
        local_coords = rng.normal(size=(n_rows, 6))
        vectors = dict(
            enumerate(
                (
                    centres[cluster_ids]
                    + np.einsum("ij,ijk->ik", local_coords, axes[cluster_ids])
                ).tolist()
            )
        )
        vectors_df = materialize(
            create_local_dataframe(spark, vectors.items(), VECTORS_SCHEMA)
        )
        index = PermutationIndex.build(vectors_df)
        queries_df = vectors_df.filter("vec_id % 100 = 0")
        effort = index.effort_for()
        assert (
            compute_recall(
                collect_sorted_rows(index.search(queries_df, effort=effort)), vectors
            )
            >= 0.9
        )
        probed_files = index.visits(queries_df, effort).selectExpr(
            "shard", "explode(files) AS file"
        )
        n_read = probed_files.join(index.postings, ["shard", "file"]).count()
        assert n_read < 0.1 * queries_df.count() * index.postings.count()
        return n_read

    assert count_postings_read(16_000) < 8 * count_postings_read(4000)


def test_skewed_pivot_posting_list_is_split_across_shards(spark):
    vectors = dict(
        enumerate(np.random.default_rng(0).normal(size=(12_000, 3)).tolist())
    )
    vectors_df = materialize(
        create_local_dataframe(spark, vectors.items(), VECTORS_SCHEMA)
    )
    index = PermutationIndex.build(vectors_df, n_pivots=2)
    assert max(n for _, n in index.postings.groupBy("shard").count().collect()) < 9000
    assert (
        compute_recall(
            collect_sorted_rows(index.search(vectors_df.filter("vec_id % 100 = 0"))),
            vectors,
        )
        >= 0.9
    )


def test_footrule_distance_sums_absolute_rank_differences():
    rng = np.random.default_rng(0)
    prefixes = np.array([rng.permutation(400)[:255] for _ in range(6)], np.uint16)
    ranks = np.full((6, 400), 255)
    np.put_along_axis(ranks, prefixes, np.arange(255), axis=1)
    assert (
        footrule_distances(prefixes, prefixes[:4])
        == np.abs(ranks[:, None] - ranks[:4]).sum(axis=2)
    ).all()


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(odd_corpus):
    assert collect_sorted_rows(
        queries.nearest_vectors(odd_corpus.spark, odd_corpus.folder)
    ) == [
        *[
            (0, 1, 100, 0.0),
            (0, 2, 1, 1.0),
            (0, 3, 2, 1.0),
            (0, 4, 3, 4.0),
            (0, 5, 3, 8.0),
        ],
        *[
            (100, 1, 0, 0.0),
            (100, 2, 1, 1.0),
            (100, 3, 2, 1.0),
            (100, 4, 3, 4.0),
            (100, 5, 3, 8.0),
        ],
    ]


def test_returns_k_neighbours_with_duplicate_queries_and_ids(spark):
    rows = [(0, [1.0, n / 100]) for n in range(30)] + [
        (n, [1.0 + n, 0.0]) for n in range(1, 13)
    ]
    vectors_df = create_local_dataframe(spark, rows, VECTORS_SCHEMA)
    results = PermutationIndex.build(vectors_df, n_pivots=2).search(
        create_local_dataframe(spark, rows[:1] * 5, VECTORS_SCHEMA)
    )
    assert collect_sorted_rows(results) == [(0, n, n, float(n)) for n in range(1, 11)]


def test_empty_input_returns_no_neighbours(empty_corpus):
    assert (
        queries.nearest_vectors(empty_corpus.spark, empty_corpus.folder).collect() == []
    )
