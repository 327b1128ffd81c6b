"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr

from halfstar.operators.joins import MAX_BROADCAST_ROWS, join_on, lookup
from halfstar.sources.scratch import materialize

LINKS_PER_TASK = 20_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in column ``a`` or ``b`` to ``root``, the representative node of its connected component.

    Each iteration draws a new random ordering and merges every node into the first among itself and its neighbours.
    This shrinks any graph by a constant fraction. Neighbours are aggregated without building adjacency lists, and
    high-degree nodes are salted. Once at most `LINKS_PER_TASK` edges remain, a single task resolves them.
    """
    merge_history = []
    edges = materialize(_normalize_edges(edges))
    while (n_edges := edges.count()) > LINKS_PER_TASK:
        merges = materialize(_merge_step(edges, seed=len(merge_history)))
        edges = materialize(
            _normalize_edges(
                _replace_with_roots(
                    _replace_with_roots(edges, "a", merges, n_edges),
                    "b",
                    merges,
                    n_edges,
                )
            )
        )
        merge_history.append((merges, n_edges))
    roots = materialize(
        edges.coalesce(1).mapInArrow(
            _resolve_components_locally, "node long, root long"
        )
    )
    for merges, n_prev_edges in reversed(merge_history):
        roots = materialize(_replace_with_roots(merges, "root", roots, n_edges))
        n_edges = n_prev_edges
    return roots


def label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node 0, 1, ... with the smallest node in its component, given the edges ``a[i]``-``b[i]``."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
        a, b = a[a != b], b[a != b]
    return parent


def find_local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges ``a[i]``-``b[i]`` and the smallest node in each one's component."""
    nodes, indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    return (
        nodes,
        nodes[label_components(len(nodes), indices[: len(a)], indices[len(a) :])],
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_step(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node} AS root"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(root, xxhash64({seed}, root)) AS root")
    )


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, n_edges: int
) -> DataFrame:
    """Replace the nodes in ``column`` with their ``roots``, which were computed from ``n_edges`` edges."""
    root_lookup = roots.select(col("node").alias(column), col("root").alias("onward"))
    can_broadcast = 2 * n_edges <= MAX_BROADCAST_ROWS
    joined_df = (
        join_on(df, broadcast(root_lookup), column)
        if can_broadcast
        else lookup(df, root_lookup, column)
    )
    return joined_df.withColumn(column, coalesce("onward", column)).drop("onward")


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        nodes, roots = find_local_roots(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch({"node": nodes, "root": roots})
