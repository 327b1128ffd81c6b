"""K-core filtering of the user-movie graph: find the largest subgraph in which every node meets its minimum degree.

Users and movies below their minimum degree are pruned until convergence, with no iteration limit. The edges (distinct
user-movie pairs) are materialized once and never rewritten. Each iteration scans them once and subtracts the edges of
the newly removed nodes from the degree table.

After the first iterations few nodes are removed at a time, but removals can cascade for a long time. These cascades
are resolved on a small subgraph: the nodes near their minimum degree and the edges between them. A node that is pruned
even when all nodes outside this subgraph are retained must be pruned in any case. One pass over all edges then updates
the degrees of the remaining nodes.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from halfstar.operators.joins import lookup, lookup_each
from halfstar.operators.totals import filter_rated
from halfstar.sources.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

MIN_DEGREE = 10

# These two settings control which edges an iteration scans. They do not affect the result.
FEW_LEAVING = 0.01  # fraction of all nodes
FRINGE_FACTOR = 2  # multiple of the minimum degree

_DEGREE_COLUMNS = {"user_id": "n_user_movies", "movie_id": "n_movie_users"}
_NODE_KEYS = ["side", "id"]


def dense_core(
    ratings: DataFrame, min_movies: int = MIN_DEGREE, min_users: int = MIN_DEGREE
) -> DataFrame:
    """Return the rated rows of the core with at least ``min_movies`` movies per user and ``min_users`` users per movie.

    ``n_user_movies`` and ``n_movie_users`` are the degrees within the core. Repeat ratings of a movie do not increase
    the degree, but all such rows are kept. The result may be empty, and the operation is idempotent.
    """
    edges = materialize(filter_rated(ratings).select(*_DEGREE_COLUMNS).distinct())
    min_degree = (
        when(col("side") == "user_id", min_movies).otherwise(min_users).cast("long")
    )
    nodes = _prune_nodes(_compute_degrees(edges), edges, min_degree, look_ahead=True)

    core = filter_rated(ratings).drop(*_DEGREE_COLUMNS.values())
    for side, name in _DEGREE_COLUMNS.items():
        core = lookup(
            core,
            _select_side_degrees(nodes, side, name),
            side,
            how="inner",
            census=ratings,
        )
    return core


def _prune_nodes(
    nodes: DataFrame, edges: DataFrame, min_degree: Column, look_ahead: bool
) -> DataFrame:
    """Iteratively remove ``nodes`` below ``min_degree`` and return the rest with their remaining degree ``n``."""
    below_min_degree = col("n") < min_degree
    while True:
        nodes, counts = materialize_with_metrics(
            nodes, members=count("*"), leaving=count_if(below_min_degree)
        )
        if not counts["leaving"]:
            return nodes
        logger.info(
            "%(leaving)d of %(members)d users and movies leave the core", counts
        )
        retained = nodes.filter(~below_min_degree)
        removed = nodes.filter(below_min_degree)
        if look_ahead and counts["leaving"] <= FEW_LEAVING * counts["members"]:
            cascaded = _find_cascading_removals(
                nodes.filter(col("n") < FRINGE_FACTOR * min_degree), edges, min_degree
            )
            retained = retained.join(cascaded, _NODE_KEYS, "left_anti")
            removed = materialize(removed.union(cascaded))
        nodes = _decrement_degrees(retained, removed, edges)


def _find_cascading_removals(
    candidates: DataFrame, edges: DataFrame, min_degree: Column
) -> DataFrame:
    """Return the ``candidates`` that currently meet ``min_degree`` but fall below it as other candidates are pruned."""
    subgraph_edges = materialize(
        _with_ends_in(candidates, edges)
        .dropna(subset=list(_DEGREE_COLUMNS.values()))
        .select(*_DEGREE_COLUMNS)
    )
    subgraph_nodes = materialize(
        candidates.join(_compute_degrees(subgraph_edges), _NODE_KEYS, "left_semi")
    )
    retained = _prune_nodes(
        subgraph_nodes, subgraph_edges, min_degree, look_ahead=False
    )
    return materialize(
        subgraph_nodes.filter(col("n") >= min_degree).join(
            retained, _NODE_KEYS, "left_anti"
        )
    )


def _decrement_degrees(
    retained: DataFrame, removed: DataFrame, edges: DataFrame
) -> DataFrame:
    """Subtract edges to ``removed`` nodes from the degrees of the ``retained`` nodes.

    A node is removed only once, so no edge is subtracted twice.
    """
    decrements = _compute_degrees(
        _with_ends_in(removed, edges).dropna(
            "all", subset=list(_DEGREE_COLUMNS.values())
        )
    )
    joined = retained.join(
        decrements.withColumnRenamed("n", "lost"), _NODE_KEYS, "left"
    )
    return joined.selectExpr(*_NODE_KEYS, "n - coalesce(lost, 0) AS n")


def _with_ends_in(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the degrees of each edge's user and movie; they are null for endpoints that are not in ``nodes``."""
    return lookup_each(
        edges,
        (
            (side, _select_side_degrees(nodes, side, name))
            for side, name in _DEGREE_COLUMNS.items()
        ),
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return (
        edges.unpivot([], list(_DEGREE_COLUMNS), *_NODE_KEYS)
        .groupBy(_NODE_KEYS)
        .agg(count("*").alias("n"))
    )


def _select_side_degrees(nodes: DataFrame, side: str, degree_column: str) -> DataFrame:
    return nodes.filter(col("side") == side).select(
        col("id").alias(side), col("n").alias(degree_column)
    )
