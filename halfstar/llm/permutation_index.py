"""Approximate nearest-neighbour search using a permutation index (Amato and Savino, 2008).

Nearby vectors rank a set of pivots by distance in nearly the same order. Each distinct vector is stored, with a prefix
of that permutation, in the inverted files of its nearest pivots. A query probes only the files of its own nearest
pivots, ranks their postings by Spearman's footrule, and reranks the top candidates by exact distance.

The inverted files are concatenated and split into equal-sized shards, so small files share a task and a hot pivot's
file is spread over several. The number of postings a query must scan depends on the data: few for clustered vectors,
many for uniformly distributed ones. The index therefore calibrates its search budget on a sample whose true neighbours
are found by brute force.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.arrays import (
    top_k_per_row,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from halfstar.llm.pivot_files import (
    MAX_PIVOTS,
    MAX_PREFIX,
    Entries,
    Pivots,
    exact_nearest,
    footrule_distances,
    to_matrix,
    pack_prefixes,
    search_files,
)
from halfstar.operators.joins import broadcast_if_small, lookup
from halfstar.operators.ranking import top_k_per_group
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.scratch import materialize

logger = logging.getLogger(__name__)

PREFIX = 128
FILES_PER_VECTOR = 2
MAX_PIVOT_BYTES = 32 << 20
POSTINGS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 2048
TARGET_RECALL = 0.97
TRIAL_QUERIES = 256

_PIVOTS_PER_ROOT = 4  # Multiplied by the square root of the vector count
_LEAST_POSTINGS_PER_RESULT = 50
_KEY = ("vector_hash", "vector_check")  # 128-bit fingerprint of a vector
_FOUND = pa.schema(
    dict.fromkeys(["query_id", *_KEY, "first_id"], pa.int64()) | {"score": pa.float64()}
)


class SearchBudget(NamedTuple):
    """Per-query limits: probe files until this many ``postings`` are scanned, and rerank those within ``footrule``."""

    postings: int
    footrule: int


EXHAUSTIVE = SearchBudget(2**62, MAX_PREFIX * (MAX_PREFIX + 1))


@dataclass(frozen=True)
class PermutationIndex:
    """Pivot-based inverted index over rows of ``vec_id`` and ``embedding``.

    A row is excluded, as both candidate and query, if its id or vector is null, or if the vector is all zeros, has a
    null or non-finite component, or does not have the most common dimension. Rows are deduplicated. Identical vectors
    share their ``postings``, and ``members`` maps each vector to its ids. An id with several vectors is a candidate
    once per vector, and gets one combined result list as a query. Extra columns are ignored, and empty input produces
    an index that returns no results.
    """

    postings: DataFrame
    members: DataFrame
    pivots: Broadcast
    file_offsets: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, n_pivots: int | None = None, prefix: int = PREFIX
    ) -> "PermutationIndex":
        """Build an index over all valid rows.

        The pivots are a sample of ``n_pivots`` distinct vectors. The sample size defaults to four times the square
        root of the vector count and is capped by `MAX_PIVOTS` and `MAX_PIVOT_BYTES`.
        """
        if not FILES_PER_VECTOR <= prefix <= MAX_PREFIX:
            raise ValueError(
                f"A prefix must have {FILES_PER_VECTOR} to {MAX_PREFIX} pivots, not {prefix}"
            )
        spark = vectors.sparkSession
        valid_rows = _filter_valid_vectors(vectors)
        dim_counts = (
            valid_rows.groupBy(size("embedding").alias("length"))
            .count()
            .orderBy(desc("count"), "length")
        )
        dim, n_rows = dim_counts.first() or (1, 0)
        valid_rows = valid_rows.where(size("embedding") == dim)
        n_pivots = min(
            n_pivots or _PIVOTS_PER_ROOT * math.isqrt(n_rows),
            MAX_PIVOTS,
            MAX_PIVOT_BYTES // (8 * dim),
        )
        pivot_hashes = (
            valid_rows.select("vector_hash")
            .distinct()
            .orderBy("vector_hash")
            .limit(n_pivots)
        )
        sample = (
            valid_rows.join(broadcast_if_small(pivot_hashes, n_pivots), "vector_hash")
            .select("embedding")
            .distinct()
            .toArrow()
        )
        sample = np.unique(
            sample["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dim),
            axis=0,
        )
        pivots = spark.sparkContext.broadcast(
            Pivots(sample.astype(float), min(prefix, len(sample)))
        )

        distinct_vectors = valid_rows.groupBy(*_KEY, "embedding").agg(
            F.min("vec_id").alias("vec_id"), F.max("vec_id").alias("last")
        )
        assignment = arrow_udf(
            lambda embeddings: _place(pivots.value, embeddings),
            "prefix binary, files array<int>",
        )("embedding")
        entries = materialize(
            distinct_vectors.withColumn("placed", assignment).select(
                *distinct_vectors.columns, "placed.*"
            )
        )
        entries = entries.selectExpr("*", "posexplode(files) AS (choice, file)").drop(
            "files"
        )
        file_ids, file_sizes = (
            column.to_numpy() for column in entries.groupBy("file").count().toArrow()
        )
        offsets = lengths_to_offsets(np.bincount(file_ids, file_sizes, len(sample)))
        extents = create_local_dataframe(
            spark,
            zip(file_ids, offsets[file_ids], file_sizes),
            "file int, start long, size long",
        )
        shard = expr(
            f"(start + pmod(vector_check, size)) DIV {POSTINGS_PER_SHARD} AS shard"
        )
        postings = entries.join(broadcast_if_small(extents, MAX_PIVOTS), "file").select(
            *entries.columns, shard
        )
        return cls(
            postings,
            materialize(valid_rows.select(*_KEY, "vec_id").distinct()),
            pivots,
            offsets,
        )

    def search(
        self, queries: DataFrame, k: int = 10, effort: SearchBudget | None = None
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query, excluding self-matches.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance. Ties are broken by
        smaller id. ``effort`` defaults to the budget from `effort_for`; pass `EXHAUSTIVE` for an exact search. The
        result is empty if there are no queries or no candidates.
        """
        effort = effort or self.effort_for(k)
        probes = materialize(self.visits(queries, effort))
        block_counts = materialize(
            probes.groupBy("shard").agg(
                ceil(count("*") / QUERIES_PER_BLOCK).alias("n_blocks")
            )
        )
        salted_probes = lookup(probes, block_counts, "shard").withColumn(
            "block", pmod(xxhash64("vec_id"), "n_blocks")
        )
        postings = lookup(self.postings, block_counts, "shard", how="inner")
        postings = postings.withColumn(
            "block", expr("explode(sequence(0L, n_blocks - 1))")
        ).drop("n_blocks")
        cogrouped = postings.groupBy("shard", "block").cogroup(
            salted_probes.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            partial(_search_shard, k + 1, effort.footrule), from_arrow_schema(_FOUND)
        )
        candidates = top_k_per_group(
            candidates, ["query_id"], FILES_PER_VECTOR * (k + 1), ["score", "first_id"]
        )
        candidates = materialize(candidates.drop("place", "first_id").distinct())
        member_ids = top_k_per_group(self.members, _KEY, k + 1, ["vec_id"]).drop(
            "place"
        )
        neighbours = lookup(candidates, member_ids, *_KEY, how="inner").where(
            "vec_id != query_id"
        )
        ranked = top_k_per_group(neighbours, ["query_id"], k, ["score", "vec_id"])
        return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")

    def visits(self, queries: DataFrame, effort: SearchBudget) -> DataFrame:
        """Return one row per query and target ``shard``, listing the inverted ``files`` to probe in that shard."""
        valid_queries = _filter_valid_vectors(queries).where(
            size("embedding") == self.pivots.value.vectors.shape[1]
        )
        valid_queries = (
            valid_queries.where(lit(len(self.file_offsets) > 1))
            .select("vec_id", "embedding")
            .distinct()
        )
        route = partial(_route_queries, self.pivots, self.file_offsets, effort.postings)
        return valid_queries.mapInArrow(
            route,
            f"{valid_queries.schema.toDDL()}, prefix binary, shard long, files array<int>",
        )

    def effort_for(
        self, k: int = 10, recall: float = TARGET_RECALL, n_trials: int = TRIAL_QUERIES
    ) -> SearchBudget:
        """Estimate the search budget needed for ``recall`` at ``k``, using ``n_trials`` indexed vectors as queries.

        Three quarters of the allowed misses are allocated to unprobed files, and the rest to the footrule threshold.
        """
        vectors = self.postings.where("choice = 0")
        trials = vectors.orderBy("vector_check").limit(n_trials).toArrow()
        min_postings = _LEAST_POSTINGS_PER_RESULT * (k + 1)
        if len(trials) < 2:
            return EXHAUSTIVE
        queries = Entries.of(trials)
        schema = f"{vectors.schema.toDDL()}, trial long, score double"
        nearest = vectors.mapInArrow(
            partial(_brute_force_search, queries.vectors, k + 1), schema
        ).where("score > 0")
        if not (
            nearest := top_k_per_group(
                nearest, ["trial"], k, ["score", "vec_id"]
            ).toArrow()
        ):
            return EXHAUSTIVE
        trial_indices = nearest["trial"].to_numpy()
        prefixes = Entries.of(nearest).prefixes
        scan_depths = []
        footrules = []
        file_sizes = np.diff(self.file_offsets)
        permutations = (
            permutation
            for batch in self.pivots.value.orders(queries.vectors, len(file_sizes))
            for permutation in batch
        )
        for i, permutation in enumerate(permutations):
            if len(neighbour_prefixes := prefixes[trial_indices == i]):
                scan_offsets = lengths_to_offsets(file_sizes[permutation])[
                    np.argsort(permutation)
                ]
                scan_depths.extend(
                    scan_offsets[neighbour_prefixes[:, :FILES_PER_VECTOR]].min(axis=1)
                    + 1
                )
                footrules.extend(
                    footrule_distances(
                        neighbour_prefixes, queries.prefixes[[i]]
                    ).ravel()
                )
        n_postings = np.quantile(scan_depths, 1 - 0.75 * (1 - recall), method="higher")
        budget = SearchBudget(
            max(int(n_postings), min_postings),
            int(np.quantile(footrules, 1 - 0.25 * (1 - recall), method="higher")),
        )
        logger.info(
            "A recall of %s takes %s among %d postings",
            recall,
            budget,
            self.file_offsets[-1],
        )
        return budget


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and add the `_KEY` columns. Single precision is preserved to halve the bytes transferred."""
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding")
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    rows = rows.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return rows.withColumns({name: xxhash64(lit(name), "embedding") for name in _KEY})


def _place(pivots: Pivots, embeddings: pa.Array) -> pa.Array:
    prefixes = np.concatenate(list(pivots.orders(to_matrix(embeddings), pivots.prefix)))
    file_ids = prefixes[:, :FILES_PER_VECTOR].astype(np.int32)
    file_ids = list_array(
        file_ids.ravel(), np.arange(len(file_ids) + 1) * file_ids.shape[1]
    )
    return pa.StructArray.from_arrays(
        [pack_prefixes(prefixes), file_ids], ["prefix", "files"]
    )


def _route_queries(
    pivots: Broadcast,
    file_offsets: np.ndarray,
    n_postings: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_sizes = np.diff(file_offsets)
    first_shards = file_offsets[:-1] // POSTINGS_PER_SHARD
    n_shards = ((file_offsets[1:] - 1) // POSTINGS_PER_SHARD - first_shards + 1) * (
        file_sizes > 0
    )
    for batch in batches:
        for permutations in pivots.value.orders(
            to_matrix(batch["embedding"]), len(file_sizes)
        ):
            queries = batch[: len(permutations)]
            batch = batch[len(permutations) :]
            query_indices, pivot_ranks = np.nonzero(
                file_sizes[permutations].cumsum(axis=1) - file_sizes[permutations]
                < n_postings
            )
            file_ids = permutations[query_indices, pivot_ranks]
            query_shard_pairs = np.stack(
                [
                    query_indices.repeat(n_shards[file_ids]),
                    concat_ranges(first_shards[file_ids], n_shards[file_ids]),
                ]
            )
            order = np.lexsort(query_shard_pairs)
            group_starts = np.flatnonzero(
                np.diff(query_shard_pairs[:, order], prepend=-1).any(axis=0)
            )
            query_indices, shard_ids = query_shard_pairs[:, order[group_starts]]
            probe_files = list_array(
                file_ids.repeat(n_shards[file_ids])[order].astype(np.int32),
                np.append(group_starts, len(order)),
            )
            probes = queries.append_column(
                "prefix", pack_prefixes(permutations[:, : pivots.value.prefix])
            ).take(query_indices)
            yield probes.append_column("shard", pa.array(shard_ids)).append_column(
                "files", probe_files
            )


def _search_shard(
    k: int, max_footrule: int, shard: pa.Table, visits: pa.Table
) -> pa.Table:
    if not (len(shard) and len(visits)):
        return _FOUND.empty_table()
    shard = shard.sort_by([("file", "ascending"), ("vec_id", "ascending")])
    postings = Entries.of(shard, "last")
    queries = Entries.of(visits)
    probe_files = visits["files"].combine_chunks()
    query_indices, posting_indices, distances = search_files(
        postings, shard["file"].to_numpy(), queries, probe_files, k, max_footrule
    )
    top_k = top_k_per_row(
        query_indices, FILES_PER_VECTOR * k, distances, postings.ids[posting_indices]
    )
    candidates = shard.select([*_KEY, "vec_id"]).take(posting_indices[top_k])
    return pa.table(
        [queries.ids[query_indices[top_k]], *candidates.columns, distances[top_k]],
        _FOUND,
    )


def _brute_force_search(
    trials: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trial_indices, row_indices, distances = exact_nearest(
            to_matrix(batch["embedding"]), trials, k
        )
        yield batch.take(row_indices).append_column(
            "trial", pa.array(trial_indices)
        ).append_column("score", pa.array(distances))
