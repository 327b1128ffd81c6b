"""Batched, exact top-k search over sparse vectors using a block-max inverted index (Ding and Suel, 2011).

The layout and batch size constants affect only performance, never the search results.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from halfstar.llm.arrays import (
    Sparse,
    top_k_per_row,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_positions,
    slices_by_size,
)

BLOCK_VECTORS = 64
MAX_FULL_LISTS = 384

_LOW_IMPACT_FRACTION = 2e-4  # fraction of the total squared weight
_LOW_IMPACT_GROUPS = 512  # must be a power of two
_QUANTIZATION_LEVELS = 254  # a quantized norm still fits in one byte after rounding up
_EXEMPT_FRACTION = 0.1  # fraction of low-impact postings that are indexed anyway
_QUERY_BATCH_SIZE = 400
_POSTING_BATCH_SIZE = 1 << 18
_DECIMALS = 12


class FactoredVectors(NamedTuple):
    """Sparse vectors factored to halve memory usage: each weight is ``levels[code] * term_scale * vector_scale``."""

    codes: Sparse
    levels: np.ndarray
    term_scales: np.ndarray
    vector_scales: np.ndarray

    def in_parts(self) -> Iterator[tuple[slice, Sparse]]:
        """Yield ``(row_slice, vectors)`` batches with decoded weights."""
        for row_slice in slices_by_size(
            np.diff(self.codes.offsets), _POSTING_BATCH_SIZE
        ):
            terms, codes, offsets = self.codes.rows(row_slice.start, row_slice.stop)
            scales = self.term_scales.take(terms) * self.vector_scales[
                row_slice
            ].repeat(np.diff(offsets))
            yield row_slice, Sparse(terms, self.levels.take(codes) * scales, offsets)


class _QueryBlocks(NamedTuple):
    """Posting list blocks (cells) matched by queries: cell indices, query weights and flat (block, query) indices."""

    numbers: np.ndarray
    weights: np.ndarray
    meetings: np.ndarray


class BlockMaxIndex:
    """Inverted index of ``vectors`` with positive weights. Ties are broken by ascending ``ids``, or by position.

    Scores are dot products. All posting lists are split into blocks at the same vector indices, and each block stores
    its maximum weight. A query uses these maxima to compute an upper bound on the scores in a block, and skips blocks
    whose bound is too low. The `MAX_FULL_LISTS` longest lists are stored densely, so one matrix multiplication scores
    them for all queries that scan a block.

    Low-impact ("faint") terms account for most postings but contribute little to scores, so they are not indexed. By
    Cauchy-Schwarz, their contribution is at most the product of the two vectors' norms over those terms, which is added
    to every bound. Top-k candidates are then pruned with a tighter bound, based on norms over many small groups of
    those terms, and the remaining candidates are scored exactly.

    Vectors with the same high-impact terms differ by less than that bound, so none of them could be pruned. A fraction
    (`_EXEMPT_FRACTION`) of the low-impact postings is therefore indexed anyway, chosen to tighten the bound most.
    """

    def __init__(self, vectors: FactoredVectors, ids: np.ndarray | None = None):
        n_vectors, (sum_squares, n_postings) = len(vectors.vector_scales), _term_totals(
            vectors
        )
        self._vectors = vectors
        self._ids = np.arange(n_vectors) if ids is None else ids
        self._n_blocks = n_vectors // BLOCK_VECTORS + 1
        self._is_faint = _find_low_impact_terms(sum_squares, n_postings)
        indexed_terms = np.flatnonzero(~self._is_faint)
        dense_terms = indexed_terms[
            np.argsort(-n_postings[indexed_terms], kind="stable")[:MAX_FULL_LISTS]
        ]
        self._full_list_of_term = np.full(len(sum_squares), -1, np.int16)
        self._n_full = len(dense_terms)
        self._full_list_of_term[dense_terms] = np.arange(len(dense_terms))
        self._is_full = self._full_list_of_term >= 0
        self._is_sparse = ~(self._is_full | self._is_faint)

        n_rows = self._n_blocks * BLOCK_VECTORS
        self._faint_parts = np.zeros((n_rows, _LOW_IMPACT_GROUPS), np.uint8)
        self._faint_steps = np.zeros(n_rows)
        self._faint_lengths, dense = np.zeros(
            (self._n_blocks, BLOCK_VECTORS)
        ), np.zeros((n_rows, self._n_full))
        for row_slice, batch in vectors.in_parts():
            group_norms = self._faint_parts_of(batch)
            self._faint_parts[row_slice], self._faint_steps[row_slice] = _quantize_rows(
                group_norms
            )
            self._faint_lengths.flat[row_slice] = np.linalg.norm(group_norms, axis=1)
            dense[row_slice] = self._full_part(batch)
        self._full = dense.reshape(self._n_blocks, BLOCK_VECTORS, self._n_full)
        self._largest_in_full, self._mean_in_full = self._full.max(
            axis=1
        ), self._full.mean(axis=1)
        self._mean_in_full[-1] *= BLOCK_VECTORS / max(n_vectors % BLOCK_VECTORS, 1)
        self._invert(lengths_to_offsets(n_postings * self._is_sparse))

    def nearest(self, queries: Sparse, k: int) -> Sparse:
        """Return each query's top ``k`` vectors and their scores in descending order, keeping only positive scores."""
        n_queries = len(queries.offsets) - 1
        buffer = np.zeros(len(self._is_faint))
        results = []
        for start in range(0, max(n_queries, 1), _QUERY_BATCH_SIZE):
            batch = queries.rows(start, start + _QUERY_BATCH_SIZE)
            query_idx, vector_idx = self._contenders(batch, k)
            scores = self._whole_products(batch, query_idx, vector_idx, buffer).round(
                _DECIMALS
            )
            top_k = top_k_per_row(query_idx, k, -scores, self._ids[vector_idx])
            top_k = top_k[scores[top_k] > 0]
            results.append((start + query_idx[top_k], vector_idx[top_k], scores[top_k]))
        query_idx, vector_idx, scores = map(np.concatenate, zip(*results))
        return Sparse(
            vector_idx, scores, np.searchsorted(query_idx, np.arange(n_queries + 1))
        )

    def _invert(self, term_offsets: np.ndarray) -> None:
        """Build the sparse posting lists in place, one batch of vectors at a time, and split them into blocks."""
        write_offsets = term_offsets.copy()
        n_postings = term_offsets[-1]
        self._weights, vector_idx = np.empty(n_postings), np.empty(n_postings, np.int32)
        for row_slice, batch in self._vectors.in_parts():
            terms, weights, offsets = _filter_entries(batch, self._is_sparse)
            order, (unique_terms, counts) = np.argsort(terms, kind="stable"), np.unique(
                terms, return_counts=True
            )
            postings = concat_ranges(write_offsets[unique_terms], counts)
            self._weights[postings], vector_idx[postings] = (
                weights[order],
                row_slice.start + offsets_to_row_indices(offsets)[order],
            )
            write_offsets[unique_terms] += counts
        blocks, self._places = vector_idx // BLOCK_VECTORS, (
            vector_idx % BLOCK_VECTORS
        ).astype(np.int16)
        is_boundary = np.zeros(n_postings + 1, bool)
        is_boundary[1:-1] = blocks[1:] != blocks[:-1]
        is_boundary[term_offsets] = True
        self._postings_of_cell = np.flatnonzero(is_boundary)
        self._cells_of_term = np.searchsorted(self._postings_of_cell, term_offsets)
        self._block_of_cell = blocks[self._postings_of_cell[:-1]]
        self._largest_in_cell = np.maximum.reduceat(
            self._weights, self._postings_of_cell[:-1]
        )

    def _contenders(self, queries: Sparse, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, vector) index pairs of the top-k candidates, sorted by query.

        Blocks are scanned in rounds of increasing size, highest mean score first. A score that omits low-impact terms
        is a lower bound, so the ``k``-th largest such score is a safe pruning threshold.
        """
        indexed_entries = _filter_entries(queries, ~self._is_faint)
        group_norms = self._faint_parts_of(queries)
        low_impact_norms = np.linalg.norm(group_norms, axis=1)
        dense_queries = self._full_part(indexed_entries)
        cells = self._cells(_filter_entries(indexed_entries, self._is_sparse))
        slack = np.outer(self._faint_lengths.max(axis=1), low_impact_norms)
        bounds = np.bincount(
            cells.meetings,
            cells.weights * self._largest_in_cell.take(cells.numbers),
            slack.size,
        )
        bounds = (
            bounds.reshape(slack.shape)
            + self._largest_in_full @ dense_queries.T
            + slack
        )
        block_rank = (
            (-self._mean_in_full @ dense_queries.T).argsort(axis=0).argsort(axis=0)
        )

        threshold = np.zeros(len(low_impact_norms))
        rank_limit = 2
        query_idx = np.empty(0, int)
        vector_idx = np.empty(0, int)
        lower = np.empty(0)
        upper = np.empty(0)
        while (pending := bounds > threshold).any():
            scan_mask = pending & (block_rank < rank_limit)
            rank_limit = 10 * rank_limit
            bounds[scan_mask], (block_idx, hit_query) = 0, np.nonzero(scan_mask)
            scores = self._products(scan_mask, dense_queries, cells)
            rows, cols = np.divmod(
                np.flatnonzero(scores > (threshold - slack)[scan_mask][:, None]),
                BLOCK_VECTORS,
            )
            hit_query = hit_query[rows]
            hit_vector = block_idx[rows] * BLOCK_VECTORS + cols
            hit_lower = scores[rows, cols]
            hit_upper = hit_lower + low_impact_norms[
                hit_query
            ] * self._faint_lengths.take(hit_vector)
            query_idx, vector_idx, lower, upper = map(
                np.append,
                (query_idx, vector_idx, lower, upper),
                (hit_query, hit_vector, hit_lower, hit_upper),
            )
            above_threshold = lower > threshold[query_idx]
            threshold = np.maximum(
                threshold,
                _kth_largest(
                    query_idx[above_threshold],
                    lower[above_threshold],
                    k,
                    len(threshold),
                )
                - 2 * 10.0**-_DECIMALS,
            )
            keep = np.flatnonzero(upper > threshold[query_idx])
            query_idx = query_idx[keep]
            vector_idx = vector_idx[keep]
            lower = lower[keep]
            upper = upper[keep]
        order = np.argsort(query_idx, kind="stable")
        query_idx = query_idx[order]
        vector_idx = vector_idx[order]
        keep = (
            lower[order] + self._faint_bounds(group_norms, query_idx, vector_idx)
            > threshold[query_idx]
        )
        return query_idx[keep], vector_idx[keep]

    def _faint_bounds(
        self, group_norms: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each pair's score from low-impact terms. Pairs must be sorted by query."""
        bounds = np.empty(len(query_idx))
        pair_ranges = pairwise(
            np.searchsorted(query_idx, np.arange(len(group_norms) + 1)).tolist()
        )
        for query_norms, (start, end) in zip(group_norms, pair_ranges):
            bounds[start:end] = (
                self._faint_parts.take(vector_idx[start:end], axis=0).astype(np.float32)
                @ query_norms
            )
        return bounds * self._faint_steps.take(vector_idx)

    def _products(
        self, scan_mask: np.ndarray, dense_queries: np.ndarray, cells: _QueryBlocks
    ) -> np.ndarray:
        """Compute the scores for each (block, query) pair in ``scan_mask``, excluding low-impact terms."""
        output_rows = scan_mask.cumsum() - 1
        scores = np.empty((output_rows[-1] + 1, BLOCK_VECTORS))
        start = 0
        for block in np.flatnonzero(scan_mask.any(axis=1)):
            block_queries = dense_queries[scan_mask[block]]
            np.matmul(
                block_queries,
                self._full[block].T,
                out=scores[start : start + len(block_queries)],
            )
            start += len(block_queries)
        active_cells = np.flatnonzero(scan_mask.take(cells.meetings))
        for batch in np.array_split(
            active_cells,
            len(active_cells) * BLOCK_VECTORS // (16 * _POSTING_BATCH_SIZE) + 1,
        ):
            postings, lengths = row_positions(
                self._postings_of_cell, cells.numbers[batch]
            )
            flat_idx = (output_rows[cells.meetings[batch]] * BLOCK_VECTORS).repeat(
                lengths
            ) + self._places.take(postings)
            np.add.at(
                scores.ravel(),
                flat_idx,
                cells.weights[batch].repeat(lengths) * self._weights.take(postings),
            )
        return scores

    def _whole_products(
        self,
        queries: Sparse,
        query_idx: np.ndarray,
        vector_idx: np.ndarray,
        buffer: np.ndarray,
    ) -> np.ndarray:
        """Score each pair exactly. Queries are scattered into ``buffer``, which must start zeroed and is left zeroed."""
        (terms, codes, offsets), levels, term_scales, vector_scales = self._vectors
        scores = np.zeros(len(query_idx))
        scaled_weights = queries.values * term_scales.take(queries.columns)
        pair_ranges = pairwise(
            np.searchsorted(query_idx, np.arange(len(queries.offsets))).tolist()
        )
        for (start, end), (pair_start, pair_end) in zip(
            pairwise(queries.offsets.tolist()), pair_ranges
        ):
            buffer[queries.columns[start:end]] = scaled_weights[start:end]
            for batch_start in range(pair_start, pair_end, BLOCK_VECTORS):
                batch = slice(batch_start, min(batch_start + BLOCK_VECTORS, pair_end))
                postings, lengths = row_positions(offsets, vector_idx[batch])
                term_scores = buffer.take(terms.take(postings)) * levels.take(
                    codes.take(postings)
                )
                scores[batch] = np.add.reduceat(term_scores, lengths.cumsum() - lengths)
            buffer[queries.columns[start:end]] = 0
        return scores * vector_scales[vector_idx]

    def _cells(self, queries: Sparse) -> _QueryBlocks:
        cell_idx, lengths = row_positions(self._cells_of_term, queries.columns)
        block_offsets = self._block_of_cell.take(cell_idx) * (len(queries.offsets) - 1)
        return _QueryBlocks(
            cell_idx,
            queries.values.repeat(lengths),
            block_offsets + offsets_to_row_indices(queries.offsets).repeat(lengths),
        )

    def _full_part(self, vectors: Sparse) -> np.ndarray:
        terms, weights, offsets = _filter_entries(vectors, self._is_full)
        matrix = np.zeros((len(offsets) - 1, self._n_full))
        matrix[offsets_to_row_indices(offsets), self._full_list_of_term[terms]] = (
            weights
        )
        return matrix

    def _faint_parts_of(self, vectors: Sparse) -> np.ndarray:
        """Return each vector's L2 norm per group of low-impact terms, inflated to cover float32 rounding error."""
        squares = np.square(vectors.values) * self._is_faint.take(vectors.columns)
        groups = offsets_to_row_indices(vectors.offsets) * _LOW_IMPACT_GROUPS + (
            vectors.columns & (_LOW_IMPACT_GROUPS - 1)
        )
        sum_squares = np.bincount(
            groups, squares, (len(vectors.offsets) - 1) * _LOW_IMPACT_GROUPS
        )
        return (
            (1.0001 * np.sqrt(sum_squares))
            .astype(np.float32)
            .reshape(-1, _LOW_IMPACT_GROUPS)
        )


def _filter_entries(vectors: Sparse, term_mask: np.ndarray) -> Sparse:
    keep = np.flatnonzero(term_mask[vectors.columns])
    return Sparse(
        vectors.columns[keep],
        vectors.values[keep],
        np.searchsorted(keep, vectors.offsets),
    )


def _kth_largest(
    rows: np.ndarray, values: np.ndarray, k: int, n_rows: int
) -> np.ndarray:
    """Return each row's ``k``-th largest value, or 0 if it has fewer than ``k`` values."""
    top_k = top_k_per_row(rows, k, -values)
    counts = np.bincount(rows[top_k], minlength=n_rows)
    kth = np.zeros(n_rows)
    kth[counts == k] = values[top_k[counts.cumsum()[counts == k] - 1]]
    return kth


def _quantize_rows(norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize ``norms`` to uint8, rounding up, and return the result with each row's step size."""
    steps = norms.max(axis=1).astype(float) / _QUANTIZATION_LEVELS
    return (
        np.ceil(norms / np.where(steps > 0, steps, 1)[:, None]).astype(np.uint8),
        steps,
    )


def _term_totals(vectors: FactoredVectors) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of squared weights and the posting count for each term."""
    sum_squares = np.zeros(len(vectors.term_scales))
    n_postings = np.zeros(len(vectors.term_scales), np.int64)
    for _, (terms, weights, _) in vectors.in_parts():
        np.add.at(sum_squares, terms, np.square(weights))
        np.add.at(n_postings, terms, 1)
    return sum_squares, n_postings


def _find_low_impact_terms(
    sum_squares: np.ndarray, n_postings: np.ndarray
) -> np.ndarray:
    """Flag the terms with the lowest mean squared weight, up to `_LOW_IMPACT_FRACTION` of the total squared weight.

    Of those, the terms with the highest weight relative to indexing cost are exempt. A posting list's memory cost is
    linear in its length, and its time cost is quadratic.
    """
    lengths = np.maximum(n_postings, 1)
    is_low_impact = np.zeros(len(sum_squares), bool)
    order = np.argsort(sum_squares / lengths, kind="stable")
    candidates = order[
        np.cumsum(sum_squares[order]) <= _LOW_IMPACT_FRACTION * sum_squares.sum()
    ]
    candidates = candidates[
        np.argsort(-sum_squares[candidates] / lengths[candidates] ** 1.5, kind="stable")
    ]
    is_low_impact[candidates] = (
        np.cumsum(n_postings[candidates])
        > _EXEMPT_FRACTION * n_postings[candidates].sum()
    )
    return is_low_impact
