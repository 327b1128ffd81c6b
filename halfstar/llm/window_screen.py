"""Single-pass prefilter that drops documents sharing no word window (n-gram) with any benchmark item.

Spark ORs all benchmark window hashes into a bounded-size Bloom filter, which has no false negatives. If a benchmark
saturates the filter, the only effect is that more false positives reach the exact search.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit

from halfstar.llm.arrays import (
    list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    text_chunks,
    to_utf8_bytes,
)
from halfstar.llm.bloom import MAX_BROADCAST_WORDS, BloomLayout, build_filter_words
from halfstar.llm.words import TokenizedTexts, tokenize_alphanumeric
from halfstar.sources.scratch import materialize_with_metrics

FILTER_LAYOUT = BloomLayout(n_shards=1, n_words=MAX_BROADCAST_WORDS)

# Maps a benchmark item's word count to its window length in words.
WindowLength = Callable[[int], int]


def find_candidate_texts(
    texts: DataFrame, items: DataFrame, window_length: WindowLength
) -> DataFrame:
    """Return all rows of ``texts`` that share a window with any of ``items``, plus some false positives.

    Adds a ``windows`` column with the row's window hashes that matched the Bloom filter.
    """
    windows = items.select("text").mapInArrow(
        partial(_item_filter_bits, window_length), "length int, word long, bits long"
    )
    windows, metrics = materialize_with_metrics(windows, lengths=collect_set("length"))
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        build_filter_words(windows, FILTER_LAYOUT)
    )
    schema = texts.withColumn("windows", lit(None).cast("array<long>")).schema
    return texts.mapInArrow(
        partial(_filter_candidates, broadcast_filter, set(metrics["lengths"])), schema
    )


def get_group_window_hashes(items: DataFrame, window_length: WindowLength) -> DataFrame:
    """Return the distinct ``(group, window)`` pairs in ``items``, where ``window`` is a window hash."""
    return items.mapInArrow(
        partial(_hash_group_windows, window_length), "group long, window long"
    ).distinct()


def _item_filter_bits(
    window_length: WindowLength, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        for length, _, hashes in _item_hashes(window_length, chunk):
            word, bits = FILTER_LAYOUT.locate(hashes)
            yield pa.record_batch(
                {
                    "length": np.full(len(word), length, np.int32),
                    "word": word,
                    "bits": bits,
                }
            )


def _hash_group_windows(
    window_length: WindowLength, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        for _, row_indices, hashes in _item_hashes(window_length, chunk):
            yield pa.record_batch(
                {
                    "group": chunk["group"].take(row_indices),
                    "window": hashes.view(np.int64),
                }
            )


def _item_hashes(
    window_length: WindowLength, items: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like `_window_hashes`, but keep only the windows whose length matches each item's ``window_length``."""
    tokens = tokenize_alphanumeric(to_utf8_bytes(items["text"]))
    lengths = np.array(
        [window_length(n_words) for n_words in np.diff(tokens.offsets).tolist()],
        np.int32,
    )
    for length, row_indices, hashes in _window_hashes(tokens, set(lengths.tolist())):
        matches_length = lengths[row_indices] == length
        yield length, row_indices[matches_length], hashes[matches_length]


def _filter_candidates(
    held: Broadcast, lengths: set[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        matches = [np.empty((2, 0), np.int64)]
        for _, row_indices, hashes in _window_hashes(
            tokenize_alphanumeric(to_utf8_bytes(chunk["text"])), lengths
        ):
            in_filter = FILTER_LAYOUT.holds(held.value, hashes)
            matches.append(
                np.stack([row_indices[in_filter], hashes[in_filter].view(np.int64)])
            )
        row_indices, hashes = np.hstack(matches)
        candidate_indices, n_windows = np.unique(row_indices, return_counts=True)
        windows = list_array(
            hashes[np.argsort(row_indices, kind="stable")],
            lengths_to_offsets(n_windows),
        )
        yield chunk.take(candidate_indices).append_column("windows", windows)


def _window_hashes(
    tokens: TokenizedTexts, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length in ``lengths`` with the row indices and hashes of all word windows of that length."""
    token_hashes = tokens.hashes()
    rows = offsets_to_row_indices(tokens.offsets)
    n_remaining = tokens.offsets[1:][rows] - np.arange(len(rows))
    hashes = np.zeros(len(rows), np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = splitmix64(hashes ^ np.roll(token_hashes, 1 - length))
        if length in lengths:
            yield length, rows[n_remaining >= length], hashes[n_remaining >= length]
