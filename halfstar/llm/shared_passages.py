"""Find candidate passages that may share a window of words, and the source passages to compare them against.

Each window has an anchor: the half-window n-gram within it that has the smallest hash (winnowing; Schleimer, Wilkerson
and Aiken, 2003). Identical windows have identical anchors, so a window whose anchor appears in no other document is
guaranteed to be unique. About a dozen consecutive windows share an anchor, so few rows are shuffled per document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, octet_length, size

from halfstar.llm.arrays import RollingHash, concat_ranges, text_chunks, to_utf8_bytes
from halfstar.llm.corpus import ROW_KEY, join_findings
from halfstar.llm.shared_hashes import find_earlier_occurrences, find_shared_occurrences
from halfstar.llm.spans import SPANS_TYPE, SPANS_DDL, merge_spans, merge_spans_per_row
from halfstar.llm.words import TokenizedTexts, tokenize_whitespace

WINDOWS_PER_PASSAGE = 512

_BYTES_PER_WORD = 6  # Rough estimate, used to size the shuffle
_POSITION_MASK = np.uint64(2**32 - 1)


def find_candidate_passages(texts: DataFrame, window_words: int) -> DataFrame:
    """Return passages (``start``, ``n_words``, ``text``) that cover every window shared by two document ids.

    Long spans are split into overlapping passages of up to `WINDOWS_PER_PASSAGE` windows.
    """
    texts = texts.filter("doc_id IS NOT NULL")
    n_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    n_anchors = 4 * n_words // (window_words + 3)
    sorted_texts = texts.sortWithinPartitions(*ROW_KEY).drop("text_hash")
    shared_anchors = find_shared_occurrences(
        sorted_texts, partial(_find_anchors, window_words), n_anchors
    )
    windows = shared_anchors.groupBy("doc_id").agg(collect_list("tag").alias("tags"))
    windows = windows.select(
        "doc_id", arrow_udf(_window_ranges, SPANS_DDL)("tags").alias("windows")
    )
    candidates = join_findings(
        texts, windows, "doc_id", how="inner", extra_bytes=32 * size("windows")
    )
    schema = "doc_id long, text_hash long, start long, n_words long, text binary"
    return candidates.mapInArrow(partial(_extract_passages, window_words), schema)


def find_earlier_sources(passages: DataFrame, window_words: int) -> DataFrame:
    """Pair each ``passage`` with one ``source`` passage per window hash that also occurs under a smaller document id.

    Each window maps to at most one source, however many passages contain it, so pairs never outnumber windows.
    """
    n_windows = passages.agg(F.sum(col("n_words") - (window_words - 1))).first()[0] or 0
    find = partial(_window_hashes, window_words)
    return find_earlier_occurrences(
        passages.select("doc_id", "passage", "text"), find, n_windows
    ).toDF("passage", "source")


def _windows(words: TokenizedTexts, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the first word's index for every sliding window."""
    counts = np.maximum(np.diff(words.offsets) - window_words + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        words.offsets[:-1], counts
    )


def _find_anchors(
    window_words: int, chunk: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's hash, document id and tag. The tag packs its window range as ``start << 32 | end``."""
    words = tokenize_whitespace(to_utf8_bytes(chunk["text"]))
    anchor_words = (window_words + 1) // 2
    rows, window_starts = _windows(words, window_words)
    hashes = RollingHash(words.hashes()).of(
        np.arange(len(words.starts) - anchor_words + 1), anchor_words
    )
    anchor_idx = _sliding_argmin(hashes, window_words - anchor_words + 1)[window_starts]
    run_starts = np.flatnonzero(np.diff(anchor_idx, prepend=-1))
    range_starts = window_starts[run_starts] - words.offsets[rows[run_starts]]
    tags = range_starts << 32 | range_starts + np.diff(
        run_starts, append=len(anchor_idx)
    )
    return (
        hashes[anchor_idx[run_starts]].view(np.int64),
        chunk["doc_id"].to_numpy()[rows[run_starts]],
        tags,
    )


def _window_ranges(tags: pa.Array) -> pa.Array:
    return pa.array(
        [
            merge_spans(divmod(tag, 2**32) for tag in row.values.to_numpy().tolist())
            for row in tags
        ],
        SPANS_TYPE,
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & _POSITION_MASK).astype(np.int64)


def _extract_passages(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        texts = to_utf8_bytes(chunk["text"])
        words, passages = tokenize_whitespace(texts), []
        for row, (text, candidate_spans) in enumerate(
            zip(texts, merge_spans_per_row(chunk["windows"]))
        ):
            row_slice = slice(words.offsets[row], words.offsets[row + 1])
            starts = words.starts[row_slice]
            ends = words.ends[row_slice]
            for span_start, span_end in candidate_spans:
                span_end = min(
                    span_end, len(starts) - window_words + 1
                )  # Span may come from another row with this id
                for start in range(span_start, span_end, WINDOWS_PER_PASSAGE):
                    end = min(start + WINDOWS_PER_PASSAGE, span_end) + window_words - 1
                    passages.append(
                        (row, start, end - start, text[starts[start] : ends[end - 1]])
                    )
        if passages:
            rows, *columns = map(pa.array, zip(*passages))
            keys = chunk.select(ROW_KEY).take(rows)
            yield pa.record_batch(
                keys.columns + columns, [*ROW_KEY, "start", "n_words", "text"]
            )


def _window_hashes(
    window_words: int, chunk: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = tokenize_whitespace(to_utf8_bytes(chunk["text"]))
    rows, window_starts = _windows(words, window_words)
    hashes = RollingHash(words.hashes()).of(window_starts, window_words).view(np.int64)
    return hashes, chunk["doc_id"].to_numpy()[rows], chunk["passage"].to_numpy()[rows]
