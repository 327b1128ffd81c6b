"""Cross-document line deduplication, for removing boilerplate such as menus, footers and licence notices.

Most lines are unique, and their text is never shuffled:

1. All line hashes pass through two Bloom filters, one for hashes seen once and one for duplicates.
   The filters are sharded by hash, so each task holds only a few megabytes of them.
2. The duplicate filter matches every repeated line, plus a few false positives. It is broadcast if small enough;
   otherwise it remains a table and is joined with the line hashes.
3. Only candidate lines are shuffled, by their full key, to get exact counts and find their first occurrence.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    count_if,
    expr,
    length,
    size,
    struct,
)
from xxhash import xxh3_64_intdigest

from halfstar.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    text_chunks,
    to_utf8_bytes,
)
from halfstar.llm.bloom import BloomLayout, pack_hashes_by_shard, build_duplicate_filter
from halfstar.llm.corpus import (
    ROW_KEY,
    join_findings,
    join_measured,
    select_texts,
    with_results,
)
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize

MAX_BROADCAST_FILTER_BYTES = 64 << 20

_DOCUMENTS_PER_SHARD = 1 << 16
_PROBES = "doc_id long, text_hash long, line_no int, word long, bits long"
_SUSPECTS = "doc_id long, text_hash long, line_no int, key binary, first_in_doc boolean"


def dedup_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines whose key occurs in at least ``min_documents`` documents. ``min_documents`` must be 2 or more.

    Texts are split on line feeds. A line's key is its text with ASCII whitespace trimmed and A-Z lowercased; lines
    with keys shorter than ``min_length`` characters are always kept. With ``keep_first``, the first occurrence by
    ``doc_id`` (nulls first) and position is also kept. ``n_lines`` is the original line count, and ``n_dropped`` is the
    number removed. A null or empty text counts as one empty line, and nulls are preserved. Every row counts as a
    document, even with a null or duplicate id, and identical rows get identical results. Texts and lines are compared
    in full regardless of length. Existing columns with the same names as the output columns are overwritten. Empty
    input returns no rows.

    If a text has fewer than ``min_documents`` copies, they all keep its first occurrences; otherwise every copy but
    the first is left blank. This stops copies from diverging into different texts that later deduplication could miss.
    """
    if min_documents < 2:
        raise ValueError("A line repeats only if it is in two documents or more")
    candidates = materialize(find_candidate_lines(select_texts(docs), min_length))
    line_position = struct(*ROW_KEY, "line_no")
    duplicate_keys = (
        candidates.groupBy("key")
        .agg(
            count_if("first_in_doc").alias("n_documents"),
            *([F.min(line_position).alias("first")] if keep_first else []),
        )
        .filter(col("n_documents") >= min_documents)
    )
    lines_to_drop = join_measured(
        candidates, duplicate_keys, "key", how="inner", extra_bytes=length("key")
    )
    if keep_first:
        lines_to_drop = _find_later_occurrences(lines_to_drop, min_documents)
    drops_by_doc = lines_to_drop.groupBy(*ROW_KEY).agg(
        array_sort(collect_set("line_no")).alias("dropped")
    )
    return with_results(
        docs,
        _remove_dropped_lines(),
        lambda df: join_findings(
            df, drops_by_doc, *ROW_KEY, extra_bytes=4 * size("dropped")
        ),
    )


def find_candidate_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the ``line_no`` and ``key`` of every line whose key occurs in multiple rows, plus some false positives."""
    sc = texts.sparkSession.sparkContext
    n_shards = max(sc.defaultParallelism, texts.count() // _DOCUMENTS_PER_SHARD)
    line_hashes = texts.select("text").mapInArrow(
        partial(_pack_line_hashes, n_shards, min_length), "shard long, hashes binary"
    )
    duplicate_filter = build_duplicate_filter(line_hashes, n_shards)
    if duplicate_filter.layout.n_bytes <= MAX_BROADCAST_FILTER_BYTES:
        is_candidate = partial(
            _in_bloom_filter,
            duplicate_filter.layout,
            sc.broadcast(duplicate_filter.collect()),
        )
    else:
        probes = materialize(
            texts.mapInArrow(
                partial(_build_bloom_probes, duplicate_filter.layout, min_length),
                _PROBES,
            )
        )
        hits = lookup(probes, duplicate_filter.table(), "word", how="inner").filter(
            "(held & bits) = bits"
        )
        candidates_by_doc = hits.groupBy(*ROW_KEY).agg(
            collect_set("line_no").alias("listed")
        )
        texts = join_findings(
            texts,
            candidates_by_doc,
            *ROW_KEY,
            how="inner",
            extra_bytes=4 * size("listed"),
        )
        is_candidate = _in_candidate_list
    return texts.mapInArrow(
        partial(_filter_candidates, is_candidate, min_length), _SUSPECTS
    )


def _find_later_occurrences(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the duplicate ``lines`` other than each key's ``first`` occurrence.

    The same line in copies of that text is also excluded if there are fewer than ``min_documents`` copies.
    """
    in_first_text = (
        "text_hash = first.text_hash AND line_no = first.line_no AS in_first_text"
    )
    lines = materialize(
        lines.selectExpr(
            *ROW_KEY,
            "line_no",
            in_first_text,
            "doc_id <=> first.doc_id AS has_first_id",
        )
    )
    first_occurrences = lines.filter("in_first_text")
    frequent_copies = (
        first_occurrences.groupBy("text_hash", "line_no")
        .count()
        .filter(col("count") >= min_documents)
    )
    extra_copies = join_measured(
        first_occurrences.filter("NOT has_first_id"),
        frequent_copies,
        "text_hash",
        "line_no",
        how="inner",
    )
    return lines.filter("NOT in_first_text").unionByName(extra_copies.drop("count"))


class _Lines:
    """The lines in a chunk of texts whose keys have at least ``min_length`` characters."""

    def __init__(self, chunk: pa.RecordBatch, min_length: int):
        lines_by_text = [
            text.lower().split(b"\n") for text in to_utf8_bytes(chunk["text"])
        ]
        offsets = lengths_to_offsets([len(lines) for lines in lines_by_text])
        keys = np.array(
            [line.strip() for line in chain.from_iterable(lines_by_text)], object
        )
        valid_indices = np.flatnonzero(
            [_has_min_length(key, min_length) for key in keys]
        )
        self.chunk = chunk
        self.keys = keys[valid_indices]
        self.rows = offsets_to_row_indices(offsets)[valid_indices]
        self.numbers = (valid_indices - offsets[self.rows]).astype(np.int32)
        self.hashes = np.fromiter(
            map(xxh3_64_intdigest, self.keys), np.uint64, len(valid_indices)
        )

    def first_in_doc(self) -> np.ndarray:
        """Return a boolean mask marking the first occurrence of each key within each text."""
        first_indices: dict[tuple[int, bytes], int] = {}
        pairs = enumerate(zip(self.rows.tolist(), self.keys))
        return np.array(
            [first_indices.setdefault(pair, index) == index for index, pair in pairs],
            bool,
        )

    def described(self, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        """Build a record batch with each line's row key and line number, plus the given ``columns``."""
        row_key = {name: self.chunk[name].take(self.rows) for name in ROW_KEY}
        return pa.record_batch({**row_key, "line_no": self.numbers, **columns})


def _has_min_length(key: bytes, count: int) -> bool:
    return len(key) >= 4 * count or len(key.decode(errors="replace")) >= count


def _pack_line_hashes(
    n_shards: int, min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (_Lines(chunk, min_length) for chunk in text_chunks(batches))
    if hashes := [lines.hashes[lines.first_in_doc()] for lines in chunks]:
        yield pack_hashes_by_shard(np.concatenate(hashes), n_shards)


def _build_bloom_probes(
    layout: BloomLayout, min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        lines = _Lines(chunk, min_length)
        word_indices, bit_masks = layout.locate(lines.hashes)
        yield lines.described(word=word_indices, bits=bit_masks)


def _filter_candidates(
    suspect: Callable[[_Lines], np.ndarray],
    min_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        lines = _Lines(chunk, min_length)
        line_batch = lines.described(
            key=pa.array(lines.keys, pa.binary()), first_in_doc=lines.first_in_doc()
        )
        yield line_batch.filter(suspect(lines))


def _in_bloom_filter(
    layout: BloomLayout, words: Broadcast, lines: _Lines
) -> np.ndarray:
    return layout.holds(words.value, lines.hashes)


def _in_candidate_list(lines: _Lines) -> np.ndarray:
    candidates = [
        set(line_numbers) for line_numbers in lines.chunk["listed"].to_pylist()
    ]
    return np.array(
        [
            line_no in candidates[row]
            for row, line_no in zip(lines.rows.tolist(), lines.numbers.tolist())
        ],
        bool,
    )


def _remove_dropped_lines() -> Column:
    """Rebuild the text from the slices between the sorted line numbers in ``dropped``, and add line counts."""
    bounds_sql = "concat(array(-1), dropped), concat(dropped, array(size(lines)))"
    slices_sql = f"zip_with({bounds_sql}, (before, after) -> slice(lines, before + 2, after - before - 1))"
    return expr(
        f"""transform(array(split(coalesce(text, ''), '\\n', -1)), lines -> named_struct(
                'text', IF(dropped IS NULL OR text IS NULL, text, array_join(flatten({slices_sql}), '\\n')),
                'n_lines', CAST(size(lines) AS long),
                'n_dropped', CAST(coalesce(array_size(dropped), 0) AS long)))[0]"""
    )
