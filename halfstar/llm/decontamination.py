"""Detect and remove benchmark contamination in training documents.

The normalised benchmark items are compiled into a suffix automaton that each executor runs over its documents, so the
search does not shuffle the corpus. A benchmark larger than `AUTOMATON_BYTES` is split into several automata, built in
tasks. The corpus is then prefiltered once, and each candidate is routed only to automata it shares a window hash with.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from halfstar.llm.arrays import text_chunks, to_utf8_bytes
from halfstar.llm.corpus import ROW_KEY, join_findings, select_texts, with_results
from halfstar.llm.spans import (
    SPANS_TYPE,
    SPANS_DDL,
    Span,
    merge_spans,
    merge_spans_per_row,
    remove_spans,
)
from halfstar.llm.suffix_automaton import SuffixAutomaton
from halfstar.llm.window_screen import (
    WindowLength,
    get_group_window_hashes,
    find_candidate_texts,
)
from halfstar.llm.words import TokenizedTexts, tokenize_alphanumeric
from halfstar.operators.joins import join_on, lookup, union_all
from halfstar.sources.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 10
AUTOMATON_BYTES = 2 << 20
SEARCHED_BYTES = 16 << 20

# Schema of the matches found in a text after ``depth`` removal passes. Span positions index the remaining words.
_HITS = f"doc_id long, text_hash long, depth long, spans {SPANS_DDL}, item_ids array<string>"
_HIT_FIELDS = pa.schema(
    dict.fromkeys([*ROW_KEY, "depth"], pa.int64())
    | {"spans": SPANS_TYPE, "item_ids": pa.list_(pa.string())}
)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    item_coverage: float = 1.0,
) -> DataFrame:
    """Remove spans that match benchmark ``items`` (``item_id``, ``text``) from the ``text`` column of ``docs``.

    A match is removed if it has at least ``window_words`` words or covers the fraction ``item_coverage`` of its item.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Four added columns
    describe the original text: ``n_words``, ``n_hit``, the matched ``spans`` as ranges of word positions, and the
    matched ``item_ids`` as sorted strings. Removing a span can create a new match from the words around it, so
    search and removal repeat until no matches remain. ``n_removed`` counts the words removed across all passes.

    Null or empty texts have no words and are unchanged, and very long texts are scanned in full. Items without words
    match nothing, matches of items with a null id are removed but not listed, and duplicate item ids are listed once.
    All rows are processed, including those with null or duplicate ids. Result columns replace input columns of the
    same name. Empty ``items`` leaves all texts unchanged, and empty ``docs`` produces empty output.
    """
    window_length = partial(_window_length, window_words, item_coverage)
    items, n_groups = _assign_item_groups(items)
    find_hits = _find_hits_broadcast if n_groups == 1 else _find_hits_partitioned
    hits = find_hits(select_texts(docs), items, window_length).groupBy(*ROW_KEY)
    hits = hits.agg(
        collect_set(struct("depth", "spans")).alias("cuts"),
        expr(
            "array_sort(array_distinct(flatten(collect_set(item_ids) FILTER (WHERE depth = 0)))) AS item_ids"
        ),
    )
    n_entries = size("cuts") + size(flatten("cuts.spans")) + size("item_ids")
    hit_bytes = 32 * n_entries + octet_length(array_join("item_ids", ""))
    apply_cuts_udf = arrow_udf(
        _apply_cuts,
        f"text string, n_words long, n_hit long, spans {SPANS_DDL}, n_removed long",
    )

    def join_and_remove_hits(rows: DataFrame) -> DataFrame:
        rows = join_findings(rows, hits, *ROW_KEY, extra_bytes=hit_bytes)
        return rows.withColumn(
            "cut", apply_cuts_udf.asNondeterministic()("text", "cuts")
        )

    results = struct(
        coalesce("cut.text", "text").alias("text"),
        "cut.n_words",
        "cut.n_hit",
        "cut.spans",
        coalesce("item_ids", array()).alias("item_ids"),
        "cut.n_removed",
    )
    return with_results(docs, results, join_and_remove_hits)


class _BenchmarkMatcher:
    """A suffix automaton over a set of benchmark items, with their ids and vocabulary."""

    def __init__(self, items: pa.Table, window_length: WindowLength):
        words = tokenize_alphanumeric(to_utf8_bytes(items["text"]))
        self._vocabulary, token_ids = words.distinct()
        self._item_ids = items["item_id"].to_pylist()
        sequences = [
            memoryview(token_ids[start:end]) for start, end in pairwise(words.offsets)
        ]
        window_lengths = [window_length(len(sequence)) for sequence in sequences]
        self._shortest = min(
            (length for length, sequence in zip(window_lengths, sequences) if sequence),
            default=1,
        )
        self._automaton = SuffixAutomaton(sequences, window_lengths)

    def search(self, words: TokenizedTexts) -> dict[int, tuple[list[Span], set[str]]]:
        """Return the matched spans and item ids keyed by text index, omitting texts with no matches."""
        token_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        hits_by_row = {}
        for start, end in self._known_runs(token_ids >= 0, words.offsets):
            if matches := list(
                self._automaton.matches(memoryview(token_ids[start:end]))
            ):
                row = int(np.searchsorted(words.offsets, start, side="right")) - 1
                run_offset = start - int(words.offsets[row])
                spans, item_ids = hits_by_row.setdefault(row, ([], set()))
                spans.extend(
                    merge_spans(
                        {
                            (run_offset + hit_start, run_offset + hit_end)
                            for hit_start, hit_end, _ in matches
                        }
                    )
                )
                item_ids.update(
                    self._item_ids[item_index] for _, _, item_index in matches
                )
                item_ids.discard(None)
        return hits_by_row

    def _known_runs(self, in_vocab: np.ndarray, offsets: np.ndarray) -> Iterator[Span]:
        """Return runs of in-vocabulary words long enough to match, since any other word resets the automaton."""
        continues_run = np.append(in_vocab, False) & np.append(False, in_vocab)
        continues_run[offsets] = False
        starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
        ends = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1
        long_enough = ends - starts >= self._shortest
        return zip(starts[long_enough].tolist(), ends[long_enough].tolist())


def _window_length(window_words: int, item_coverage: float, n_words: int) -> int:
    return max(1, min(window_words, math.ceil(item_coverage * n_words)))


def _assign_item_groups(items: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated items, each hashed to a ``group`` of about `AUTOMATON_BYTES`, and the group count."""
    items = items.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).toDF("item_id", "text")
    items, metrics = materialize_with_metrics(
        items.distinct(), size=F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    )
    n_groups = (metrics["size"] or 0) // AUTOMATON_BYTES + 1
    group_id = pmod(xxhash64("item_id", "text"), lit(n_groups))
    return items.withColumn("group", group_id), n_groups


def _find_hits_broadcast(
    texts: DataFrame, items: DataFrame, window_length: WindowLength
) -> DataFrame:
    """Broadcast the matcher to search the texts without a shuffle, for items that fit in one automaton."""
    searcher = texts.sparkSession.sparkContext.broadcast(
        _BenchmarkMatcher(items.toArrow(), window_length)
    )
    hits = materialize(texts.mapInArrow(partial(_search_batches, searcher), _HITS))
    searcher.unpersist()
    return hits


def _find_hits_partitioned(
    texts: DataFrame, items: DataFrame, window_length: WindowLength
) -> DataFrame:
    """Search multiple item groups. Removing one group's match can create another's, so each pass is a separate job."""
    item_windows = materialize(get_group_window_hashes(items, window_length))
    hits = []
    while not hits or not hits[-1].isEmpty():
        candidates = materialize(
            find_candidate_texts(texts, items, window_length).dropDuplicates(
                list(ROW_KEY)
            )
        )
        search_fn = partial(_search_group, window_length, len(hits))
        hits.append(
            materialize(
                _group_candidates_with_items(
                    candidates, items, item_windows
                ).applyInArrow(lambda rows: search_fn(rows), _HITS)
            )
        )
        spans = (
            hits[-1]
            .groupBy(*ROW_KEY)
            .agg(flatten(collect_list("spans")).alias("spans"))
        )
        remaining_text = arrow_udf(_get_remaining_texts, "binary")(
            "text", "spans"
        ).cast("string")
        texts = join_on(candidates, spans, *ROW_KEY, how="inner").select(
            *ROW_KEY, remaining_text.alias("text")
        )
    return union_all(hits)


def _group_candidates_with_items(
    candidates: DataFrame, items: DataFrame, item_windows: DataFrame
) -> GroupedData:
    """Co-locate each item group with the candidate texts that share one of its window hashes.

    To mitigate skew from frequently copied passages, each group gets one salt per `SEARCHED_BYTES` of candidate text.
    """
    windows = candidates.select(*ROW_KEY, octet_length("text").alias("size"), "windows")
    windows = windows.select(*ROW_KEY, "size", explode("windows").alias("window"))
    assignments = materialize(
        lookup(windows, item_windows, "window", how="inner").drop("window").distinct()
    )
    salt_counts = materialize(
        assignments.groupBy("group").agg(
            ceil(F.sum("size") / SEARCHED_BYTES).alias("n_salts")
        )
    )
    assignments = lookup(assignments, salt_counts, "group", how="inner").withColumn(
        "salt", pmod(xxhash64(*ROW_KEY), "n_salts")
    )
    salted_texts = join_on(
        candidates.drop("windows"),
        assignments.select(*ROW_KEY, "group", "salt"),
        *ROW_KEY,
        how="inner",
    )
    salted_items = lookup(items, salt_counts, "group", how="inner")
    salted_items = salted_items.selectExpr(
        "item_id", "text", "group", "explode(sequence(0, n_salts - 1)) AS salt"
    )
    return salted_texts.unionByName(salted_items, allowMissingColumns=True).groupBy(
        "group", "salt"
    )


def _search_batches(
    searcher: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find and remove matches in each text until none remain, yielding the hits from each pass."""
    for chunk in text_chunks(batches):
        batch, texts, depth = chunk, to_utf8_bytes(chunk["text"]), 0
        while texts:
            words = tokenize_alphanumeric(texts)
            hits_by_row = searcher.value.search(words)
            batch = _build_hit_batch(batch, depth, hits_by_row)
            yield batch
            texts, depth = [
                remove_spans(texts[row], spans, words, row)
                for row, (spans, _) in hits_by_row.items()
            ], depth + 1


def _search_group(window_length: WindowLength, depth: int, rows: pa.Table) -> pa.Table:
    """Match one group's texts against its items. ``rows`` contains both, and items have a null ``text_hash``."""
    is_item = rows["text_hash"].is_null()
    searcher = _BenchmarkMatcher(rows.filter(is_item), window_length)
    chunks = text_chunks(rows.filter(pc.invert(is_item)).to_batches())
    hits = (
        _build_hit_batch(
            chunk,
            depth,
            searcher.search(tokenize_alphanumeric(to_utf8_bytes(chunk["text"]))),
        )
        for chunk in chunks
    )
    return pa.Table.from_batches(hits, _HIT_FIELDS)


def _build_hit_batch(
    batch: pa.RecordBatch,
    depth: int,
    hits_by_row: dict[int, tuple[list[Span], set[str]]],
) -> pa.RecordBatch:
    keys = batch.select(ROW_KEY).take(pa.array(hits_by_row, pa.int64()))
    spans = [spans for spans, _ in hits_by_row.values()]
    item_ids = [sorted(ids) for _, ids in hits_by_row.values()]
    return pa.record_batch(
        [*keys.columns, [depth] * len(hits_by_row), spans, item_ids], _HIT_FIELDS
    )


def _get_remaining_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    encoded = to_utf8_bytes(texts)
    words = tokenize_alphanumeric(encoded)
    remaining_texts = [
        remove_spans(encoded[row], row_spans, words, row)
        for row, row_spans in enumerate(merge_spans_per_row(spans))
    ]
    return pa.array(remaining_texts, pa.binary())


def _apply_cuts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Count each text's words and remove its matched spans. Unchanged texts return null to avoid serializing them."""
    results = []
    for chunk in text_chunks([pa.record_batch({"text": texts, "cuts": cuts})]):
        encoded = to_utf8_bytes(chunk["text"])
        word_counts = np.diff(tokenize_alphanumeric(encoded).offsets).tolist()
        for text, n_words, row_cuts in zip(
            encoded, word_counts, chunk["cuts"].to_pylist()
        ):
            if not row_cuts:
                results.append((None, n_words, 0, [], 0))
                continue
            spans_by_depth = _group_spans_by_depth(row_cuts)
            for spans in spans_by_depth:
                text = remove_spans(text, spans, tokenize_alphanumeric([text]), 0)
            removed_counts = [
                sum(end - start for start, end in spans) for spans in spans_by_depth
            ]
            results.append(
                (
                    text.decode(errors="replace"),
                    n_words,
                    removed_counts[0],
                    spans_by_depth[0],
                    sum(removed_counts),
                )
            )
    fields = {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": SPANS_TYPE,
        "n_removed": pa.int64(),
    }
    return pa.array(results, pa.struct(fields))


def _group_spans_by_depth(cuts: list[dict]) -> list[list[Span]]:
    spans_by_depth = defaultdict(list)
    for cut in cuts:
        spans_by_depth[cut["depth"]] += [
            (span["start"], span["end"]) for span in cut["spans"]
        ]
    return [merge_spans(spans_by_depth[depth]) for depth in sorted(spans_by_depth)]
