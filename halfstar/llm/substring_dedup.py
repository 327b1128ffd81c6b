"""Substring deduplication: remove long word sequences that already appear in an earlier document.

The reference set holds the passages that later documents may duplicate. It is hash-partitioned into shards of about
`SHARD_WORDS` words, and a task builds a suffix automaton for each. Streaming a passage through an automaton gives its
matching statistics: at every word, the length of the longest match that ends there and occurs in a document with a
smaller id. Maximal matches of at least the window size are removed.

Automata for the hottest shards are broadcast, up to a size limit, so heavily duplicated passages are matched without a
shuffle. For the remaining shards, passages are shuffled to the task that builds the automaton. Matching all text
against every shard would be quadratic, so a hash prefilter first drops text that cannot be a duplicate and selects the
candidate shards (`halfstar.llm.shared_passages`). Hashes never decide what is removed.
"""

import pickle
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    length,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from halfstar.llm.arrays import text_chunks, to_utf8_bytes
from halfstar.llm.corpus import (
    ROW_KEY,
    join_findings,
    join_measured,
    select_texts,
    with_results,
)
from halfstar.llm.shared_passages import find_earlier_sources, find_candidate_passages
from halfstar.llm.spans import SPANS_TYPE, SPANS_DDL, merge_spans_per_row, remove_spans
from halfstar.llm.suffix_automaton import WordAutomaton
from halfstar.llm.words import tokenize_whitespace
from halfstar.session import shuffle_partitions
from halfstar.sources.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 50
SHARD_WORDS = 100_000
STREAMED_WORDS = 1_000_000
MAX_BROADCAST_AUTOMATA_BYTES = 32 << 20

_MOST_BYTES_PER_WORD = (
    80  # two states, three transitions, a vocabulary entry and a passage id
)
_MOST_BROADCAST_SHARDS = 256
_MATCHES = pa.schema(dict.fromkeys([*ROW_KEY, "start", "end"], pa.int64()))
_MATCHES_DDL = "doc_id long, text_hash long, start long, end long"


def dedup_substrings(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window_words`` words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Matches are computed on the original input,
    so the first document containing a passage keeps it, even if it contains it twice. ``text`` keeps the whitespace
    around removed spans. Adds ``n_words`` (before removal), ``n_removed``, and the removed ``spans`` as maximal ranges
    of word positions.

    Null or empty texts have no words and are unchanged; very long texts are searched in full, across many tasks. Rows
    with the same id do not affect each other, and rows with a null id are neither modified nor used as a reference.
    Input columns named like the output columns are overwritten. Empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}")
    matches = _find_matches(select_texts(docs), window_words)
    spans = matches.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    spans = spans.withColumn(
        "spans",
        arrow_udf(
            lambda rows: pa.array(merge_spans_per_row(rows), SPANS_TYPE), SPANS_DDL
        )("spans"),
    )
    remove_spans_udf = arrow_udf(
        _apply_cuts, f"text string, n_words long, n_removed long, spans {SPANS_DDL}"
    ).asNondeterministic()

    def remove_duplicate_spans(df: DataFrame) -> DataFrame:
        df = join_findings(df, spans, *ROW_KEY, extra_bytes=32 * size("spans"))
        return df.withColumn("cut", remove_spans_udf("text", "spans"))

    results = struct(
        coalesce("cut.text", "text").alias("text"),
        "cut.n_words",
        "cut.n_removed",
        "cut.spans",
    )
    return with_results(docs, results, remove_duplicate_spans)


class ReferenceShard:
    """A suffix automaton over one shard's passages (``doc_id``, ``text``), inserted in id order."""

    def __init__(self, passages: pa.Table):
        passages = passages.sort_by("doc_id")
        words = tokenize_whitespace(to_utf8_bytes(passages["text"]))
        self._doc_ids = passages["doc_id"].to_numpy()
        self._vocabulary, word_ids = words.distinct()
        self._automaton = WordAutomaton(
            memoryview(word_ids[start:end]) for start, end in pairwise(words.offsets)
        )

    def maximal_matches(
        self, passages: pa.RecordBatch, window_words: int
    ) -> pa.RecordBatch:
        """Return maximal matches of at least ``window_words`` against smaller ids, as document-relative word spans."""
        words = tokenize_whitespace(to_utf8_bytes(passages["text"]))
        word_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        n_earlier = np.searchsorted(self._doc_ids, passages["doc_id"].to_numpy())
        match_lengths = np.zeros(len(word_ids) + 1, np.int64)
        for (start, end), n_items in zip(pairwise(words.offsets), n_earlier.tolist()):
            match_lengths[start:end] = self._automaton.matching_statistics(
                memoryview(word_ids[start:end]), n_items
            )
        last_positions = np.flatnonzero(
            (match_lengths[:-1] >= window_words)
            & (match_lengths[1:] <= match_lengths[:-1])
        )
        rows = np.searchsorted(words.offsets, last_positions, side="right") - 1
        ends = (
            last_positions
            + 1
            - words.offsets[rows]
            + passages["start"].to_numpy()[rows]
        )
        return pa.record_batch(
            [
                *passages.select(ROW_KEY).take(rows).columns,
                ends - match_lengths[last_positions],
                ends,
            ],
            _MATCHES,
        )


def _find_matches(texts: DataFrame, window_words: int) -> DataFrame:
    passages = materialize(
        find_candidate_passages(texts, window_words).withColumn(
            "passage", xxhash64("text")
        )
    )
    unique_passages = passages.groupBy("passage", "text", "n_words")
    unique_passages = materialize(
        unique_passages.agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
        )
    )
    sources = materialize(find_earlier_sources(unique_passages, window_words))

    reference_keys = (
        unique_passages.filter("doc_id < last_id")
        .select("passage")
        .union(sources.select("source"))
        .distinct()
    )
    reference, metrics = materialize_with_metrics(
        join_measured(unique_passages, reference_keys, "passage", how="inner"),
        n=F.sum("n_words"),
    )
    n_shards = (metrics["n"] or 0) // SHARD_WORDS + 1
    reference = reference.select(
        "doc_id", "n_words", "text", pmod("passage", lit(n_shards)).alias("shard")
    )

    routed = _route_passages(
        passages, unique_passages.select("passage", "doc_id"), sources, n_shards
    )
    loads = materialize(
        routed.groupBy("shard").agg(F.sum("n_words").alias("n_streamed"))
    )
    broadcast_shards = _busiest_shards(loads, reference)
    is_broadcast = col("shard").isin(broadcast_shards)
    matches = _match_broadcast(
        routed.filter(is_broadcast), reference.filter(is_broadcast), window_words
    )
    if len(broadcast_shards) == n_shards:
        return matches
    return matches.union(
        _match_by_shard(
            routed.filter(~is_broadcast),
            reference.filter(~is_broadcast),
            loads,
            window_words,
        )
    )


def _route_passages(
    passages: DataFrame, first_occurrences: DataFrame, sources: DataFrame, n_shards: int
) -> DataFrame:
    """Emit a row per passage and candidate ``shard``: its sources' shards for a first occurrence, otherwise its own."""
    routes = first_occurrences.join(sources, "passage", "left").groupBy(
        "passage", "doc_id"
    )
    routes = routes.agg(collect_set(pmod("source", lit(n_shards))).alias("shards"))
    shards = coalesce("shards", array(pmod("passage", lit(n_shards))))
    routed = join_measured(
        passages, routes, "passage", "doc_id", extra_bytes=8 * size("shards")
    )
    return routed.select(
        *ROW_KEY, "start", "n_words", "text", explode(shards).alias("shard")
    )


def _busiest_shards(loads: DataFrame, reference: DataFrame) -> list[int]:
    """The shards with the most words to stream whose automata cannot exceed `MAX_BROADCAST_AUTOMATA_BYTES` together."""
    max_bytes = F.sum(col("n_words") * _MOST_BYTES_PER_WORD + length("text")).alias(
        "size"
    )
    shard_stats = loads.join(reference.groupBy("shard").agg(max_bytes), "shard")
    top_shards = shard_stats.orderBy(desc("n_streamed"), "shard").take(
        _MOST_BROADCAST_SHARDS
    )
    cumulative_bytes = accumulate(row["size"] for row in top_shards)
    return [
        row["shard"]
        for row, total in zip(top_shards, cumulative_bytes)
        if total <= MAX_BROADCAST_AUTOMATA_BYTES
    ]


def _match_broadcast(
    routed: DataFrame, reference: DataFrame, window_words: int
) -> DataFrame:
    shards = reference.repartition(
        shuffle_partitions(routed.sparkSession), "shard"
    ).groupBy("shard")
    automata = shards.applyInArrow(
        _build_reference_shard, "shard long, automaton binary"
    ).collect()
    broadcast_automata = routed.sparkSession.sparkContext.broadcast(
        {shard: pickle.loads(pickled) for shard, pickled in automata}
    )
    return routed.mapInArrow(
        lambda batches: _stream(broadcast_automata.value, window_words, batches),
        _MATCHES_DDL,
    )


def _match_by_shard(
    routed: DataFrame, reference: DataFrame, loads: DataFrame, window_words: int
) -> DataFrame:
    """Match by cogrouping on shard, with one salt per `STREAMED_WORDS` to limit skew from heavily duplicated passages."""
    skewed_shards = loads.filter(col("n_streamed") > STREAMED_WORDS)
    n_salts = coalesce(ceil(col("n_streamed") / STREAMED_WORDS), lit(1))
    salted_passages = join_measured(routed, skewed_shards, "shard").withColumn(
        "salt", pmod(xxhash64(*ROW_KEY, "start"), n_salts)
    )
    replicated_reference = join_measured(reference, skewed_shards, "shard").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    cogrouped = salted_passages.groupBy("shard", "salt").cogroup(
        replicated_reference.groupBy("shard", "salt")
    )
    return cogrouped.applyInArrow(partial(_match_group, window_words), _MATCHES_DDL)


def _build_reference_shard(reference: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": reference["shard"][:1],
            "automaton": [pickle.dumps(ReferenceShard(reference))],
        }
    )


def _match_group(
    window_words: int, passages: pa.Table, reference: pa.Table
) -> pa.Table:
    shards = {reference["shard"][0].as_py(): ReferenceShard(reference)}
    return pa.Table.from_batches(
        _stream(shards, window_words, iter(passages.to_batches())), _MATCHES
    )


def _stream(
    shards: Mapping[int, ReferenceShard],
    window_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        for shard in chunk["shard"].unique().to_pylist():
            yield shards[shard].maximal_matches(
                chunk.filter(pc.equal(chunk["shard"], shard)), window_words
            )


def _apply_cuts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Count each text's words and remove its spans. Unchanged texts are returned as null to reduce data transfer."""
    results = []
    for chunk in text_chunks([pa.record_batch({"text": texts, "spans": spans})]):
        encoded = to_utf8_bytes(chunk["text"])
        words = tokenize_whitespace(encoded)
        for row, (n_words, row_spans) in enumerate(
            zip(np.diff(words.offsets).tolist(), merge_spans_per_row(chunk["spans"]))
        ):
            deduped_text = (
                remove_spans(encoded[row], row_spans, words, row).decode(
                    errors="replace"
                )
                if row_spans
                else None
            )
            results.append(
                (
                    deduped_text,
                    n_words,
                    sum(end - start for start, end in row_spans),
                    row_spans,
                )
            )
    fields = {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": SPANS_TYPE,
    }
    return pa.array(results, pa.struct(fields))
