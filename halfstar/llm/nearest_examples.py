"""Find each text's nearest labelled examples by exact TF-IDF cosine similarity over the full example vocabulary.

Examples are split by estimated size into shards that use at most `SHARD_BYTES` on a worker, and a fraction of that on
the driver, which holds one at a time. Each shard is broadcast and searched in one pass over the texts, and the
per-shard top-k results are merged. The common single-shard case does not shuffle the texts. Results do not depend on
the number of shards.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from halfstar.llm.arrays import (
    Sparse,
    list_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_row_indices,
    slices_by_size,
    text_chunks,
    to_utf8_bytes,
)
from halfstar.llm.block_max import BlockMaxIndex, FactoredVectors
from halfstar.llm.corpus import ROW_KEY, join_measured
from halfstar.llm.term_relevance import compute_term_relevance
from halfstar.llm.terms import ANY_WORD, TermSpace, count_all_terms
from halfstar.sources.scratch import materialize

SHARD_BYTES = 384 << 20

_CHUNK_BYTES = 512 << 10  # Small enough for the working arrays to be reused
_EXAMPLES_PER_BAND = 1024
_EXAMPLE_BYTES = 5200
_WEIGHT_BYTES = 10  # Per term in an example
_TERM_BYTES = 60  # Per vocabulary term
_VECTORS = "doc_id long, toxic_share double, n_labels long, norm double, heaviest long, n_terms long, packed binary"
_FOUND = "squares double, best array<struct<remoteness: double, doc_id: long, toxic_share: double, n_labels: long>>"


@dataclass(frozen=True)
class ExampleIndex:
    """Nearest-neighbour index of labelled examples, stored as broadcast ``shards``."""

    shards: tuple[Broadcast, ...]

    @classmethod
    def build(cls, examples: DataFrame, texts: DataFrame) -> "ExampleIndex":
        """Index materialized ``examples``, using document frequencies computed over all ``texts``.

        ``examples`` needs a zero-based ``number``, ``doc_id``, ``text``, ``n_labels`` and ``toxic_share`` (the
        fraction of labels that are toxic).
        """
        vocabulary, n_terms = compute_term_relevance(examples)
        shard_ranges = _plan_shard_ranges(examples, n_terms)
        if len(shard_ranges) == 1:
            return cls(
                (
                    _build_shard(
                        examples,
                        vocabulary.withColumn("is_owned", lit(True)),
                        texts,
                        is_first=True,
                    ),
                )
            )
        shards = []
        seen_terms = vocabulary.select("term").limit(0)
        for shard_range in shard_ranges:
            shard_examples = examples.filter(
                col("number").between(shard_range.start, shard_range.stop - 1)
            )
            shard_terms = materialize(
                shard_examples.mapInArrow(_extract_terms, "term long").distinct()
            )
            shard_vocab = vocabulary.join(shard_terms, "term").join(
                seen_terms.distinct().selectExpr("*", "1 AS met"), "term", "left"
            )
            shards.append(
                _build_shard(
                    shard_examples,
                    shard_vocab.withColumn("is_owned", isnull("met")),
                    texts,
                    not shards,
                )
            )
            seen_terms = seen_terms.union(shard_terms)
        return cls(tuple(shards))

    def with_nearest(self, texts: DataFrame, k: int) -> DataFrame:
        """Add ``nearest``: each text's top ``k`` examples by ``cosine`` similarity, with ties broken by smaller id."""
        *other_shards, last_shard = self.shards
        previous_results = None
        for shard in other_shards:
            shard_results = texts.select(
                *ROW_KEY, _search_shard(shard, k).alias("found")
            ).dropDuplicates(ROW_KEY)
            previous_results = materialize(
                _merge_shard_results(
                    shard_results, previous_results, k
                ).withColumnRenamed("found", "earlier")
            )
        results = _merge_shard_results(
            texts.withColumn("found", _search_shard(last_shard, k)), previous_results, k
        )
        cosine = "least(-e.remoteness / sqrt(found.squares), 1) AS cosine"
        nearest = expr(
            f"transform(found.best, e -> struct(e.doc_id, {cosine}, e.toxic_share, e.n_labels))"
        )
        return results.withColumn("nearest", nearest).drop("found")


@dataclass(frozen=True)
class _Shard:
    """A subset of ``examples`` and its vocabulary. Workers build the index lazily from much smaller compressed counts.

    A text's squared norm is summed across shards. To avoid double counting, each term contributes only in the first
    shard that contains it.
    """

    space: TermSpace
    is_owned: np.ndarray
    examples: pa.Table

    def search(self, texts: list[bytes], k: int) -> pa.Array:
        queries = self.space.weights(self.space.counts(texts))
        example_indices, dot_products, offsets = self._index.nearest(queries, k)
        labels = self.examples.select(["doc_id", "toxic_share", "n_labels"]).take(
            example_indices
        )
        fields = [
            pa.array(-dot_products),
            *(column.combine_chunks() for column in labels.columns),
        ]
        top_k = list_array(
            pa.StructArray.from_arrays(fields, ["remoteness", *labels.column_names]),
            offsets,
        )
        owned_weights = queries._replace(
            values=queries.values * self.is_owned.take(queries.columns)
        )
        return pa.StructArray.from_arrays(
            [pa.array(_squared_norms(owned_weights)), top_k], ["squares", "best"]
        )

    @cached_property
    def _index(self) -> BlockMaxIndex:
        return BlockMaxIndex(self._vectors(), self.examples["doc_id"].to_numpy())

    def _vectors(self) -> FactoredVectors:
        """Return the examples' L2-normalized `TermSpace.weights`. Only an example with no words has a norm below 1."""
        offsets = lengths_to_offsets(self.examples["n_terms"].to_numpy())
        terms = np.empty(offsets[-1], np.int32)
        counts = np.ones(offsets[-1] + 1, np.int32)
        for (start, end), packed in zip(pairwise(offsets), self.examples["packed"]):
            terms[start:end], counts[start:end] = _decompress_counts(packed.as_py())
        distinct_counts = pa.array(counts).unique().to_numpy()
        count_to_code = np.zeros(
            distinct_counts.max() + 1, np.min_scalar_type(len(distinct_counts))
        )
        count_to_code[distinct_counts] = np.arange(len(distinct_counts))
        n_words = counts[offsets[:-1]]
        norms = np.sqrt(n_words) * np.maximum(self.examples["norm"].to_numpy(), 1)
        codes = Sparse(terms, count_to_code[counts[:-1]], offsets)
        return FactoredVectors(
            codes, np.sqrt(distinct_counts), self.space.scale, 1 / norms
        )


def _plan_shard_ranges(examples: DataFrame, n_terms: int) -> list[slice]:
    """Split example numbers into shard-sized ranges, assuming the worst-case vocabulary size for each.

    The last example in a range may push it over `SHARD_BYTES`.
    """
    term_count = map_texts(
        lambda texts: pa.array(np.diff(count_all_terms(texts)[1].offsets)), "long"
    )
    term_counts = (
        examples.select("number", term_count.alias("size"))
        .toArrow()
        .sort_by("number")["size"]
        .to_numpy()
    )
    example_bytes = _EXAMPLE_BYTES + term_counts * _WEIGHT_BYTES
    if n_terms * _TERM_BYTES <= SHARD_BYTES // 2:
        return slices_by_size(example_bytes, SHARD_BYTES - n_terms * _TERM_BYTES)
    return slices_by_size(example_bytes + term_counts * _TERM_BYTES, SHARD_BYTES)


def _build_shard(
    examples: DataFrame, vocabulary: DataFrame, texts: DataFrame, is_first: bool
) -> Broadcast:
    """Build and broadcast one shard.

    To speed up search, terms are numbered by descending frequency, and examples are grouped into blocks by norm and
    top-weighted term.
    """
    sc = examples.sparkSession.sparkContext
    vocab_table = vocabulary.select("term", "relevance", "is_owned", "count").toArrow()
    order = np.lexsort(
        (vocab_table["term"].to_numpy(), -vocab_table["count"].to_numpy())
    )
    wildcard_row = {"term": ANY_WORD, "relevance": 1.0, "is_owned": is_first}
    terms, relevance, is_owned = (
        np.append(value, vocab_table[name].to_numpy()[order])
        for name, value in wildcard_row.items()
    )

    count_docs = partial(
        _document_frequencies, sc.broadcast(TermSpace(terms, relevance))
    )
    doc_counts = (
        texts.select("text")
        .mapInArrow(count_docs, "term int, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    frequencies = np.bincount(
        doc_counts[0].to_numpy(), doc_counts[1].to_numpy(), len(terms)
    )
    space = TermSpace(
        terms, relevance * (1 + np.log((1 + texts.count()) / (1 + frequencies)))
    )
    vectors = examples.mapInArrow(
        partial(_vectorize, sc.broadcast(space)), _VECTORS
    ).toArrow()
    norm_bands = vectors["norm"].to_numpy().argsort().argsort() // _EXAMPLES_PER_BAND
    return sc.broadcast(
        _Shard(
            space,
            is_owned,
            vectors.take(np.lexsort((vectors["heaviest"].to_numpy(), norm_bands))),
        )
    )


def _search_shard(shard: Broadcast, k: int) -> Column:
    return map_texts(lambda texts: shard.value.search(texts, k), _FOUND, _CHUNK_BYTES)


def _merge_shard_results(
    results: DataFrame, earlier: DataFrame | None, k: int
) -> DataFrame:
    """Merge the results of ``earlier`` shards into ``found``, summing squared norms and keeping the top ``k``."""
    if earlier is None:
        return results
    top_k = f"slice(sort_array(concat(earlier.best, found.best)), 1, {k}) AS best"
    merged = expr(f"struct(earlier.squares + found.squares AS squares, {top_k})")
    return (
        join_measured(results, earlier, *ROW_KEY, extra_bytes=48 * k)
        .withColumn("found", merged)
        .drop("earlier")
    )


def _extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        yield pa.record_batch(
            {"term": count_all_terms(to_utf8_bytes(chunk["text"]))[0]}
        )


def _document_frequencies(
    space: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    frequencies = np.zeros(len(space.value.terms), np.int64)
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        np.add.at(
            frequencies, space.value.counts(to_utf8_bytes(chunk["text"])).columns, 1
        )
    yield pa.record_batch(
        {
            "term": np.flatnonzero(frequencies).astype(np.int32),
            "n": frequencies[frequencies > 0],
        }
    )


def _vectorize(
    space: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        counts = space.value.counts(to_utf8_bytes(chunk["text"]))
        weights = space.value.weights(counts)
        vectors = {
            "norm": np.sqrt(_squared_norms(weights)),
            "heaviest": [
                _top_weighted_term(weights.rows(row, row + 1))
                for row in range(len(chunk))
            ],
            "n_terms": np.diff(counts.offsets),
            "packed": [
                _compress_counts(counts.rows(row, row + 1)) for row in range(len(chunk))
            ],
        }
        yield pa.record_batch(
            {name: chunk[name] for name in ("doc_id", "toxic_share", "n_labels")}
            | vectors
        )


def _top_weighted_term(vector: Sparse) -> int:
    return (
        int(vector.columns[1:][vector.values[1:].argmax()])
        if len(vector.columns) > 1
        else ANY_WORD
    )


def _squared_norms(vectors: Sparse) -> np.ndarray:
    return np.bincount(
        offsets_to_row_indices(vectors.offsets),
        np.square(vectors.values),
        len(vectors.offsets) - 1,
    ).astype(float)


def _compress_counts(counts: Sparse) -> bytes:
    return zlib.compress(
        np.array([np.diff(counts.columns, prepend=0), counts.values], "<i4").tobytes(),
        level=1,
    )


def _decompress_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = np.frombuffer(zlib.decompress(packed), "<i4").reshape(2, -1)
    return deltas.cumsum(), counts
