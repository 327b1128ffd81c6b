"""Bloom filters: a single filter for membership tests, or a seen-once/seen-twice pair for duplicate detection.

The filters are blocked: all bits of a hash fall in one 64-bit word (Putze, Sanders and Singler, 2007). A filter can
therefore be represented either as an array, for in-memory probing, or as a table of words, for probing with a join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_or, length

from halfstar.llm.arrays import (
    binary_array,
    splitmix64,
    lengths_to_offsets,
    to_utf8_bytes,
)
from halfstar.sources.scratch import materialize

MAX_BROADCAST_WORDS = 1 << 22

_WORKING_WORDS = 1 << 21
_HASHES_PER_WORD = 4
_BITS_PER_HASH = 5


class BloomLayout(NamedTuple):
    """``n_shards`` shards of ``n_words`` (a power of two). A hash's high bits select the shard, its low bits the word."""

    n_shards: int
    n_words: int

    @property
    def n_bytes(self) -> int:
        """Total filter size in bytes."""
        return 8 * self.n_shards * self.n_words

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bit mask for each unsigned 64-bit hash."""
        mixed_hashes = splitmix64(hashes)
        masks = np.bitwise_or.reduce(
            [
                np.uint64(1) << (mixed_hashes >> 6 * k & 63)
                for k in range(_BITS_PER_HASH)
            ]
        )
        word_indices = _get_shard_ids(hashes, self.n_shards) * self.n_words + (
            hashes % self.n_words
        ).astype(np.int64)
        return word_indices, masks.view(np.int64)

    def holds(self, words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership in ``words``. False positives are possible, false negatives are not."""
        word_indices, masks = self.locate(hashes)
        return words[word_indices] & masks == masks


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """Materialized shards of a Bloom filter containing every hash that occurred more than once."""

    shards: DataFrame
    layout: BloomLayout

    def collect(self) -> np.ndarray:
        """Collect the filter to the driver as an array of words, using ``layout.n_bytes`` of memory."""
        words = np.zeros(self.layout, np.int64)
        for shard, filter_bytes in self.shards.collect():
            words[shard] = _expand_filter(filter_bytes, self.layout.n_words)
        return words.ravel()

    def table(self) -> DataFrame:
        """Return one row per non-zero word, with its index (``word``) and bit mask (``held``)."""
        return self.shards.mapInArrow(
            partial(_explode_filter_words, self.layout.n_words), "word long, held long"
        )


def build_filter_words(masks_df: DataFrame, layout: BloomLayout) -> np.ndarray:
    """Build a single-shard filter's word array from rows of word index (``word``) and bit mask (``bits``)."""
    combined_masks = (
        masks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(layout.n_words, np.int64)
    words[combined_masks["word"].to_numpy()] = combined_masks["bits"].to_numpy()
    return words


def build_bloom_predicate(
    hashes: DataFrame, n_hashes: int
) -> Callable[[Column], Column]:
    """Build a predicate that matches every value in the single column of ``hashes``, plus some false positives.

    The filter is capped at `MAX_BROADCAST_WORDS`, so the false positive rate climbs beyond about 50 million hashes.
    """
    layout = BloomLayout(
        1, min(MAX_BROADCAST_WORDS, 1 << (n_hashes // _HASHES_PER_WORD).bit_length())
    )

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*layout.locate(batch[0].to_numpy().view(np.uint64))], ["word", "bits"]
            )

    masks_df = hashes.mapInArrow(compute_masks, "word long, bits long")
    broadcast_words = hashes.sparkSession.sparkContext.broadcast(
        build_filter_words(masks_df, layout)
    )

    def might_contain(probe_hashes: pa.Array) -> pa.Array:
        return pa.array(
            layout.holds(broadcast_words.value, probe_hashes.to_numpy().view(np.uint64))
        )

    return arrow_udf(might_contain, "boolean")


def pack_hashes_by_shard(hashes: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Pack a task's ``hashes`` into one row per ``shard``, emitting each hash at most twice however often it occurs."""
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    capped_hashes = np.repeat(unique_hashes, np.minimum(counts, 2))
    shards, sizes = np.unique(
        _get_shard_ids(capped_hashes, n_shards), return_counts=True
    )
    packed = binary_array(
        capped_hashes.tobytes(), capped_hashes.itemsize * lengths_to_offsets(sizes)
    )
    return pa.record_batch({"shard": shards, "hashes": packed.cast(pa.binary())})


def build_duplicate_filter(
    packed_hashes: DataFrame, n_shards: int
) -> DuplicateBloomFilter:
    """Build a duplicate filter from `pack_hashes_by_shard` output. Each shard's seen-once filter is task-local."""
    shards = materialize(
        packed_hashes.groupBy("shard").applyInArrow(
            _build_shard_filter, "shard long, words binary"
        )
    )
    max_shard_bytes = shards.agg(F.max(length("words"))).first()[0] or 8
    return DuplicateBloomFilter(shards, BloomLayout(n_shards, max_shard_bytes // 8))


def _build_shard_filter(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one shard's seen-twice filter, then shrink it by OR-folding to fit the number of duplicates found."""
    layout = BloomLayout(1, _WORKING_WORDS)
    n_duplicates = 0
    seen_once, seen_twice = np.zeros((2, _WORKING_WORDS), np.int64)
    for batch in batches:
        hashes, counts = np.unique(
            np.frombuffer(b"".join(to_utf8_bytes(batch["hashes"])), np.uint64),
            return_counts=True,
        )
        duplicates = hashes[layout.holds(seen_once, hashes) | (counts > 1)]
        n_duplicates += int(np.count_nonzero(~layout.holds(seen_twice, duplicates)))
        np.bitwise_or.at(seen_twice, *layout.locate(duplicates))
        np.bitwise_or.at(seen_once, *layout.locate(hashes))
    n_words = min(_WORKING_WORDS, 1 << (n_duplicates // _HASHES_PER_WORD).bit_length())
    folded = np.bitwise_or.reduce(seen_twice.reshape(-1, n_words))
    yield pa.record_batch({"shard": [key[0].as_py()], "words": [folded.tobytes()]})


def _explode_filter_words(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, filter_bytes in zip(
            batch["shard"].to_pylist(), to_utf8_bytes(batch["words"])
        ):
            words = _expand_filter(filter_bytes, n_words)
            yield pa.record_batch(
                {
                    "word": shard * n_words + np.flatnonzero(words),
                    "held": words[words != 0],
                }
            )


def _expand_filter(filter_bytes: bytes, n_words: int) -> np.ndarray:
    """Expand a serialized filter to ``n_words`` by tiling its words, which preserves membership."""
    return np.resize(np.frombuffer(filter_bytes, np.int64), n_words)


def _get_shard_ids(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)
