"""Find hashes shared between documents with a single shuffle of packed arrays.

An occurrence consists of a hash, a document id, and a caller-defined tag that identifies its location. Each task packs
its occurrences by bucket, so Spark shuffles a few large values instead of one row per occurrence. To avoid skew when
many documents share a hash, a task sends only the first document and one other to the hash's primary bucket. The rest
go to a salted bucket, along with a copy of that first document's occurrence.

An occurrence's bucket therefore depends on the other rows in its task. The input must be materialized or sorted, so
that a retried task assigns every occurrence to the same bucket.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.arrays import (
    binary_array,
    splitmix64,
    lengths_to_offsets,
    text_chunks,
    to_utf8_bytes,
)
from halfstar.session import shuffle_partitions

OCCURRENCES_PER_BUCKET = 250_000

_BUCKETS_PER_PARTITION = 8  # Buckets are hash-partitioned, so each partition needs several to balance the load

# Returns the hashes, document ids and tags for a chunk of texts, all as 64-bit integers.
OccurrenceFinder = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_shared_occurrences(
    texts: DataFrame, find: OccurrenceFinder, n_expected: int
) -> DataFrame:
    """Return ``doc_id`` and ``tag`` for each occurrence that shares its hash with another id. May return duplicates."""
    return _compare_by_bucket(
        texts, find, n_expected, _find_shared_in_bucket, "doc_id long, tag long"
    )


def find_earlier_occurrences(
    texts: DataFrame, find: OccurrenceFinder, n_expected: int
) -> DataFrame:
    """Return distinct pairs of an occurrence's ``tag`` and one ``earlier`` tag with the same hash and a smaller id."""
    return _compare_by_bucket(
        texts, find, n_expected, _find_earlier_in_bucket, "tag long, earlier long"
    ).distinct()


def _compare_by_bucket(
    texts: DataFrame,
    find: OccurrenceFinder,
    n_expected: int,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    min_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(texts.sparkSession)
    pack = partial(
        _pack_occurrences, find, max(min_buckets, n_expected // OCCURRENCES_PER_BUCKET)
    )
    return (
        texts.mapInArrow(pack, "bucket long, packed binary")
        .groupBy("bucket")
        .applyInArrow(compare, schema)
    )


def _pack_occurrences(
    find: OccurrenceFinder, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        occurrences, first_idx = _sort_occurrences(np.column_stack(find(chunk)))
        hashes, doc_ids, _ = occurrences.T
        is_later = doc_ids > doc_ids[first_idx]
        needs_salt = is_later & np.roll(is_later, 1)
        primary = np.flatnonzero(~needs_salt)
        salted = np.union1d(np.flatnonzero(needs_salt), first_idx[needs_salt])
        buckets = splitmix64(
            np.append(hashes[primary], ~hashes[salted] ^ doc_ids[first_idx[salted]])
        ) % np.uint64(n_buckets)
        bucketed = occurrences[np.append(primary, salted)[np.argsort(buckets)]]
        buckets, sizes = np.unique(buckets, return_counts=True)
        packed = binary_array(
            bucketed.tobytes(), 3 * bucketed.itemsize * lengths_to_offsets(sizes)
        )
        yield pa.record_batch(
            {"bucket": buckets.astype(np.int64), "packed": packed.cast(pa.binary())}
        )


def _unpack_occurrences(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    occurrences, first_idx = _sort_occurrences(
        np.frombuffer(b"".join(to_utf8_bytes(bucket["packed"])), np.int64).reshape(
            -1, 3
        )
    )
    return occurrences[:, 1], occurrences[:, 2], first_idx


def _sort_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrences sorted by hash and id and, for each, the index of the first occurrence of its hash."""
    occurrences = occurrences[np.lexsort((occurrences[:, 1], occurrences[:, 0]))]
    is_run_start = occurrences[:, 0] != np.roll(occurrences[:, 0], 1)
    return occurrences, np.maximum.accumulate(
        np.arange(len(occurrences)) * is_run_start
    )


def _find_shared_in_bucket(bucket: pa.Table) -> pa.Table:
    doc_ids, tags, first_idx = _unpack_occurrences(bucket)
    is_shared = np.isin(first_idx, first_idx[doc_ids > doc_ids[first_idx]])
    return pa.table({"doc_id": doc_ids[is_shared], "tag": tags[is_shared]})


def _find_earlier_in_bucket(bucket: pa.Table) -> pa.Table:
    doc_ids, tags, first_idx = _unpack_occurrences(bucket)
    is_later = doc_ids > doc_ids[first_idx]
    pairs = pa.table({"tag": tags[is_later], "earlier": tags[first_idx[is_later]]})
    return pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
