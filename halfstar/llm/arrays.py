"""Arrow and NumPy helpers for code that runs inside Spark tasks.

A ragged array is a pair of flat ``values`` and ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

CHUNK_BYTES = 2 << 20

_HASH_BASE = 0xD1342543DE82EF95  # odd, so that it has an inverse modulo 2**64


class Sparse(NamedTuple):
    """Sparse vectors in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def rows(self, start: int, stop: int) -> "Sparse":
        """Return the vectors in ``[start, stop)`` without copying their entries."""
        offsets = self.offsets[start : stop + 1]
        entry_slice = slice(offsets[0], offsets[-1])
        return Sparse(
            self.columns[entry_slice], self.values[entry_slice], offsets - offsets[0]
        )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def row_positions(
    offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat value indices and the lengths of the given rows of a ragged array."""
    starts = offsets[rows]
    lengths = offsets[1:][rows] - starts
    return concat_ranges(starts, lengths), lengths


def top_k_per_row(rows: np.ndarray, k: int, *sort_keys: np.ndarray) -> np.ndarray:
    """Return the indices of the first ``k`` values in each row, ordered by row and then by ascending ``sort_keys``."""
    order = np.lexsort((*reversed(sort_keys), rows))
    rows = rows[order]
    return order[np.arange(len(rows)) - lengths_to_offsets(np.bincount(rows))[rows] < k]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of ``data`` split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed unsigned 64-bit values with the SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RollingHash:
    """Position-independent polynomial hash of spans of ``values``, computed from prefix sums."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(
            len(values), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the unsigned 64-bit hash of each span."""
        return splitmix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total size, excluding each slice's last item, is less than ``limit``."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // limit
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
        )
    ]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, which drives a task's memory usage.

    This also switches the worker's Arrow memory pool to the system allocator, which NumPy uses too. Separate allocators
    cannot reuse each other's freed memory, so each would retain its peak allocation for the lifetime of the worker.
    """
    pa.set_memory_pool(pool := pa.system_memory_pool())
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]
        pool.release_unused()


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one chunk of complete texts at a time.

    The UDF is marked nondeterministic only to stop Spark from evaluating it again for a filter on its result.
    """

    def apply(texts: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch({"text": texts})], chunk_bytes)
        return pa.concat_arrays(
            [func(to_utf8_bytes(chunk["text"])) for chunk in chunks]
        )

    return arrow_udf(apply, return_type).asNondeterministic()(
        col("text").cast("string")
    )
