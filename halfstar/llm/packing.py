"""Pack documents into training sequences so that similar documents share a context window.

Each document's token counts are feature-hashed into a vector and projected to a few dimensions. Documents are
range-sorted by the Hilbert key of that point, concatenated, and split every ``sequence_length`` tokens. Only the final
sequence can be shorter.

Texts are tokenized once, and their token ids are shuffled once. Shard boundaries come from sorting only the keys and
lengths, and each shard holds a whole number of sequences. The encoded documents are then partitioned into these
equal-sized shards, where they are sorted, split and concatenated into sequences.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_sort,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)

from halfstar.llm.arrays import (
    binary_array,
    list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    text_chunks,
    to_utf8_bytes,
)
from halfstar.llm.corpus import select_texts
from halfstar.llm.hilbert import hilbert_keys
from halfstar.llm.tokens import ENCODED_CHUNK_BYTES, Vocabulary
from halfstar.operators.ranking import add_running_total
from halfstar.session import shuffle_partitions
from halfstar.sources.scratch import materialize_with_metrics

SEQUENCE_LENGTH = 2048
HASHED_FEATURES = 256
DIMENSIONS = 6
BITS_PER_DIMENSION = 10
TOKENS_PER_SHARD = 1 << 23
MAX_SHARDS = 500_000  # Limits the size of the broadcast shard boundaries; past this limit, shards get larger

_ENCODED = (
    "doc_id long, text_hash long, curve_key long, doc_tokens long, packed_ids binary"
)
_LEAST_ID = -(2**63)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack documents into sequences and return one row per document segment.

    A segment holds ``length`` token ``ids``, taken from ``start`` in the document and placed at ``offset`` in
    ``sequence_id``. Every token belongs to exactly one segment, and a long document can span many sequences. A null or
    empty text produces only the end token. All rows are packed, including those with a null or duplicate id. Ties on
    ``curve_key`` are broken by ``doc_id``, so the layout does not depend on partitioning. Extra columns are ignored,
    and empty input produces empty output.
    """
    layout_columns = (
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )
    ids = _unpack_ids(col("packed_ids"), vocabulary.id_type)
    return _pieces(docs, vocabulary, sequence_length).select(
        *layout_columns, ids.alias("ids")
    )


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pad_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Concatenate the segments of `pack_documents` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``ids``, ``doc_ids`` and ``offsets``. A short sequence is padded with
    ``pad_id`` unless its length is a power of two.
    """
    segments = array_sort(collect_list(struct("offset", "doc_id", "packed_ids")))
    sequences = _pieces(docs, vocabulary, sequence_length).groupBy(
        "shard", "sequence_id"
    )
    ids = _unpack_ids(
        aggregate("parts.packed_ids", lit(b""), lambda acc, x: concat(acc, x)),
        vocabulary.id_type,
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    return sequences.agg(
        segments.alias("parts"), F.sum("length").alias("n_tokens")
    ).select(
        "sequence_id",
        "n_tokens",
        concat(ids, array_repeat(lit(pad_id), pad_length.cast("int"))).alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def compute_document_hilbert_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the Hilbert key of each document in a ragged array of token ids. Documents must be non-empty."""
    id_to_feature = (
        splitmix64(np.arange(ids.max(initial=0) + 1)) % HASHED_FEATURES
    ).astype(np.int16)
    flat_indices = offsets_to_row_indices(offsets) * HASHED_FEATURES
    flat_indices += id_to_feature.take(ids)
    counts = np.bincount(
        flat_indices, minlength=(len(offsets) - 1) * HASHED_FEATURES
    ).reshape(-1, HASHED_FEATURES)
    # Square roots of relative frequencies give unit vectors and keep frequent tokens from dominating.
    vectors = np.sqrt(counts / np.diff(offsets)[:, None])
    signs = (splitmix64(np.arange(HASHED_FEATURES * DIMENSIONS)) >> 63).reshape(
        HASHED_FEATURES, DIMENSIONS
    ) * 2.0 - 1
    # Mean-centre the projection so it ignores how uniform a vector is, which mostly reflects document length.
    points = vectors @ (signs - signs.mean(axis=0))
    scaled_points = (1 + np.tanh(points)) / 2
    return hilbert_keys(scaled_points * (2**BITS_PER_DIMENSION - 1), BITS_PER_DIMENSION)


class _ShardBoundaries:
    """The sort key and global token offset of the document in which each shard starts."""

    def __init__(self, encoded: DataFrame, tokens_per_shard: int):
        end_offsets = add_running_total(
            encoded.select("order", "doc_tokens"), ["order"], "doc_tokens", "end"
        )
        first_shard = (
            f"(end - doc_tokens + {tokens_per_shard - 1}) DIV {tokens_per_shard}"
        )
        last_shard = f"(end - 1) DIV {tokens_per_shard}"
        shards = f"explode(sequence({first_shard}, {last_shard})) AS shard"
        boundaries = end_offsets.filter(f"{first_shard} <= {last_shard}").selectExpr(
            "order", "end - doc_tokens AS position", shards
        )
        boundaries = boundaries.toArrow().sort_by("shard")
        self._keys = _to_sortable_bytes(boundaries["order"].combine_chunks())
        self._positions = boundaries["position"].to_numpy()

    def shards_of(self, order: pa.Array) -> pa.Array:
        """Return the shards each document may overlap, with the token offset of each shard's first document."""
        keys = _to_sortable_bytes(order)
        first_shards = np.maximum(np.searchsorted(self._keys, keys, side="left") - 1, 0)
        counts = np.searchsorted(self._keys, keys, side="right") - first_shards
        shards = concat_ranges(first_shards, counts)
        assignments = pa.StructArray.from_arrays(
            [shards.astype(np.int32), self._positions[shards]], ["shard", "origin"]
        )
        return list_array(assignments, lengths_to_offsets(counts))


def _pieces(docs: DataFrame, vocabulary: Vocabulary, sequence_length: int) -> DataFrame:
    """Split documents into segments with their ``packed_ids``, using one partition per ``shard``."""
    encoded = select_texts(docs).mapInArrow(partial(_encode, vocabulary), _ENCODED)
    sort_keys = (
        "curve_key",
        coalesce("doc_id", lit(_LEAST_ID)),
        "text_hash",
        monotonically_increasing_id(),
    )
    encoded, metrics = materialize_with_metrics(
        encoded.withColumn("order", struct(*sort_keys)), n_tokens=F.sum("doc_tokens")
    )
    n_tokens = metrics["n_tokens"] or 1
    n_shards = min(
        max(n_tokens // TOKENS_PER_SHARD, shuffle_partitions(docs.sparkSession)),
        MAX_SHARDS,
    )
    sequences_per_shard = -(-n_tokens // (n_shards * sequence_length))
    boundaries = docs.sparkSession.sparkContext.broadcast(
        _ShardBoundaries(encoded, sequences_per_shard * sequence_length)
    )
    assign_shards = arrow_udf(
        lambda order: boundaries.value.shards_of(order),
        "array<struct<shard: int, origin: long>>",
    )
    sharded = encoded.select(
        "*", inline(assign_shards.asNondeterministic()("order"))
    ).repartitionById(n_shards, "shard")

    running_window = (
        Window.partitionBy("shard")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_position = sharded.withColumn(
        "position",
        col("origin") + F.sum("doc_tokens").over(running_window) - col("doc_tokens"),
    )
    sequence_ids = f"sequence(position DIV {sequence_length}, (position + doc_tokens - 1) DIV {sequence_length})"
    segments = with_position.selectExpr("*", f"explode({sequence_ids}) AS sequence_id")
    sequence_start = col("sequence_id") * sequence_length - col("position")
    id_bytes = vocabulary.id_type.itemsize
    start = greatest(sequence_start, lit(0))
    length = least(sequence_start + sequence_length, "doc_tokens") - start
    packed = substring(
        "packed_ids",
        (start * id_bytes + 1).cast("int"),
        (length * id_bytes).cast("int"),
    )
    return segments.filter(
        f"sequence_id DIV {sequences_per_shard} = shard"
    ).withColumns(
        {
            "start": start,
            "length": length,
            "offset": start - sequence_start,
            "packed_ids": packed,
        }
    )


def _to_sortable_bytes(order: pa.StructArray) -> np.ndarray:
    """Encode structs of signed integers as order-preserving byte strings."""
    fields = (
        np.column_stack([field.to_numpy() for field in order.flatten()]) ^ _LEAST_ID
    )
    return fields.astype(">i8").view(f"S{8 * order.type.num_fields}").ravel()


def _encode(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, ENCODED_CHUNK_BYTES):
        ids, offsets = vocabulary.encode(to_utf8_bytes(chunk["text"]))
        packed = binary_array(
            ids.astype(vocabulary.id_type).tobytes(),
            offsets * vocabulary.id_type.itemsize,
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "curve_key": compute_document_hilbert_keys(ids, offsets),
                "doc_tokens": np.diff(offsets),
                "packed_ids": packed.cast(pa.binary()),
            }
        )


def _unpack_ids(packed_ids: Column, id_type: np.dtype) -> Column:
    def unpack(packed: pa.Array) -> pa.Array:
        buffers = to_utf8_bytes(packed)
        offsets = (
            lengths_to_offsets([len(buffer) for buffer in buffers]) // id_type.itemsize
        )
        return list_array(
            np.frombuffer(b"".join(buffers), id_type).astype(np.int32), offsets
        )

    return arrow_udf(unpack, "array<int>")(packed_ids)
