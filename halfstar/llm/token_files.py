"""Read and write token ids as ORC files sorted by ascending ``doc_id``.

Folder layout::

    ids/part-*.orc   one row per document: doc_id, shard, shard_offset, n_tokens, ids
    shards/          each file's start offset in the global token stream; written last, so it marks the folder complete

ORC stores the ids of a stripe as one run-length encoded integer stream. Stripes can be read independently, so one
file can be split across many tasks. Each stripe has a row index with min/max statistics and a Bloom filter on
``doc_id`` for every thousand documents, so predicate pushdown on ``doc_id`` skips files, stripes and row groups.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from halfstar.llm.arrays import list_array, text_chunks, to_utf8_bytes
from halfstar.llm.corpus import compute_shard_offsets, select_texts
from halfstar.llm.tokens import ENCODED_CHUNK_BYTES, Vocabulary
from halfstar.operators.joins import broadcast_if_small

STRIPE_BYTES = 32 << 20
ROW_INDEX_STRIDE = 1000

_ENCODED_DDL = "doc_id long, shard_offset long, n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize every document and write the ids to a new ``folder``, using a single range shuffle.

    Null or empty texts encode to just the end-of-document id; very long texts are encoded in full, into one row. All
    rows are written, including duplicates. Null ids sort first, and rows with the same id are ordered by text hash.
    Other columns are ignored, regardless of name. Empty input produces a folder that reads back as empty.
    """
    # Including the input partition id lets the range shuffle split even a very large group of identical rows.
    texts = select_texts(docs).withColumn("origin", spark_partition_id())
    sorted_texts = texts.repartitionByRange(
        "doc_id", "text_hash", "origin"
    ).sortWithinPartitions("doc_id", "text_hash")
    encoded = sorted_texts.select("doc_id", "text").mapInArrow(
        partial(_encode, vocabulary), _ENCODED_DDL
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",  # enables RLE v2 for integers
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded.withColumn("shard", spark_partition_id()).write.options(**options).orc(
        f"{folder}/ids"
    )
    compute_shard_offsets(_stored(docs.sparkSession, folder), "n_tokens").coalesce(
        1
    ).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader.
    """
    shards = spark.read.parquet(f"{folder}/shards")
    encoded = _stored(spark, folder).join(
        broadcast_if_small(shards, shards.count()), "shard"
    )
    return encoded.select(
        "doc_id",
        (col("shard_start") + col("shard_offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_DDL}, shard int").orc(f"{folder}/ids")


def _encode(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_offset = 0
    for chunk in text_chunks(batches, ENCODED_CHUNK_BYTES):
        ids, offsets = vocabulary.encode(to_utf8_bytes(chunk["text"]))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "shard_offset": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": list_array(ids, offsets),
            }
        )
        shard_offset += len(ids)
