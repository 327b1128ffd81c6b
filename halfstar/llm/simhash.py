"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016).

Each of ``2 ** (radius + 1) - 1`` hash tables keys a fingerprint by about half of its bits. For any ``radius`` differing
bits, at least one mask excludes them all, so there are no false negatives. Only distinct fingerprints are bucketed,
and each task emits just enough edges to connect its components, so exact duplicates never expand into pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from halfstar.llm.arrays import (
    map_texts,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from halfstar.llm.components import (
    connected_components,
    find_local_roots,
    label_components,
)
from halfstar.llm.corpus import (
    ROW_KEY,
    join_findings,
    join_measured,
    select_texts,
    with_results,
)
from halfstar.operators.joins import join_on
from halfstar.sources.scratch import materialize

SHINGLE_WORDS = 4
RADIUS = 4
SHINGLE_SEED = 42
BLOCK_FINGERPRINTS = 1000

_CENSUS_FRACTION = 0.05
_TILE = ("bucket", "low_block", "high_block")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are linked. ``component_id`` is the smallest ``doc_id`` in the
    connected component, and is null only if all of its ids are null. Null texts and texts without words get fingerprint
    zero and are linked as usual. Long texts are not truncated, and a bit set in exactly half the shingle hashes is 0.
    Duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    groups = _assign_groups(docs, shingle_words, radius)
    return groups.select(
        *ROW_KEY, "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each of the `near_duplicate_groups`.

    Null ids sort last, and ties are broken by text hash. If rows match on both, an arbitrary one is kept.
    All input columns are preserved, regardless of their names.
    """
    is_leader = col("doc_id").eqNullSafe(col("leader.doc_id")) & (
        col("text_hash") == col("leader.text_hash")
    )
    duplicates = (
        _assign_groups(docs, shingle_words, radius)
        .filter("group_size > 1")
        .groupBy(*ROW_KEY)
    )
    duplicates = duplicates.agg(
        bool_or(is_leader).alias("leads"), count("*").alias("n")
    ).filter("NOT leads OR n > 1")
    duplicates = materialize(duplicates)

    def deduplicate(df: DataFrame) -> DataFrame:
        flagged = join_findings(df, duplicates, *ROW_KEY)
        unique_rows = flagged.filter("leads IS NULL")
        if duplicates.filter("leads").isEmpty():
            return unique_rows
        return unique_rows.unionByName(
            flagged.filter("leads").dropDuplicates(list(ROW_KEY))
        )

    return with_results(docs, struct(), deduplicate)


def compute_fingerprints(
    texts: list[bytes], shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in the XXH64 of more than half the word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` forms one shingle.
    """
    normalized = [
        b" ".join(words) + b" " if (words := text.lower().split()) else b""
        for text in texts
    ]
    data = b"".join(normalized)
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    starts = np.append(0, ends + 1)
    word_offsets = np.searchsorted(
        ends, lengths_to_offsets([len(text) for text in normalized])
    )
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    offsets = lengths_to_offsets(n_shingles)
    first_idx = concat_ranges(word_offsets[:-1], n_shingles)
    last_idx = (
        first_idx
        + np.minimum(n_words, shingle_words)[offsets_to_row_indices(offsets)]
        - 1
    )
    shingles = map(
        data.__getitem__,
        map(slice, memoryview(starts[first_idx]), memoryview(ends[last_idx])),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", len(first_idx)
    )
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    votes = [
        np.unpackbits(hash_bytes[a:b]).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        for a, b in pairwise(offsets)
    ]
    return np.packbits(np.reshape(votes, (-1, 64)) > n_shingles[:, None] // 2).view(
        "<i8"
    )


def covering_masks(radius: int) -> list[int]:
    """Return signed 64-bit masks such that, for any ``radius`` bit positions, at least one mask is zero at all of them.

    Each position is assigned a non-zero vector of ``radius + 1`` bits, and mask ``v`` keeps the positions whose vector
    has an odd dot product with ``v``. Any ``radius`` vectors are all orthogonal to some non-zero ``v``.
    """
    n_masks = 2 ** (radius + 1) - 1
    vectors = np.resize(np.random.default_rng(0).permutation(n_masks) + 1, 64)
    mask_bits = np.bitwise_count(np.arange(1, n_masks + 1)[:, None] & vectors) % 2
    return np.packbits(mask_bits).view("<i8").tolist()


def link_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all ``fingerprint`` pairs within ``radius``.

    Skewed buckets, larger than `BLOCK_FINGERPRINTS`, are detected by sampling and split into blocks. Each block pair
    is compared as a separate tile, so a skewed bucket is spread across tasks and still searched exhaustively.
    """
    key_exprs = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in covering_masks(radius)
    )
    bucket_exprs = ("fingerprint", f"explode(array({key_exprs})) AS bucket")
    sampled_buckets = (
        distinct.sample(_CENSUS_FRACTION, seed=0)
        .selectExpr(*bucket_exprs)
        .groupBy("bucket")
    )
    n_blocks = ceil(count("*") / (_CENSUS_FRACTION * BLOCK_FINGERPRINTS)).cast("int")
    skewed_buckets = sampled_buckets.agg(n_blocks.alias("n_blocks")).filter(
        "n_blocks > 1"
    )
    tiles = (
        join_measured(distinct.selectExpr(*bucket_exprs), skewed_buckets, "bucket")
        .fillna({"n_blocks": 1})
        .selectExpr("*", "int(pmod(xxhash64(fingerprint), n_blocks)) AS own")
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS other")
        .selectExpr(
            "bucket",
            "least(own, other) AS low_block",
            "greatest(own, other) AS high_block",
            "fingerprint",
        )
    )
    return (
        tiles.repartition(*_TILE)
        .sortWithinPartitions(*_TILE)
        .mapInArrow(partial(_find_edges, radius), "a long, b long")
    )


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's key and fingerprint, with the key of its group's ``leader`` and the ``group_size`` in rows."""
    fingerprint = map_texts(
        lambda texts: pa.array(compute_fingerprints(texts, shingle_words)), "long"
    )
    hashed = materialize(
        select_texts(docs).select(*ROW_KEY, fingerprint.alias("fingerprint"))
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *ROW_KEY)
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(sort_key).alias("leader"), count("*").alias("n")
        )
    )
    roots = connected_components(
        link_fingerprints(distinct.select("fingerprint"), radius)
    )
    duplicates = join_on(
        distinct, roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    duplicates = duplicates.filter("root IS NOT NULL OR n > 1").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    duplicates = materialize(duplicates)
    leaders = duplicates.groupBy("root").agg(
        F.min("leader").alias("leader"), F.sum("n").alias("group_size")
    )
    members = join_measured(duplicates.select("fingerprint", "root"), leaders, "root")
    return join_measured(hashed, members, "fingerprint").withColumns(
        {
            "leader": coalesce("leader", sort_key),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _find_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile_ids, fingerprints in _iter_complete_tiles(batches):
        roots = _roots_within_tiles(tile_ids, fingerprints.view(np.uint64), radius)
        non_root_idx = np.flatnonzero(roots != np.arange(len(roots)))
        nodes, node_roots = find_local_roots(
            fingerprints[non_root_idx], fingerprints[roots[non_root_idx]]
        )
        yield pa.record_batch(
            {"a": node_roots[nodes != node_roots], "b": nodes[nodes != node_roots]}
        )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield tile ids and fingerprints from sorted batches, buffering the last tile in case it spans batches."""
    pending = np.empty((0, len(_TILE) + 1), np.int64)
    for batch in batches:
        rows = np.vstack(
            [pending, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        tile_ids = np.append(
            0, np.cumsum((rows[1:, :-1] != rows[:-1, :-1]).any(axis=1))
        )
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield tile_ids[:last_tile_start], rows[:last_tile_start, -1].copy()
        pending = rows[last_tile_start:]
    yield np.zeros(len(pending), np.int64), pending[:, -1].copy()


def _roots_within_tiles(
    tile_ids: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Find component roots by comparing rows at increasing offsets until each tile is exhausted or connected."""
    roots = active = np.arange(len(tile_ids))
    tile_start = np.searchsorted(tile_ids, tile_ids)
    tile_end = np.searchsorted(tile_ids, tile_ids, side="right")
    for offset in range(1, len(tile_ids)):
        if not len(active := active[active + offset < tile_end[active]]):
            break
        matches = active[
            np.bitwise_count(fingerprints[active] ^ fingerprints[active + offset])
            <= radius
        ]
        if len(matches := matches[roots[matches] != roots[matches + offset]]):
            roots = label_components(
                len(tile_ids), roots[matches], roots[matches + offset]
            )[roots]
            active = active[
                np.bincount(tile_ids, roots != tile_start)[tile_ids[active]] > 0
            ]
    return roots
