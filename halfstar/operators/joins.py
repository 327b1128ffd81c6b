"""Skew-aware joins from ratings to lookup tables of movies, users or factor levels.

Broadcasts are never forced on a table that grows with the data: Spark broadcasts it automatically while it is small.
For larger tables, hot keys in the ratings are detected by sampling and salted to balance the load across tasks.
Adaptive query execution (AQE) remains a fallback. It is not enough on its own because it detects skew from compressed
partition sizes, which hide large groups of identical rows.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, lit, xxhash64

from halfstar.session import shuffle_partitions
from halfstar.sources.scratch import materialize

logger = logging.getLogger(__name__)

MAX_BROADCAST_ROWS = 500_000
MAX_COMMON_KEYS = 250_000
CENSUS_FRACTION = 0.01
NULL_KEY_SENTINEL = -(2**63)  # replaces null in integer join keys

_MIN_SAMPLE_COUNT = (
    30  # below this count, a key's estimated frequency is mostly sampling noise
)
_SALTS_PER_PARTITION = 4  # salts are hash-partitioned, so several per partition are needed to balance the load

_hot_key_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[Sequence[str], int], list[int]]
] = WeakKeyDictionary()
_size_estimate_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_broadcast_hinted: WeakSet[DataFrame] = WeakSet()


def lookup(
    df: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``table`` to ``df`` on ``keys`` with null-safe equality, salting hot keys when needed.

    ``how`` is ``"left"`` or ``"inner"``. If ``df`` is expensive to compute, pass a materialized DataFrame with a
    similar key distribution as ``census`` to sample for hot keys instead. The detected keys never affect the result.
    """
    census = df if census is None else census
    if not (fits_broadcast(table) or fits_broadcast(census)) and (
        hot_key_hashes := _find_hot_keys(census, keys)
    ):
        return join_on(
            *_salt_hot_keys(df, table, keys, hot_key_hashes), *keys, "_salt", how=how
        ).drop("_salt")
    return join_on(df, table, *keys, how=how)


def lookup_each(
    df: DataFrame,
    tables: Iterable[tuple[str, DataFrame]],
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply `lookup` to each ``(key, table)`` pair in order. A join key may come from an earlier table."""
    census = df if census is None else census
    joined = df
    for key, table in tables:
        joined = lookup(
            joined, table, key, census=census if key in census.columns else None
        )
    return joined


def lookup_with_key_counts(
    df: DataFrame, table: DataFrame, key: str, row_count: Column
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Run a two-stage `lookup` on a materialized ``table`` with one row per ``key`` of ``df`` and its ``row_count``.

    The most frequent keys, up to `MAX_COMMON_KEYS`, are broadcast regardless of the table's size. Only rows with the
    remaining keys are shuffled, and none of those keys can be hot. Returns the rows after that shuffle and a function
    that applies the deferred broadcast join. Until then, rows with common keys stay narrow and cheap to move and store.
    """
    if fits_broadcast(table):
        return df, lambda partial_df: join_on(partial_df, table, key)
    count_histogram = sorted(
        table.groupBy(row_count).count().collect(), reverse=True
    )  # n rows have under sqrt(2n) distinct counts
    cumulative_keys = accumulate(n_keys for _, n_keys in count_histogram)
    max_rare_count = next(
        (
            count
            for (count, _), total_keys in zip(count_histogram, cumulative_keys)
            if total_keys > MAX_COMMON_KEYS
        ),
        None,
    )
    if max_rare_count is None:
        return df, lambda partial_df: join_on(partial_df, broadcast(table), key)
    common_table = table.filter(row_count > max_rare_count)
    rare_table = table.filter(row_count <= max_rare_count)
    aliases = {name: f"{name}_of_rare" for name in table.drop(key).columns}

    def join_common_keys(partial_df: DataFrame) -> DataFrame:
        coalesced = {name: coalesce(name, alias) for name, alias in aliases.items()}
        return (
            join_on(partial_df, broadcast(common_table), key)
            .withColumns(coalesced)
            .drop(*aliases.values())
        )

    common_keys = broadcast(common_table.select(key))
    rare_joined = join_on(
        join_on(df, common_keys, key, how="anti"),
        rare_table.withColumnsRenamed(aliases),
        key,
    )
    return (
        join_on(df, common_keys, key, how="semi").unionByName(
            rare_joined, allowMissingColumns=True
        ),
        join_common_keys,
    )


def join_on(
    df: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join like `lookup` but without hot key detection, for input that is already aggregated.

    Spark treats a null-safe key as partitioned differently from the plain key, so this join never shares
    its shuffle with an aggregation. Sharing it would prevent AQE from splitting a skewed partition.
    """
    dtypes = dict(table.dtypes)
    aliases = {key: f"_{key}_match" for key in keys}
    condition = expr(
        " AND ".join(
            _null_safe_equal(key, alias, dtypes[key]) for key, alias in aliases.items()
        )
    )
    return df.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_large_tables(tables: Sequence[DataFrame], key: str) -> list[DataFrame]:
    """Pre-join the ``tables`` too large to broadcast, so that rows are shuffled only once. ``key`` must be non-null."""
    small = [table for table in tables if fits_broadcast(table)]
    large = [table for table in tables if table not in small]
    return small + (
        [reduce(lambda left, right: left.join(right, key, "full"), large)]
        if large
        else []
    )


def materialize_if_shuffled(joined: DataFrame, table: DataFrame) -> DataFrame:
    """Prepare the result of a join with ``table`` for reuse by multiple consumers.

    A shuffle join is materialized. A broadcast join is cheaper to recompute than to store.
    """
    return joined if fits_broadcast(table) else materialize(joined)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is within Spark's auto-broadcast threshold or was hinted by `broadcast_if_small`.

    PySpark has no public API for the optimiser's size estimate or the parsed threshold, so this queries the JVM.
    """
    if table in _broadcast_hinted:
        return True
    if table not in _size_estimate_cache:
        _size_estimate_cache[table] = int(
            str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
    return (
        _size_estimate_cache[table]
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(table: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``at_most``, a guaranteed bound on its row count, is small enough."""
    if at_most <= MAX_BROADCAST_ROWS:
        table = broadcast(table)
        _broadcast_hinted.add(table)
    return table


def is_hot_key(census: DataFrame, key: str, n_partitions: int) -> Column:
    """Flag rows whose ``key`` alone would fill one of ``n_partitions``, estimated from a sample of ``census``."""
    return xxhash64(col(key).try_cast(census.schema[key].dataType)).isin(
        _find_hot_keys(census, (key,), n_partitions)
    )


def has_hot_keys(census: DataFrame, key: str, n_partitions: int) -> bool:
    """Return whether `is_hot_key` is true for any row."""
    return bool(_find_hot_keys(census, (key,), n_partitions))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding a leading ``label`` column with the name of each source."""
    return union_all(df.select(lit(name).alias(label), "*") for name, df in dfs.items())


def _null_safe_equal(left: str, right: str, data_type: str) -> str:
    """Build a null-safe SQL equality condition.

    ``<=>`` produces a two-field join key. A null sentinel keeps an integer key to one field, which is twice as fast.
    """
    if data_type in ("int", "bigint"):
        return f"coalesce(`{left}`, {NULL_KEY_SENTINEL}) = coalesce(`{right}`, {NULL_KEY_SENTINEL})"
    return f"`{left}` <=> `{right}`"


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], n_partitions: int | None = None
) -> list[int]:
    """Return hashes of the keys that would each fill a shuffle partition, cached for the lifetime of ``df``."""
    n_partitions = n_partitions or shuffle_partitions(
        df.sparkSession
    )  # also bounds the number of hot keys
    cache = _hot_key_cache.setdefault(df, {})
    cache_key = (keys, n_partitions)
    if cache_key not in cache:
        sample = df.select(xxhash64(*keys).alias("key")).sample(CENSUS_FRACTION, seed=0)
        top_counts = dict(
            sample.rollup("key").count().orderBy(desc("count")).take(n_partitions + 1)
        )
        rows_per_partition = top_counts.pop(None, 0) / n_partitions
        cache[cache_key] = [
            key
            for key, count in top_counts.items()
            if count >= max(rows_per_partition, _MIN_SAMPLE_COUNT)
        ]
        logger.info("%d values of %s are hot", len(cache[cache_key]), ", ".join(keys))
    return cache[cache_key]


def _salt_hot_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[str], hot_key_hashes: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides: hot-key rows in ``df`` get one salt, and those in ``table`` are replicated per salt.

    The salt is derived from the input partition ID. Unlike a row hash, it can separate identical rows, and unlike
    a random number, it is deterministic across task retries.
    """
    n_salts = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    dtypes = dict(df.dtypes)
    cast_keys = ", ".join(f"try_cast(`{key}` AS {dtypes[key]})" for key in keys)
    is_hot = f"xxhash64({cast_keys}) IN ({', '.join(map(str, hot_key_hashes))})"
    return (
        df.withColumn(
            "_salt", expr(f"IF({is_hot}, spark_partition_id() % {n_salts}, 0)")
        ),
        table.withColumn(
            "_salt", expr(f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0)))")
        ),
    )
