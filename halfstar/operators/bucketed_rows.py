"""Bucket rows by key so that per-key aggregates can be computed and joined back without a shuffle.

This matters when an aggregate is much wider than a row, such as a user's effects in hundreds of models. Without
bucketing, each row would emit a partial aggregate and be reshuffled by every consumer of the join. Only null keys and
hot keys that would overfill a bucket are salted across buckets; there are at most as many hot keys as buckets.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, spark_partition_id, when

from halfstar.operators.joins import (
    broadcast_if_small,
    has_hot_keys,
    is_hot_key,
    join_on,
)
from halfstar.session import shuffle_partitions
from halfstar.sources.scratch import (
    materialize_prebucketed,
    materialize,
    materialize_in_buckets,
)

BUCKET_ROWS = 500_000


class BucketedSummary:
    """A per-``key`` ``summary`` of ``df``, which is eagerly materialized in buckets. Null is treated as a valid key.

    ``summary(df, *extra_keys)`` must return one row per combination of ``key`` and ``extra_keys``. It is recomputed by
    each consumer of the results unless `store` has been called. Hot keys are detected by sampling ``census``, a
    materialized DataFrame with a similar key distribution.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        summary: Callable[..., DataFrame],
        n_rows: int,
        census: DataFrame,
    ) -> None:
        self._key = key
        self._n_buckets = max(
            shuffle_partitions(df.sparkSession), ceil(n_rows / BUCKET_ROWS)
        )
        self._spread = col(key).isNull() | is_hot_key(census, key, self._n_buckets)
        self._stored = materialize_in_buckets(
            _salt_by_partition(df, self._spread),
            key,
            "_piece",
            n_buckets=self._n_buckets,
        )
        self._of_whole = summary(self._stored.filter("_piece = 0"), "_piece")
        self._of_spread = materialize(summary(self._stored.filter("_piece > 0")))

    def store(self) -> None:
        """Materialize the summary with the same bucketing. This is worthwhile if it is smaller than the input."""
        self._of_whole = materialize_prebucketed(
            self._of_whole, self._key, "_piece", n_buckets=self._n_buckets
        )

    def table(self) -> DataFrame:
        """Return the summary table, with one row per key."""
        return self._of_whole.drop("_piece").unionByName(self._of_spread)

    def rows(self) -> DataFrame:
        """Return the bucketed rows joined with their summaries."""
        return self._joined(self._stored, self._of_spread, self._n_buckets + 1)

    def lookup(self, df: DataFrame, census: DataFrame) -> DataFrame:
        """Join the summaries to ``df``, detecting its hot keys from ``census``. Only ``df`` is shuffled."""
        is_hot = is_hot_key(census, self._key, self._n_buckets)
        salted_key_summary = self._of_spread
        if has_hot_keys(census, self._key, self._n_buckets):
            salted_key_summary = salted_key_summary.unionByName(
                self._of_whole.filter(is_hot).drop("_piece")
            )
        return self._joined(
            _salt_by_partition(df, self._spread | is_hot),
            salted_key_summary,
            2 * self._n_buckets + 1,
        )

    def _joined(
        self, salted_df: DataFrame, salted_key_summary: DataFrame, max_salted_keys: int
    ) -> DataFrame:
        aliases = {
            name: f"{name}_of_spread"
            for name in salted_key_summary.drop(self._key).columns
        }
        joined = salted_df.join(
            self._of_whole.hint("shuffle_hash"), [self._key, "_piece"], "left"
        )
        joined = join_on(
            joined,
            broadcast_if_small(
                salted_key_summary.withColumnsRenamed(aliases), max_salted_keys
            ),
            self._key,
        )
        joined = joined.withColumns(
            {name: coalesce(name, alias) for name, alias in aliases.items()}
        )
        return joined.drop("_piece", *aliases.values())


def summarize_in_buckets(
    df: DataFrame,
    key: str,
    summary: Callable[..., DataFrame],
    n_rows: int,
    census: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Build a `BucketedSummary` and return its summary table and the rows joined with their summaries."""
    bucketed = BucketedSummary(df, key, summary, n_rows, census)
    return bucketed.table(), bucketed.rows()


def _salt_by_partition(df: DataFrame, needs_salt: Column) -> DataFrame:
    return df.withColumn(
        "_piece", when(needs_salt, spark_partition_id() + 1).otherwise(0)
    )
