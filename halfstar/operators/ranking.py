"""Top-k selection, row numbers and running totals that avoid sorting a whole table in a single task."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from halfstar.functions.columns import ColumnOrName
from halfstar.operators.joins import broadcast_if_small
from halfstar.session import shuffle_partitions
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.scratch import materialize

Order = Sequence[ColumnOrName]

MAX_LOCAL_TALLY = 50_000
COPIES_PER_RUN = 100_000


def top_k(df: DataFrame, k: int, order: Order) -> DataFrame:
    """Return the top ``k`` rows by ``order``, prefixed by their rank as ``place``. Only ``k`` rows enter the window."""
    return (
        df.orderBy(*order)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, order: Order, name: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order``, with their rank in the column ``name``.

    Spark applies the limit in each map task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a hot key shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, rank).filter(col(name) <= k)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the latest row per key by ``order``, with nulls ranked lowest. Uses map-side aggregation."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order)).alias("latest")
    )
    return latest.select(*keys, "latest.*")


def add_row_numbers(df: DataFrame, order: Order, name: str = "place") -> DataFrame:
    """Add global 1-based row numbers by ``order``, which should end in a unique key to break ties."""
    return add_row_numbers_in_partition_order(
        df.repartitionByRange(*order).sortWithinPartitions(*order), name
    )


def add_row_numbers_in_partition_order(df: DataFrame, name: str) -> DataFrame:
    """Add global 1-based row numbers in the existing partition order, without shuffling the rows."""
    with_ids = materialize(
        df.select(
            "*",
            spark_partition_id().alias("_part"),
            monotonically_increasing_id().alias("_id"),
        )
    )
    index_in_partition = col("_id") % 2**33  # The upper bits hold the partition ID
    return _with_partition_offsets(with_ids, count("*")).select(
        *df.columns, (col("_offset") + index_in_partition + 1).alias(name)
    )


def number_duplicates(df: DataFrame, name: str) -> DataFrame:
    """Add a 1-based occurrence number within each group of identical rows.

    Duplicates are counted before the shuffle and exploded again after it. Large groups are split across tasks.
    """
    groups = df.groupBy(*df.columns).agg(count("*").alias("_last"))
    small_groups = groups.filter(f"_last <= {COPIES_PER_RUN}").selectExpr(
        "*", "1L AS _first"
    )
    large_group_chunks = groups.filter(f"_last > {COPIES_PER_RUN}").selectExpr(
        "*", f"explode(sequence(1L, _last, {COPIES_PER_RUN}))"
    )
    chunks = small_groups.union(
        large_group_chunks.repartition(shuffle_partitions(df.sparkSession))
    )
    occurrence = expr(
        f"explode(sequence(_first, least(_first + {COPIES_PER_RUN - 1}, _last)))"
    )
    return chunks.select(*df.columns, occurrence.alias(name))


def add_running_total(df: DataFrame, order: Order, weight: str, name: str) -> DataFrame:
    """Add the cumulative sum of the integer column ``weight`` by ``order``, including the current row."""
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_part", spark_partition_id())
    )
    window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = col("_offset") + F.sum(weight).over(window)
    return _with_partition_offsets(partitioned, F.sum(weight)).select(
        *df.columns, running_total.alias(name)
    )


def get_values_at_positions(
    df: DataFrame,
    columns: Sequence[str],
    positions: Sequence[int],
    weight: str | None = None,
) -> list[dict[str, Any]]:
    """Return the values of the non-null ``columns`` at the given 1-based ``positions`` in sorted order.

    Each result also includes the number of rows with those values (``n``) and the position of the last one
    (``through``). Value counts are computed first. Up to `MAX_LOCAL_TALLY` distinct values are searched on the
    driver; beyond that, a distributed running total is used. ``weight`` names a column of frequency weights.
    """
    value_counts = df.groupBy(*columns).agg(
        (F.sum(weight) if weight else count("*")).alias("n")
    )
    head = value_counts.limit(MAX_LOCAL_TALLY + 1).toArrow()
    if head.num_rows <= MAX_LOCAL_TALLY:
        candidates = head.sort_by([(name, "ascending") for name in columns])
        cumulative_counts = list(accumulate(candidates["n"].to_pylist()))
    else:
        position_filter = " OR ".join(
            f"{position} BETWEEN through - n + 1 AND through" for position in positions
        )
        candidates = (
            add_running_total(value_counts, columns, "n", "through")
            .filter(position_filter)
            .toArrow()
            .sort_by("through")
        )
        cumulative_counts = candidates["through"].to_pylist()
    indices = [bisect_left(cumulative_counts, position) for position in positions]
    return [
        {
            **candidates.slice(index, 1).to_pylist()[0],
            "through": cumulative_counts[index],
        }
        for index in indices
    ]


def _with_partition_offsets(df: DataFrame, size: Column) -> DataFrame:
    """Add ``_offset``, the sum of ``size`` over earlier partitions. Collects one row per partition to the driver."""
    partition_sizes = sorted(df.groupBy("_part").agg(size).collect())
    offsets = zip(
        (partition_id for partition_id, _ in partition_sizes),
        accumulate((n for _, n in partition_sizes), initial=0),
    )
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "_part int, _offset bigint"
    )
    return df.join(
        broadcast_if_small(offsets_df, at_most=len(partition_sizes)), "_part"
    )
