"""Helpers for starting streaming queries and incrementally updating tables from their micro-batches."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.sources.tables import COMPACTION_INTERVAL, Table

CombineFn = Callable[[DataFrame], DataFrame]

# Defaults unless the session overrides them: on-disk RocksDB state with changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_conf_lock = threading.Lock()


@dataclass(frozen=True)
class OutputTable:
    """A table that a job maintains in its output directory.

    ``combine`` reduces any subset of rows to one per key and must be safe to reapply to its own output. Without it,
    the table is append-only. ``shown`` lists the SQL expressions selected on read.
    """

    name: str
    combine: CombineFn | None = None
    shown: tuple[str, ...] = ("*",)

    def open(
        self,
        spark: SparkSession,
        output_dir: str,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> "LiveTable":
        """Open the table in ``output_dir``; ``.read()`` returns its current rows, even while the job is running."""
        return LiveTable(self, Table(spark, f"{output_dir}/{self.name}"), compact_every)


@dataclass(frozen=True)
class LiveTable:
    """An open `OutputTable`. Each batch appends only its own rows, which are merged on read and during compaction."""

    output: OutputTable
    table: Table
    compact_every: int

    def add(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Append a batch idempotently and return its rows as stored.

        Spark replays only the latest batch, so earlier labels can be compacted once a new one arrives.
        """
        if label not in self.table.labels():
            self.table.compact(self.output.combine, self.compact_every)
        return self.table.append(self._combined(batch_df), label)

    def read(self) -> DataFrame:
        """Return the current rows, merging any uncompacted versions."""
        df = self.table.read()
        if len(self.table.current_versions()) > 1:
            df = self._combined(df)
        return df.selectExpr(*self.output.shown)

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.output.combine(df) if self.output.combine else df


def summed_by(key: str, **agg_overrides: Callable[[str], Column]) -> CombineFn:
    """Return a function that sums each column per ``key``, unless ``agg_overrides`` gives it another aggregate."""

    def combine(df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_overrides.get(name, F.sum)(name).alias(name)
            for name in df.columns
            if name != key
        )
        return df.groupBy(key).agg(*agg_exprs)

    return combine


def start(
    stream: DataFrame,
    sink: Callable[[DataFrame, str], object],
    job_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume the stream checkpointed in ``job_dir``, passing each micro-batch and its label to ``sink``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it processes
    all available data and terminates.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: sink(df, f"batch{batch_id}")
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _conf_lock, _temporary_conf_defaults(stream.sparkSession, _STATE_STORE_CONF):
        return (
            writer.option("checkpointLocation", f"{job_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any unset ``settings``. A query copies the session config at startup, so it retains them."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
