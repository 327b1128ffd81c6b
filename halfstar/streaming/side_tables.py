"""Static lookup tables for a stream, with a lookup cost that scales with batch size rather than table size.

A table that is too large to broadcast is loaded once into the stream's keyed state. Its rows and the events' lookup
keys feed a single streaming aggregation, which in update mode emits only the current batch's keys, each with its
matching row. Requests are partially aggregated within each task, so a hot key costs one lookup.

Rows are loaded into state from a versioned snapshot in the job directory. Restarting a job with changed tables writes
a new snapshot, whose rows replace the earlier ones. Restarting with the same tables loads nothing.
"""

from collections.abc import Mapping
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)

from halfstar.operators.digests import digest
from halfstar.operators.joins import fits_broadcast, union_with_label
from halfstar.sources import files
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import COMMIT_MARKER

SNAPSHOTS_DIR = "side_tables"

_SNAPSHOT_SCHEMA = "side string, key bigint, entry struct<version: int, row: string>"
_SENTINEL = ""  # Single-key table that every event looks up, so each batch reports the snapshot version in state


class LookupTable(NamedTuple):
    """A ``table`` with one row per ``key``, a non-null join key with the same column name in the events."""

    table: DataFrame
    key: str


class LookupTables:
    """The named ``lookups`` for the stream checkpointed in ``job_dir``."""

    def __init__(
        self, spark: SparkSession, lookups: Mapping[str, LookupTable], job_dir: str
    ):
        self._spark = spark
        self._path = f"{job_dir}/{SNAPSHOTS_DIR}"
        self._whole = {name: lookup.table for name, lookup in lookups.items()}
        self._large = {
            name: lookup
            for name, lookup in lookups.items()
            if not fits_broadcast(lookup.table)
        }
        self._version = self._current_snapshot() if lookups else None

    def alongside(self, df: DataFrame, events: DataFrame) -> DataFrame:
        """Union the stream ``df`` with the lookup rows referenced by the stream ``events``. Requires update mode."""
        if not self._whole:
            return df
        keys = {
            _SENTINEL: lit(0),
            **{name: col(lookup.key) for name, lookup in self._large.items()},
        }
        requests = (
            struct(lit(name).alias("side"), key.cast("bigint").alias("key"))
            for name, key in keys.items()
        )
        snapshots = self._spark.readStream.schema(_SNAPSHOT_SCHEMA).parquet(
            f"{self._path}/*"
        )
        inputs = snapshots.unionByName(
            events.select(inline(array(*requests))), allowMissingColumns=True
        )
        state = inputs.groupBy("side", "key").agg(
            expr("max(entry) AS entry"), expr("any(entry IS NULL) AS asked")
        )
        results = state.filter("asked").selectExpr(
            "struct(side, entry.version, entry.row) AS _answer"
        )
        return df.unionByName(results, allowMissingColumns=True)

    def split(self, batch_df: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Split a materialized `alongside` batch into its data rows and lookup tables covering at least their keys."""
        if not self._whole:
            return batch_df, {}
        data_df = batch_df.filter("_answer IS NULL").drop("_answer")
        results = batch_df.select("_answer.*").filter(col("version") == self._version)
        # Spark replays an interrupted batch with its original inputs, which exclude any snapshot written since.
        if not self._large or (results.isEmpty() and not data_df.isEmpty()):
            return data_df, self._whole

        def parse_lookup_rows(name: str) -> DataFrame:
            parsed = from_json("row", self._whole[name].schema).alias("row")
            return materialize(
                results.filter(col("side") == name).select(parsed).select("row.*")
            )

        return data_df, self._whole | {
            name: parse_lookup_rows(name) for name in self._large
        }

    def _current_snapshot(self) -> int:
        """Return the current snapshot version, writing a new snapshot unless the latest is committed and up to date."""
        checksum = digest(
            **{name: lookup.table for name, lookup in self._large.items()}
        )
        names = [
            PurePosixPath(path).name
            for path in files.glob(self._spark, f"{self._path}/*")
        ]
        latest = max((int(name.partition("-")[0]) for name in names), default=0)
        if files.glob(self._spark, f"{self._path}/{latest}-{checksum}/{COMMIT_MARKER}"):
            return latest
        tables = {_SENTINEL: self._spark.sql("SELECT 0L AS key, '' AS row")}
        for name, (table, key) in self._large.items():
            tables[name] = table.select(
                col(key).cast("bigint").alias("key"), to_json(struct("*")).alias("row")
            )
        snapshot_dir = f"{self._path}/{latest + 1}-{checksum}"
        entry = f"struct({latest + 1} AS version, row) AS entry"
        union_with_label("side", tables).selectExpr("side", "key", entry).write.parquet(
            snapshot_dir
        )
        files.create_marker(self._spark, f"{snapshot_dir}/{COMMIT_MARKER}")
        return latest + 1
