"""Versioned output tables with atomic commits, so an interrupted job never exposes a partial write.

A table is a directory of numbered Parquet version directories::

    facts/000001-full/            full snapshot; supersedes all earlier versions
    facts/000002-part-batch7/     append with the label "batch7"
    facts/000018-from2/           compaction; contains and supersedes the versions from 2 onwards

A version is visible only once it has a ``_COMMITTED`` marker, which is created after the rows have been written
and validated. In a multi-table commit, each table's marker points to a shared group marker that is created last.
Nothing is overwritten, renamed or deleted, so this is safe on object stores and readers always see a consistent
snapshot. A label identifies the batch that produced a write, so a job can detect batches it has already applied.
A table supports only one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.session import map_concurrently
from halfstar.sources import files

logger = logging.getLogger(__name__)

# A DataFrame, or a factory function for cases where building the DataFrame itself triggers Spark jobs.
DataFrameOrFactory = DataFrame | Callable[[], DataFrame]

COMMIT_MARKER = "_COMMITTED"
GROUP_COMMITS_DIR = "_commits"
COMPACTION_INTERVAL = 16

_VERSION_DIR_PATTERN = re.compile(r"(\d+)-(full|part|from\d+)(?:-([\w-]+))?")


class TableVersion(NamedTuple):
    """A single version directory of a table."""

    number: int
    kind: str
    label: str | None

    @property
    def name(self) -> str:
        """The directory name."""
        return f"{self.number:06d}-{self.kind}" + (
            f"-{self.label}" if self.label else ""
        )

    @property
    def first(self) -> int:
        """The lowest version number that this version covers."""
        return {"full": 1, "part": self.number}.get(self.kind) or int(
            self.kind.removeprefix("from")
        )


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write, not yet visible to readers. Validate ``rows``, then call `commit` or `commit_atomically`."""

    rows: DataFrame
    folder: str
    on_commit: Callable[[], None]

    def commit(self) -> DataFrame:
        """Commit the staged rows and return them."""
        files.create_marker(self.rows.sparkSession, f"{self.folder}/{COMMIT_MARKER}")
        self.on_commit()
        return self.rows


class Table:
    """A versioned table. Each instance reads the snapshot committed as of its first access, plus its own writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live)

    def labels(self) -> list[str]:
        """Return the labels of the `current_versions`."""
        return [version.label for version in self._live if version.label]

    def current_versions(self) -> list[TableVersion]:
        """Return the committed versions that have not been superseded, oldest first."""
        return list(self._live)

    def read(self) -> DataFrame:
        """Read the table's current snapshot."""
        if not self.exists():
            raise FileNotFoundError(f"No committed table at {self.path}")
        return self._scan(self._live)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return self.stage(df, label).commit()

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` unless a current version already has this label, and return the stored rows."""
        if label in self.labels():
            return self._scan(
                [version for version in self._live if version.label == label]
            )
        return self.stage_addition(df, label).commit()

    def stage(self, df: DataFrame, label: str | None = None) -> StagedWrite:
        """Stage a full replacement of the table without committing it."""
        return self._write(df, "full", label)

    def stage_addition(self, df: DataFrame, label: str | None = None) -> StagedWrite:
        """Stage an append without committing it."""
        return self._write(df, "part", label)

    def compact(
        self,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        merge_factor: int = COMPACTION_INTERVAL,
    ) -> None:
        """Compact the latest versions, applying ``combine``, once ``merge_factor`` of them cover similar write counts.

        This tiered compaction keeps both the number of current versions and the write amplification logarithmic
        in the number of writes. The labels of compacted versions are discarded.
        """
        write_counts = [
            version.number - version.first + 1 for version in reversed(self._live)
        ]
        tier_size = len(
            list(
                takewhile(
                    lambda count: count < merge_factor * write_counts[0], write_counts
                )
            )
        )
        if tier_size >= merge_factor:
            df = self._scan(self._live[-tier_size:])
            self._write(
                combine(df) if combine else df,
                f"from{self._live[-tier_size].first}",
                None,
            ).commit()
            self.compact(combine, merge_factor)

    def _write(self, df: DataFrame, kind: str, label: str | None) -> StagedWrite:
        live_versions = self._live
        known_versions = self._folders
        version = TableVersion(
            known_versions[-1].number + 1 if known_versions else 1, kind, label
        )
        if not _VERSION_DIR_PATTERN.fullmatch(version.name):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        known_versions[:] = [version]
        version_dir = f"{self.path}/{version.name}"
        df.write.parquet(version_dir)

        def on_commit() -> None:
            logger.info("Committed %s", version_dir)
            live_versions[:] = [
                *(
                    previous
                    for previous in live_versions
                    if previous.number < version.first
                ),
                version,
            ]
            self._schema = df.schema

        return StagedWrite(
            self.spark.read.schema(df.schema).parquet(version_dir),
            version_dir,
            on_commit,
        )

    def _scan(self, versions: list[TableVersion]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(f"{self.path}/{version.name}" for version in versions))

    def _is_committed(self, version: TableVersion) -> bool:
        for marker in files.glob(
            self.spark, f"{self.path}/{version.name}/{COMMIT_MARKER}*"
        ):
            _, *group_commit_ref = PurePosixPath(marker).name.split("-")
            if not group_commit_ref:
                return True
            levels_up, commit_id = group_commit_ref
            return bool(
                files.glob(
                    self.spark,
                    f"{marker.rsplit('/', int(levels_up))[0]}/{GROUP_COMMITS_DIR}/{commit_id}",
                )
            )
        return False

    @cached_property
    def _live(self) -> list[TableVersion]:
        """The current versions, resolved newest first to avoid listing superseded directories."""
        live_versions: list[TableVersion] = []
        for version in reversed(self._folders):
            if (
                not live_versions or version.number < live_versions[0].first
            ) and self._is_committed(version):
                live_versions.insert(0, version)
        return live_versions

    @cached_property
    def _folders(self) -> list[TableVersion]:
        """The versions in storage, including interrupted writes so that no directory is reused."""
        names = (
            PurePosixPath(version_dir).name
            for version_dir in files.glob(self.spark, f"{self.path}/*")
        )
        matches = filter(None, map(_VERSION_DIR_PATTERN.fullmatch, names))
        return sorted(
            (TableVersion(int(match[1]), match[2], match[3]) for match in matches),
            key=lambda v: v.number,
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table at ``path``."""
    return Table(spark, path).read()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows."""
    return Table(df.sparkSession, path).replace(df)


def write_tables(
    spark: SparkSession, base_dir: str, tables: Mapping[str, DataFrameOrFactory]
) -> dict[str, DataFrame]:
    """Atomically replace multiple tables under ``base_dir`` and return their stored rows."""
    return commit_atomically(spark, base_dir, stage_tables(spark, base_dir, tables))


def stage_tables(
    spark: SparkSession, base_dir: str, tables: Mapping[str, DataFrameOrFactory]
) -> dict[str, StagedWrite]:
    """Concurrently stage replacements for multiple tables under ``base_dir`` without committing them."""

    def stage_table(name: str) -> StagedWrite:
        source = tables[name]
        return Table(spark, f"{base_dir}/{name}").stage(
            source if isinstance(source, DataFrame) else source()
        )

    return dict(zip(tables, map_concurrently(spark, stage_table, tables)))


def commit_atomically(
    spark: SparkSession, base_dir: str, staged_writes: Mapping[str, StagedWrite]
) -> dict[str, DataFrame]:
    """Atomically commit ``staged_writes``, keyed by table path relative to ``base_dir``, and return their rows."""
    commit_id = uuid.uuid4().hex
    for name, staged_write in staged_writes.items():
        levels_up = len(PurePosixPath(name, "version", COMMIT_MARKER).parts)
        files.create_marker(
            spark, f"{staged_write.folder}/{COMMIT_MARKER}-{levels_up}-{commit_id}"
        )
    files.create_marker(spark, f"{base_dir}/{GROUP_COMMITS_DIR}/{commit_id}")
    for staged_write in staged_writes.values():
        staged_write.on_commit()
    return {name: staged_write.rows for name, staged_write in staged_writes.items()}
