"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are written as Parquet rather than cached. This tolerates executor loss,
truncates lineage, and gives Spark accurate size statistics for choosing between a broadcast and a shuffle join.
Each application gets its own directory, which is deleted on exit.
Jobs that persist their results elsewhere can use `scratch_scope` to clean up their scratch data earlier.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from halfstar.session import shuffle_partitions
from halfstar.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_run_dirs: dict[str, str] = {}
_run_dirs_lock = threading.Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path inside this application's scratch directory."""
    with _run_dirs_lock:
        root = get_checkpoint_root(spark)
        if root not in _run_dirs:
            run_dir = f"{root}/halfstar-{uuid.uuid4().hex}"
            files.create_temporary_folder(spark, run_dir)
            _run_dirs[root] = run_dir
        parent = _run_dirs[root]
        if scope := _scope.get():
            parent = scope.enter_context(files.temporary_folder(spark, parent))
        return f"{parent}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created by this block or decorated function, including its threads."""
    with ExitStack() as cleanup_stack:
        token = _scope.set(cleanup_stack)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the aggregate ``metrics`` computed over the written rows.

    The metrics require a scan of the referenced columns. An ``Observation`` would avoid that scan, but in Spark 4.1
    it leaves the session unable to apply MLlib classifiers.
    """
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict(),
    )


def materialize_in_buckets(
    rows: DataFrame, *keys: str, n_buckets: int | None = None
) -> DataFrame:
    """Like `materialize`, but bucket by ``keys`` so that joins and aggregations on them avoid a shuffle.

    Spark reads bucketing metadata only from its catalog, so the table is registered in the current database until loaded.
    """
    n_buckets = _resolve_bucket_count(rows.sparkSession, n_buckets)
    return materialize_prebucketed(
        rows.repartition(n_buckets, *keys), *keys, n_buckets=n_buckets
    )


def materialize_prebucketed(rows: DataFrame, *keys: str, n_buckets: int) -> DataFrame:
    """`materialize_in_buckets` without its shuffle, for rows that are computed within such buckets."""
    spark = rows.sparkSession
    name = f"halfstar_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(_resolve_bucket_count(spark, n_buckets), *keys)
    writer.saveAsTable(
        name, "parquet", path=files.qualify_path(spark, scratch_path(spark, "buckets"))
    )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Uses more storage than `materialize`, but preserves partitions and their order."""
    sc = rows.sparkSession.sparkContext
    root = get_checkpoint_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return rows.checkpoint()


def _resolve_bucket_count(spark: SparkSession, requested_buckets: int | None) -> int:
    return min(
        requested_buckets or shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
