"""Streaming sources for rating events and raw text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from halfstar.sources import files, schemas

# A backlog is processed in micro-batches of this size, which also limits the data a hot key can send to one task.
MAX_BYTES_PER_TRIGGER = 1 << 30


def read_feed(
    spark: SparkSession, path: str, batch_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream rating events from ``path``, either a directory of incoming Parquet files or a single file."""
    return _create_stream_reader(spark, schemas.FEED_SCHEMA, batch_bytes).parquet(
        _to_stream_path(spark, path)
    )


def read_line_stream(
    spark: SparkSession, path: str, batch_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream each ``line`` and its source ``file`` name from the text files arriving in the directory ``path``."""
    lines = _create_stream_reader(spark, schemas.TEXT_SCHEMA, batch_bytes).text(
        _to_stream_path(spark, path)
    )
    return lines.selectExpr("_metadata.file_name AS file", "line")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop duplicate events by ``event_id``.

    There is no watermark, because an event or its duplicate may arrive arbitrarily late and must still count
    exactly once. The state holds one ID per event, evenly partitioned and stored on disk.
    """
    return events.dropDuplicates(["event_id"])


def _create_stream_reader(
    spark: SparkSession, schema: StructType, batch_bytes: int
) -> DataStreamReader:
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a file path to a glob matching only that file, since Spark streams only directories and globs."""
    if not files.is_file(spark, path):
        return path
    parent_dir, separator, file_name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}"
