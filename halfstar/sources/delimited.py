"""Readers for headerless ``::``-delimited text files.

The format has no quoting or escaping: quotes, commas and single colons are literal text. These readers are
permissive and parse malformed fields as null. Use `halfstar.operators.validation` for strict validation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    split,
    struct,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StructType

from halfstar.operators.joins import join_on
from halfstar.operators.ranking import add_running_total
from halfstar.sources import schemas
from halfstar.sources.scratch import materialize

SEPARATOR = "::"

_FILE_SPLIT_COLUMNS = ("file_path", "file_block_start")
_POSITION = "_position"

# A cast alone would also accept "NaN", "1e3", "3d" and tabs around a number.
_NUMBER_PATTERNS = {
    LongType(): r"\A *[+-]?[0-9]+ *\z",
    DoubleType(): r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z",
}


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user_id::movie_id::rating::epoch_s`` lines into typed columns, skipping blank lines."""
    return _read_records(spark, path, schemas.RATINGS_SCHEMA)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read ``movie_id::title::genres`` lines into typed columns, skipping blank lines."""
    return _read_records(spark, path, schemas.MOVIES_SCHEMA)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw input into a ``line`` column, plus the metadata columns that `with_line_numbers` needs.

    A path ending in ``.parquet`` is read as already landed ``(line_no, line)`` rows. Any other path is read as
    a text file, directory or glob.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.NUMBERED_LINES_SCHEMA).parquet(path)
    position = monotonically_increasing_id().alias(_POSITION)
    return _read_text(spark, path).select(
        "line", *(f"_metadata.{name}" for name in _FILE_SPLIT_COLUMNS), position
    )


def with_line_numbers(lines: DataFrame, condition: Column | None = None) -> DataFrame:
    """Return the lines matching ``condition`` (all by default), adding ``line_no`` to text from `read_lines`.

    Numbering starts at 1 and continues across files in name order. File splits are read in parallel, and only the
    per-split line counts are sorted. Lines that are filtered out are counted but not materialized.
    """
    condition = lit(True) if condition is None else condition
    if _POSITION not in lines.columns:
        return lines.filter(condition)
    matched_line = when(condition, struct(_POSITION, "line")).alias("kept")
    line_counts = materialize(
        lines.groupBy(*_FILE_SPLIT_COLUMNS, matched_line).agg(
            count("*").alias("n"), F.max(_POSITION).alias("position")
        )
    )
    split_counts = line_counts.groupBy(*_FILE_SPLIT_COLUMNS).agg(
        F.sum("n").alias("n_lines"), F.max("position").alias("last_position")
    )
    lines_with_offsets = join_on(
        line_counts.filter("kept IS NOT NULL"),
        add_running_total(split_counts, _FILE_SPLIT_COLUMNS, "n_lines", "last_no"),
        *_FILE_SPLIT_COLUMNS,
    )
    return lines_with_offsets.selectExpr(
        "last_no - (last_position - position) AS line_no", "kept.line"
    )


def parse_fields(
    lines: DataFrame,
    schema: StructType,
    *passthrough_cols: str,
    validated: bool = False,
) -> DataFrame:
    """Parse ``line`` into the fields of ``schema`` by position, retaining ``passthrough_cols``.

    Extra fields are ignored; missing, empty and malformed fields become null. Set ``validated`` to skip the
    format check when the numeric fields are already known to be well-formed.
    """
    fields_df = lines.select(
        *passthrough_cols, split("line", SEPARATOR).alias("fields")
    )
    typed_cols = [
        _cast_field(get("fields", i), field.dataType, validated).alias(field.name)
        for i, field in enumerate(schema)
    ]
    return fields_df.select(*passthrough_cols, *typed_cols)


def _cast_field(text: Column, data_type: DataType, validated: bool) -> Column:
    if data_type not in _NUMBER_PATTERNS:
        return nullif(text, lit(""))
    number = text.try_cast(data_type)
    return (
        number if validated else when(text.rlike(_NUMBER_PATTERNS[data_type]), number)
    )


def _read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return parse_fields(_read_text(spark, path).filter("trim(line) != ''"), schema)


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TEXT_SCHEMA).text(path)
