"""Schema definitions for the input data."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("epoch_s", LongType()),
    ]
)

MOVIES_SCHEMA = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        *RATINGS_SCHEMA.fields,
        StructField("logged_at", TimestampType()),
    ]
)

TEXT_SCHEMA = StructType([StructField("line", StringType())])

NUMBERED_LINES_SCHEMA = StructType(
    [StructField("line_no", LongType()), *TEXT_SCHEMA.fields]
)

RATING_COLUMNS = tuple(RATINGS_SCHEMA.names)
