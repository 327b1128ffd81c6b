"""Helpers for building small test inputs and reading tables without Spark."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.sources.dataset import Dataset
from halfstar.sources.local import create_local_dataframe


def make_ratings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a ratings DataFrame from ``(user, movie, rating, epoch_s)`` tuples; ``epoch_s`` defaults to 0."""
    padded = [(*row, 0)[:4] for row in rows]
    return create_local_dataframe(
        spark, padded, "user_id bigint, movie_id bigint, rating double, epoch_s bigint"
    )


def make_movies_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a movies DataFrame from ``(movie, title, genres)`` tuples."""
    return create_local_dataframe(
        spark, rows, "movie_id bigint, title string, genres string"
    )


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Build a DataFrame of raw input lines, numbered from 1."""
    return create_local_dataframe(
        spark, enumerate(lines, start=1), "line_no bigint, line string"
    )


def write_parquet(rows: Iterable[Sequence], schema: StructType, path: Path) -> None:
    """Write tuples to a single Parquet file."""
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a Spark DataFrame into pandas via Arrow."""
    return df.toArrow().to_pandas()


def load_ratings_with_movies(dataset: Dataset, table: str = "ratings") -> pd.DataFrame:
    """Load a table's non-null ratings and add ``title``, ``genres`` and ``release_year``, using only pandas."""
    ratings = pd.read_parquet(dataset.path(table)).dropna(subset="rating")
    ratings = ratings.merge(
        pd.read_parquet(dataset.path("movies")), on="movie_id", how="left"
    )
    return ratings.assign(
        release_year=ratings.title.str.extract(r"\(([0-9]{4})\)")[0].astype(float)
    )
