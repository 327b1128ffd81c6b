"""Export ratings as a sparse user-by-movie matrix for use in recommender tools.

Each export is written to its own folder::

    export-ID/matrix/    Matrix Market coordinates; concatenate the files in name order for a valid ``.mtx`` file
    export-ID/users/     CSV mapping ``row_no`` to ``user_id``
    export-ID/movies/    CSV mapping ``col_no`` to ``movie_id``
    manifest/            single-row table with the name and shape of the current export

The manifest is committed last, so a rerun replaces the matrix and its index mappings atomically.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.factors import MOVIE, USER
from halfstar.operators.joins import lookup_each
from halfstar.operators.ranking import latest_per_key, add_row_numbers
from halfstar.operators.totals import filter_rated
from halfstar.session import map_concurrently
from halfstar.sources import files
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.schemas import RATING_COLUMNS
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import read_table, write_table

MANIFEST = "manifest"
MATRIX_MARKET_HEADER = "%%MatrixMarket matrix coordinate real general"

_AXES = {"users": ("row_no", USER), "movies": ("col_no", MOVIE)}


@dataclass(frozen=True)
class RatingMatrix:
    """A matrix exported to ``folder``, with its ``cells`` and the index-to-ID mappings ``users`` and ``movies``."""

    folder: str
    n_rows: int
    n_columns: int
    n_cells: int
    cells: DataFrame
    users: DataFrame
    movies: DataFrame

    def with_ids(self) -> DataFrame:
        """Return the cells joined with their user and movie IDs."""
        joined = lookup_each(
            self.cells, [("col_no", self.movies), ("row_no", self.users)]
        )
        return joined.select("row_no", "col_no", USER, MOVIE, "rating")


@scratch_scope()
def export_matrix(ratings: DataFrame, folder: str) -> RatingMatrix:
    """Export the latest rating per user and movie. Null timestamps sort as oldest; ties go to the higher rating.

    Indexes are 1-based, contiguous and ordered by ID. Null ratings are ignored, and zeros are stored explicitly.
    """
    spark = ratings.sparkSession
    name = f"export-{uuid.uuid4().hex}"
    cells = materialize(
        latest_per_key(
            filter_rated(ratings).select(*RATING_COLUMNS),
            [USER, MOVIE],
            ["epoch_s", "rating"],
        )
    )

    def write_index_mapping(axis: str) -> DataFrame:
        index_col, id_col = _AXES[axis]
        mapping = materialize(
            add_row_numbers(
                cells.select(id_col).distinct(), [id_col], index_col
            ).select(index_col, id_col)
        )
        mapping.write.csv(f"{folder}/{name}/{axis}", header=True)
        return mapping

    users, movies = map_concurrently(spark, write_index_mapping, _AXES)
    indexed = lookup_each(cells, [(MOVIE, movies), (USER, users)])
    indexed.select("row_no", "col_no", "rating").write.csv(
        f"{folder}/{name}/matrix", sep=" "
    )
    shape = users.count(), movies.count(), cells.count()
    files.create_file(
        spark,
        f"{folder}/{name}/matrix/header",
        "{}\n{} {} {}\n".format(MATRIX_MARKET_HEADER, *shape).encode(),
    )
    manifest = create_local_dataframe(
        spark,
        [(name, *shape)],
        "export string, n_rows bigint, n_columns bigint, n_cells bigint",
    )
    write_table(manifest, f"{folder}/{MANIFEST}")
    return read_matrix(spark, folder)


def read_matrix(spark: SparkSession, folder: str) -> RatingMatrix:
    """Read the latest matrix exported to ``folder``."""
    name, *shape = read_table(spark, f"{folder}/{MANIFEST}").first()
    export_path = f"{folder}/{name}"
    reader = spark.read.schema("row_no bigint, col_no bigint, rating double").options(
        sep=" ", pathGlobFilter="part-*"
    )
    mappings = {
        axis: spark.read.csv(
            f"{export_path}/{axis}", f"{index_col} bigint, {id_col} bigint", header=True
        )
        for axis, (index_col, id_col) in _AXES.items()
    }
    return RatingMatrix(
        export_path, *shape, reader.csv(f"{export_path}/matrix"), **mappings
    )
