"""Access to a directory of input tables, each stored as a ``<name>.parquet`` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.sources import schemas


@dataclass(frozen=True)
class Dataset:
    """Lazy access to the tables in a data directory. Only the tables a job reads need to exist."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    @property
    def ratings(self) -> DataFrame:
        """The rating history, one row per rating event."""
        return self._read("ratings", schemas.RATINGS_SCHEMA)

    @property
    def probe_ratings(self) -> DataFrame:
        """Holdout ratings, excluded from the history for model evaluation."""
        return self._read("probe_ratings", schemas.RATINGS_SCHEMA)

    @property
    def movies(self) -> DataFrame:
        """The movie catalog, one row per movie."""
        return self._read("movies", schemas.MOVIES_SCHEMA)

    @property
    def rating_lines(self) -> DataFrame:
        """The numbered lines of a raw ratings file."""
        return self._read("rating_lines", schemas.NUMBERED_LINES_SCHEMA)

    @property
    def movie_lines(self) -> DataFrame:
        """The numbered lines of a raw movie catalog file."""
        return self._read("movie_lines", schemas.NUMBERED_LINES_SCHEMA)

    @property
    def rating_feed(self) -> DataFrame:
        """The live rating events logged so far, with at-least-once delivery."""
        return self._read("rating_feed", schemas.FEED_SCHEMA)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
