"""Features extracted from a movie's title and genre list. Text is used as is, without trimming or case folding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    split,
)

from halfstar.functions.columns import ColumnOrName

# Catalogue format: a year in parentheses in the title, pipe-delimited genres, and a placeholder for missing genres.
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)"
GENRE_SEPARATOR_PATTERN = r"\|"
NO_GENRES = "no genres listed"


def release_year(title: ColumnOrName) -> Column:
    """Extract the first parenthesized year of exactly four ASCII digits, or null if there is none."""
    return nullif(regexp_extract(title, RELEASE_YEAR_PATTERN, 1), lit("")).cast("int")


def split_genres(genres: ColumnOrName) -> Column:
    """Split a genre list into an array, keeping empty and duplicate entries."""
    return split(genres, GENRE_SEPARATOR_PATTERN)


def count_genres(genres: ColumnOrName) -> Column:
    """Count the entries in a genre list, excluding the `NO_GENRES` placeholder."""
    return array_size(split_genres(genres)) - regexp_count(genres, lit(NO_GENRES))
