"""Strict validation of raw input lines, and a data quality audit of stored ratings."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    split,
    split_part,
    when,
)

from halfstar.functions.catalog import release_year
from halfstar.functions.scale import is_valid_rating
from halfstar.functions.times import utc_year
from halfstar.operators.joins import join_on
from halfstar.operators.ranking import latest_per_key
from halfstar.sources import schemas
from halfstar.sources.delimited import SEPARATOR, with_line_numbers, parse_fields

# Regex patterns for the numeric fields of a valid line. Leading and trailing spaces are allowed.
ID_PATTERN = " *[0-9]{1,18} *"
DECIMAL_PATTERN = r" *[0-9]+(?:\.[0-9]+)? *"
HALF_STAR_PATTERN = r" *(?:0+\.50*|0*[1-4](?:\.[05]0*)?|0*5(?:\.0+)?) *"  # Match the raw text, since a cast would round
EPOCH_SECONDS_PATTERN = " *[0-9]{1,10} *"


class ValidationResult(NamedTuple):
    """Each input line is either parsed into ``accepted`` or kept unchanged in ``rejected`` with a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def check_rating_lines(lines: DataFrame) -> ValidationResult:
    """Validate the ``line`` column of raw ratings and split it into parsed ratings and rejected lines.

    A single regex validates the whole line. Only rejected lines are checked per field to find the first failure.
    """
    line_pattern = rf"\A{SEPARATOR.join([ID_PATTERN, ID_PATTERN, HALF_STAR_PATTERN, EPOCH_SECONDS_PATTERN])}\z"
    is_valid = coalesce(col("line").rlike(line_pattern), lit(False))
    reason = _first_failed_check(
        field_count=_has_field_count(4),
        user_id=_field_matches(0, ID_PATTERN),
        movie_id=_field_matches(1, ID_PATTERN),
        rating=_field_matches(2, DECIMAL_PATTERN),
        off_scale=_field_matches(2, HALF_STAR_PATTERN),
        epoch_s=_field_matches(3, EPOCH_SECONDS_PATTERN),
    )
    accepted = parse_fields(
        lines.filter(is_valid), schemas.RATINGS_SCHEMA, validated=True
    )
    return ValidationResult(
        accepted, with_line_numbers(lines, ~is_valid).withColumn("reason", reason)
    )


def check_movie_lines(lines: DataFrame) -> ValidationResult:
    """Validate raw catalog lines and split them into parsed movies (with ``line_no``) and rejected lines."""
    reason = _first_failed_check(
        field_count=_has_field_count(3), movie_id=_field_matches(0, ID_PATTERN)
    )
    checked_lines = with_line_numbers(lines).withColumn("reason", reason)
    accepted = parse_fields(
        checked_lines.filter("reason IS NULL"),
        schemas.MOVIES_SCHEMA,
        "line_no",
        validated=True,
    )
    return ValidationResult(accepted, checked_lines.filter("reason IS NOT NULL"))


def deduplicate_movies(accepted: DataFrame) -> DataFrame:
    """Deduplicate accepted movies by ``movie_id``, keeping the row with the highest line number."""
    return latest_per_key(accepted, ["movie_id"], ["line_no"]).drop("line_no")


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rows that violate each assumption of the reports and models, as ``fault, n, share``."""
    catalog = movies.select(
        "movie_id",
        lit(True).alias("known"),
        release_year("title").alias("release_year"),
    )
    violation_conditions = {
        "null_rating": isnull("rating"),
        "null_time": isnull("epoch_s"),
        "off_scale": ~is_valid_rating("rating"),
    }
    per_movie_year = ratings.groupBy("movie_id", utc_year("epoch_s").alias("year")).agg(
        F.count("*").alias("n"),
        *(
            count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        ),
    )
    counts = join_on(per_movie_year, catalog, "movie_id").selectExpr(
        "sum(n) AS n_rows",
        *(f"sum({name}) AS {name}" for name in violation_conditions),
        "sum(n) FILTER (WHERE known IS NULL) AS unknown_movie",
        "sum(n) FILTER (WHERE known AND release_year IS NULL) AS no_release_year",
        "sum(n) FILTER (WHERE year < release_year) AS before_release",
    )
    pairs = (
        ratings.select(*schemas.RATING_COLUMNS)
        .distinct()
        .groupBy("user_id", "movie_id")
        .count()
    )
    distinct_counts = pairs.selectExpr(
        "struct(sum(count) AS rows, count(*) AS pairs)"
    ).scalar()
    violation_counts = counts.withColumn("n_distinct", distinct_counts).selectExpr(
        *counts.columns,
        "n_rows - n_distinct.rows AS repeated_row",
        "n_rows - n_distinct.pairs AS repeated_pair",
    )
    return violation_counts.unpivot("n_rows", None, "fault", "n").selectExpr(
        "fault", "coalesce(n, 0) AS n", "coalesce(n, 0) / n_rows AS share"
    )


def _first_failed_check(**checks: Column) -> Column:
    """Return the name of the first check that is false or null, or null if all pass."""
    return coalesce(
        *(when(~condition.eqNullSafe(True), name) for name, condition in checks.items())
    )


def _has_field_count(count: int) -> Column:
    return array_size(split("line", SEPARATOR)) == count


def _get_field(index: int) -> Column:
    return split_part("line", lit(SEPARATOR), lit(index + 1))


def _field_matches(index: int, pattern: str) -> Column:
    return _get_field(index).rlike(rf"\A{pattern}\z")
