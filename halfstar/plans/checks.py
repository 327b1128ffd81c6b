"""Data quality checks that run on a job's staged output before it is committed."""

import logging

from pyspark.sql import DataFrame

from halfstar.operators.joins import union_with_label
from halfstar.operators.splits import flag_covered

logger = logging.getLogger(__name__)


class DataCheckError(RuntimeError):
    """Raised when a job's output fails a data quality check. The output is not committed."""


def check_row_counts_match(source_df: DataFrame, **outputs: DataFrame) -> None:
    """Raise `DataCheckError` unless the row counts of the named ``outputs`` sum to that of ``source_df``."""
    labelled = union_with_label(
        "name", {name: df.select() for name, df in {"": source_df, **outputs}.items()}
    )
    counts = dict(labelled.groupBy("name").count().collect())
    expected = counts.pop("", 0)
    if sum(counts.values()) != expected:
        raise DataCheckError(
            f"Expected {expected} rows in {' + '.join(outputs)}, but found {counts}"
        )
    logger.info("All %d rows are accounted for: %s", expected, counts)


def check_id_coverage(training: DataFrame, held_out: DataFrame) -> None:
    """Raise `DataCheckError` unless every user and movie in ``held_out`` also appears in ``training``."""
    if n_uncovered := flag_covered(held_out, training).filter("NOT covered").count():
        raise DataCheckError(
            f"{n_uncovered} held-out rows have a user or movie that the training rows lack"
        )
