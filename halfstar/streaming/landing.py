"""Streaming ingestion of raw rating files as they land."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.validation import check_rating_lines
from halfstar.streaming import sinks
from halfstar.streaming.sinks import OutputTable, summed_by

RATINGS = OutputTable("ratings")
QUARANTINE = OutputTable("quarantine")
DISTRIBUTION = OutputTable(
    "distribution", summed_by("rating", first_epoch_s=F.min, last_epoch_s=F.max)
)


def ingest_rating_files(
    lines: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to `RATINGS` and invalid lines to `QUARANTINE`, and update `DISTRIBUTION`.

    The distribution holds the count and the earliest and latest timestamp per rating value, plus a null-rating
    row that counts the quarantined lines. Each write carries its batch label, so replays are idempotent: a
    replayed batch completes any interrupted writes without duplicating rows.
    """
    outputs = (RATINGS, QUARANTINE, DISTRIBUTION)
    ratings, quarantine, distribution = (
        output.open(lines.sparkSession, output_dir) for output in outputs
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        valid_df, invalid_df = check_rating_lines(batch)
        timestamp_exprs = ("epoch_s AS first_epoch_s", "epoch_s AS last_epoch_s")
        rating_counts = ratings.add(valid_df, label).selectExpr(
            "rating", "1L AS n", *timestamp_exprs
        )
        quarantine_counts = quarantine.add(invalid_df, label).selectExpr("1L AS n")
        distribution.add(
            rating_counts.unionByName(quarantine_counts, allowMissingColumns=True),
            label,
        )

    return sinks.start(lines, write_batch, output_dir, trigger_interval)
