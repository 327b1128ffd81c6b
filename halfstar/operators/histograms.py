"""Compute histograms as DataFrames.

Bins are centred on multiples of their width and closed on the right; the first also includes its left edge.
Empty bins between non-empty ones are returned with a count of zero.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence

from halfstar.functions import scale
from halfstar.functions.catalog import count_genres
from halfstar.functions.columns import sql_double
from halfstar.operators.joins import broadcast_if_small, union_with_label
from halfstar.operators.totals import avg_rating, overall_mean

EDGE_TOLERANCE = 1e-8  # in bin widths; a value just past an edge due to rounding error stays in the lower bin
MIN_SPREAD = 1e-9  # values closer together than this are treated as equal


@dataclass(frozen=True)
class BinSpec:
    """Binning options: a fixed ``width``, or ``count`` bins fitted to the range (one bin if all values are equal).

    With ``log``, bins have equal width on a log10 scale, and their edges are reported in the original unit.
    """

    count: int | None = None
    width: float | None = None
    log: bool = False

    def __post_init__(self) -> None:
        if (self.count is None) == (self.width is None):
            raise ValueError("Give either a count or a width")
        if self.count < 2 if self.width is None else self.width <= 0:
            raise ValueError("A histogram needs at least two bins, or a positive width")


def histogram(
    df: DataFrame, column: str, bins: BinSpec, weight: str | None = None
) -> DataFrame:
    """Bin the non-null values of ``column`` as ``bin, lo, hi, n``; ``weight`` names an optional frequency column."""
    values = _select_weighted_values(df, column, bins, weight)
    grid = values.select(_build_bin_grid(bins))
    return _count_bins(values.withColumn("grid", grid.scalar()), grid, bins)


def histograms(
    label: str,
    series: Mapping[str, DataFrame],
    column: str,
    bins: BinSpec,
    weight: str | None = None,
) -> DataFrame:
    """Return a `histogram` of each named DataFrame in a single table, with the names in the ``label`` column."""
    values = union_with_label(
        label,
        {
            name: _select_weighted_values(df, column, bins, weight)
            for name, df in series.items()
        },
    )
    grids = values.groupBy(label).agg(_build_bin_grid(bins))
    return _count_bins(
        values.join(broadcast_if_small(grids, at_most=len(series)), label),
        grids,
        bins,
        label,
    )


def rating_histogram(by_rating: DataFrame) -> DataFrame:
    """Count ratings in half-star bins and add their overall mean, given totals per ``rating``."""
    bin_counts = histogram(
        by_rating, "rating", BinSpec(width=scale.RATING_STEP), weight="n"
    )
    return bin_counts.withColumn("mean_rating", overall_mean(by_rating))


def mean_rating_histograms(
    totals_by_grain: Mapping[str, DataFrame], bins: int = 25
) -> DataFrame:
    """Return a histogram of group mean ratings for each grain of the same ratings, with the overall mean."""
    means = {
        grain: totals.select(avg_rating()) for grain, totals in totals_by_grain.items()
    }
    bin_counts = histograms("grain", means, "avg_rating", BinSpec(bins))
    return bin_counts.withColumn(
        "mean_rating", overall_mean(next(iter(totals_by_grain.values())))
    )


def activity_histograms(
    totals_by_grain: Mapping[str, DataFrame], bins: int = 25
) -> DataFrame:
    """Return a log-scale histogram of rating counts per group for each grain."""
    return histograms("grain", totals_by_grain, "n", BinSpec(bins, log=True))


def genre_count_histograms(by_movie: DataFrame, bins: int = 25) -> DataFrame:
    """Return histograms of the number of genres per movie and per rating."""
    genre_counts = by_movie.withColumn("n_genres", count_genres("genres"))
    counts_by_grain = {
        "movie": genre_counts.withColumn("n", lit(1)),
        "rating": genre_counts,
    }
    return histograms("grain", counts_by_grain, "n_genres", BinSpec(bins), weight="n")


def _select_weighted_values(
    df: DataFrame, column: str, bins: BinSpec, weight: str | None
) -> DataFrame:
    value_expr = f"log10({column})" if bins.log else f"double({column})"
    return df.selectExpr(f"{value_expr} AS x", f"bigint({weight or 1}) AS n").filter(
        "x IS NOT NULL"
    )


def _build_bin_grid(bins: BinSpec) -> Column:
    """Build an aggregate expression for the grid's origin, bin width and maximum value. A ``flat`` grid has one bin."""
    value_range = "(max(x) - min(x))"
    width = (
        sql_double(bins.width) if bins.width else f"({value_range} / {bins.count - 1})"
    )
    is_flat = "false" if bins.width else f"{value_range} < {MIN_SPREAD}"
    origin = f"{width} / 2 + floor((min(x) - {width} / 2) / {width}) * {width}"
    return expr(
        f"struct(IF({is_flat}, min(x), {origin}) AS origin, IF({is_flat}, {value_range}, {width}) AS width,"
        f" max(x) AS top, {is_flat} AS flat) AS grid"
    )


def _count_bins(
    values: DataFrame, grids: DataFrame, bins: BinSpec, *group_keys: str
) -> DataFrame:
    """Sum the weights per bin. ``values`` must have a ``grid`` column.

    A zero-count row is added for every bin of every grid so that empty bins appear in the result.
    """

    def bin_edge(index_expr: str) -> Column:
        position = expr(f"origin + ({index_expr}) * width")
        return F.pow(10.0, position) if bins.log else position

    binned = values.select(*group_keys, "grid", _bin_index("x").alias("bin"), "n")
    zeros = grids.select(
        *group_keys, "grid", explode(sequence(lit(0), _bin_index("grid.top"))), lit(0)
    )
    bin_counts = (
        binned.union(zeros)
        .groupBy(*group_keys, "grid.origin", "grid.width", "bin")
        .agg(F.sum("n").alias("n"))
    )
    return bin_counts.select(
        *group_keys,
        "bin",
        bin_edge("bin").alias("lo"),
        bin_edge("bin + 1").alias("hi"),
        "n",
    )


def _bin_index(value_expr: str) -> Column:
    index_expr = f"greatest(0, ceil(({value_expr} - grid.origin) / grid.width - {EDGE_TOLERANCE}) - 1)"
    return expr(
        f"CASE WHEN {value_expr} IS NULL THEN NULL WHEN grid.flat THEN 0 ELSE int({index_expr}) END"
    )
