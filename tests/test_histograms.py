"""Tests for histogram binning."""

import pytest

from halfstar.operators.histograms import BinSpec, histogram, histograms
from halfstar.sources.local import create_local_dataframe
from tests.comparing import collect_sorted_rows


def values(spark, numbers):
    return create_local_dataframe(spark, zip(numbers), "x double")


def test_bins_are_centered_right_closed_and_include_empty_bins(spark):
    histogram_df = histogram(
        values(spark, [0.5, 0.75, 1.0, 2.0, None]), "x", BinSpec(width=0.5)
    )
    assert collect_sorted_rows(histogram_df) == [
        (0, 0.25, 0.75, 2),
        (1, 0.75, 1.25, 1),
        (2, 1.25, 1.75, 0),
        (3, 1.75, 2.25, 1),
    ]


def test_first_bin_includes_left_edge(spark):
    assert collect_sorted_rows(
        histogram(values(spark, [-0.25, 0.25]), "x", BinSpec(width=0.5))
    ) == [(0, -0.25, 0.25, 2)]


def test_series_are_binned_independently_and_constant_series_has_one_bin(spark):
    weighted_rows = {"a": [(1.0, 5), (3.0, 2)], "b": [(7.0, 1), (7.0, 1)]}
    series_dfs = {
        name: create_local_dataframe(spark, rows, "x double, w int")
        for name, rows in weighted_rows.items()
    }
    assert collect_sorted_rows(
        histograms("series", series_dfs, "x", BinSpec(3), weight="w")
    ) == [
        ("a", 0, 0.5, 1.5, 5),
        ("a", 1, 1.5, 2.5, 0),
        ("a", 2, 2.5, 3.5, 2),
        ("b", 0, 7.0, 7.0, 2),
    ]


def test_log_bins_report_edges_in_original_units(spark):
    _, lower_edges, upper_edges, counts = zip(
        *collect_sorted_rows(
            histogram(values(spark, [1.0, 3.0, 100.0]), "x", BinSpec(3, log=True))
        )
    )
    assert counts == (2, 0, 1)
    assert [*lower_edges, upper_edges[-1]] == pytest.approx(
        [10**-0.5, 10**0.5, 10**1.5, 10**2.5]
    )


@pytest.mark.parametrize(
    "arguments", [{}, {"count": 3, "width": 1.0}, {"count": 1}, {"width": 0.0}]
)
def test_bin_spec_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        BinSpec(**arguments)
