"""Tests for parsing and validating ``::``-delimited text. The malformed lines are synthetic."""

import gzip

from pyspark.sql.functions import col

from halfstar.operators.validation import (
    check_movie_lines,
    check_rating_lines,
    deduplicate_movies,
)
from halfstar.sources.delimited import (
    with_line_numbers,
    read_lines,
    read_movies,
    read_ratings,
)
from tests.awkward import BAD_RATING_LINES
from tests.comparing import collect_sorted_rows
from tests.frames import make_lines_df


def test_read_ratings_nulls_only_unparseable_fields(spark, tmp_path):
    expected = {
        "1::2::3.5::4": (1, 2, 3.5, 4),
        " 007 :: +2 :: -9 :: -4 ::extra": (7, 2, -9.0, -4),
        "3.7::x::NaN::1e3": (None, None, None, None),
        '9223372036854775807::9223372036854775808::"3"::4\t': (
            2**63 - 1,
            None,
            None,
            None,
        ),
        "1::2::3,5": (1, 2, None, None),
        "1:::2::3.::": (1, None, None, None),
        "\t": (None, None, None, None),
    }
    (tmp_path / "ratings.dat").write_bytes("\r\n".join(["", *expected, "   "]).encode())
    assert [tuple(row) for row in read_ratings(spark, str(tmp_path)).collect()] == list(
        expected.values()
    )


def test_read_movies_preserves_text_fields_verbatim(spark, tmp_path):
    expected = {
        '1::"Quoted Tale, The: Part 2 (1995)::A|B': (
            1,
            '"Quoted Tale, The: Part 2 (1995)',
            "A|B",
        ),
        "2:: Café\t\\ (2001) :: a|": (2, " Café\t\\ (2001) ", " a|"),
        "3::a:::b::c": (3, "a", ":b"),
        "#4::::A": (None, None, "A"),
        "5::Short": (5, "Short", None),
    }
    (tmp_path / "movies.dat").write_text("\n".join(expected), encoding="utf-8")
    assert [tuple(row) for row in read_movies(spark, str(tmp_path)).collect()] == list(
        expected.values()
    )


def test_line_numbers_are_consecutive_across_splits_and_files(spark, tmp_path):
    lines = ["" if i % 50 == 0 else f"line {i}" for i in range(1, 901)]
    (tmp_path / "a.dat").write_text("\n".join(lines[:100]) + "\n")
    (tmp_path / "b.dat.gz").write_bytes(
        gzip.compress(("\n".join(lines[100:200]) + "\n").encode())
    )
    (tmp_path / "c.dat").write_text("\n".join(lines[200:]) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines_df = read_lines(session, str(tmp_path))
    assert collect_sorted_rows(with_line_numbers(lines_df)) == list(
        enumerate(lines, start=1)
    )
    assert collect_sorted_rows(with_line_numbers(lines_df, col("line") == "")) == [
        (i, "") for i in range(50, 901, 50)
    ]


def test_rejected_rating_line_reports_first_failed_check(spark):
    expected_reasons = {
        "": "field_count",
        "x::x::x::x::x": "field_count",
        "x::x::x::x": "user_id",
        "1::-2::x::x": "movie_id",
        "1::2::.5::x": "rating",
        "1::2::5.5::x": "off_scale",
        "1::1::5.00000000000000001::1": "off_scale",
        "1::2::5::1021583533000": "epoch_s",
    }
    accepted_df, rejected_df = check_rating_lines(
        make_lines_df(spark, [*expected_reasons, " 01 :: 2 :: 03.50 :: 0 "])
    )
    assert {row.line: row.reason for row in rejected_df.collect()} == expected_reasons
    assert collect_sorted_rows(accepted_df) == [(1, 2, 3.5, 0)]


def test_every_invalid_rating_line_is_rejected_with_a_reason(spark):
    accepted_df, rejected_df = check_rating_lines(
        make_lines_df(spark, [*BAD_RATING_LINES, None])
    )
    assert accepted_df.isEmpty()
    assert rejected_df.filter("reason IS NOT NULL").count() == len(BAD_RATING_LINES) + 1


def test_deduplicate_movies_keeps_last_valid_record_even_with_nulls(spark):
    accepted_df, rejected_df = check_movie_lines(
        make_lines_df(spark, ["1::Old::A", "01::::B", "1::Too::Many::C", "x::Id::A"])
    )
    assert collect_sorted_rows(deduplicate_movies(accepted_df)) == [(1, None, "B")]
    assert collect_sorted_rows(rejected_df.select("line_no", "reason")) == [
        (3, "field_count"),
        (4, "movie_id"),
    ]
