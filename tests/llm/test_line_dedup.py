"""Tests for line deduplication: Bloom filter candidates and which occurrences are removed."""

import pytest

from halfstar.llm import line_dedup
from halfstar.llm.corpus import select_texts
from halfstar.llm.line_dedup import dedup_lines, find_candidate_lines
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_documents_df


def test_bloom_filter_finds_all_duplicates_with_few_false_positives_regardless_of_broadcast(
    spark, monkeypatch
):
    unique_lines = [f"single {n}" for n in range(30_000)]
    repeated_lines = [f"repeated {n}" for n in range(3000)]
    texts = select_texts(
        make_documents_df(spark, unique_lines + repeated_lines + repeated_lines)
    )
    candidates = collect_sorted_rows(find_candidate_lines(texts, 1).select("doc_id"))
    assert candidates[-6000:] == list(zip(range(30_000, 36_000)))
    assert 0 < len(candidates[:-6000]) < 0.01 * len(unique_lines)
    assert dedup_lines(texts, min_documents=2).filter("n_dropped > 0").count() == 6000

    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_FILTER_BYTES", 0)
    assert (
        collect_sorted_rows(find_candidate_lines(texts, 1).select("doc_id"))
        == candidates
    )


def test_keep_first_retains_first_occurrence_and_lines_below_min_documents(spark):
    filler = "\n".join(f"pair {n}" for n in range(200))
    docs = make_documents_df(
        spark, ["a\n Menu\nmenu\n", "MENU\t\nb\nb\nb\n", "menu", None, filler, filler]
    )
    deduped = dedup_lines(docs, min_documents=3, keep_first=True)
    assert collect_sorted_rows(deduped) == [
        *[
            (0, "a\n Menu\n", 4, 1),
            (1, "b\nb\nb\n", 5, 1),
            (2, "", 1, 1),
            (3, None, 1, 0),
        ],
        *[(4, filler, 200, 0), (5, filler, 200, 0)],
    ]


@pytest.mark.parametrize("session", ["spark", "nothing_broadcast"])
def test_duplicate_documents_match_first_copy_or_become_empty(request, session):
    texts = ["a\nmenu\nmenu"] * 2 + ["b\nmenu"] * 2 + ["c\nmenu\nd"] * 3
    deduped = dedup_lines(
        make_documents_df(request.getfixturevalue(session), texts),
        min_documents=3,
        keep_first=True,
    )
    assert [row.text for row in deduped.orderBy("doc_id").collect()] == [
        "a\nmenu",
        "a\nmenu",
        "b",
        "b",
        "c\nd",
        "",
        "",
    ]


def test_keys_lowercase_only_ascii_and_min_length_counts_characters(spark):
    docs = make_documents_df(spark, ["éé\nÉtés\nlong\n\xa0pad", "éé\nétés\nLONG\npad"])
    deduped = dedup_lines(docs, min_documents=2, min_length=3)
    assert collect_sorted_rows(deduped.select("doc_id", "text")) == [
        (0, "éé\nÉtés\n\xa0pad"),
        (1, "éé\nétés\npad"),
    ]


def test_rejects_min_documents_below_two(spark):
    with pytest.raises(ValueError, match="two documents"):
        dedup_lines(make_documents_df(spark, []), min_documents=1)
