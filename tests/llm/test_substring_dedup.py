"""Tests for substring deduplication against a brute-force index of all word windows."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import shared_passages, substring_dedup
from halfstar.llm.corpus import select_texts
from halfstar.llm.substring_dedup import dedup_substrings
from halfstar.llm.suffix_automaton import WordAutomaton
from halfstar.sources.local import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_documents_df, generate_random_text

byte_strings = st.text("abc", max_size=20).map(str.encode)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_dedup(rows: list[tuple], window: int) -> list[list[str]]:
    """Return the words of each ``(doc_id, text)`` row after removing windows that also occur under a lower ID."""
    first_doc_by_window, deduped = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split_words(text)
        for start in range(len(words) - window + 1):
            first_doc_by_window.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[tuple(words[start : start + window])] < doc_id
            ):
                removed_positions.update(range(start, start + window))
        deduped.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduped


def assert_matches_brute_force(spark, rows: list[tuple], window: int) -> None:
    docs = create_local_dataframe(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "row long, doc_id long, text string",
    )
    actual = dedup_substrings(docs.repartition(3), window).orderBy("row").collect()
    assert [split_words(row.text) for row in actual] == brute_force_dedup(rows, window)
    assert [row.n_words for row in actual] == [
        len(split_words(text)) for _, text in rows
    ]
    assert all(
        row.n_removed == row.n_words - len(split_words(row.text)) for row in actual
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(byte_strings, max_size=5), byte_strings, st.integers(0, 5))
def test_matching_statistics_use_only_earlier_items(items, text, n_items):
    earlier_items = items[:n_items]
    assert WordAutomaton(items).matching_statistics(text, n_items) == [
        max(
            (
                end - start
                for start in range(end)
                if any(text[start:end] in item for item in earlier_items)
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]


def test_removes_passages_of_at_least_fifty_words_from_later_documents(spark):
    passage = generate_random_text(1, 60).split()
    texts = [
        " ".join(passage * 2),
        "Über\n" + "\t\n".join(passage) + "  out",
        " ".join(["just", *passage[5:55], "enough"]),
        " ".join(passage[5:54]),
        " ".join(passage).upper(),
        None,
    ]
    assert collect_sorted_rows(
        dedup_substrings(make_documents_df(spark, texts)), "doc_id"
    ) == [
        (0, texts[0], 120, 0, []),
        (1, "Über\n  out", 62, 60, [(1, 61)]),
        (2, "just  enough", 52, 50, [(1, 51)]),
        *[(3, texts[3], 49, 0, []), (4, texts[4], 60, 0, []), (5, None, 0, 0, [])],
    ]


@pytest.mark.parametrize(
    ("window", "session"), [(1, "spark"), (6, "spark"), (9, "nothing_broadcast")]
)
def test_small_vocabulary_texts_match_brute_force_across_many_shards(
    request, monkeypatch, window, session
):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 300)
    monkeypatch.setattr(substring_dedup, "STREAMED_WORDS", 500)
    monkeypatch.setattr(shared_passages, "WINDOWS_PER_PASSAGE", 16)
    rng = random.Random(window)
    ids = [None, None, *(rng.randrange(-20, 60) for _ in range(80))]
    rows = [
        (doc_id, " ".join(rng.choices(["a", "é", "A"], k=rng.randrange(90))))
        for doc_id in ids
    ]
    assert_matches_brute_force(
        request.getfixturevalue(session), rows + rows[:9] + [(70, "a " * 300)], window
    )


def test_large_groups_of_exact_and_near_duplicates_match_brute_force(
    nothing_broadcast, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "STREAMED_WORDS", 20_000)
    rng = random.Random(0)
    article = generate_random_text(1, 1500).split()
    footer = generate_random_text(2, 55)
    # Generate synthetic near-duplicates by replacing about 2% of the words.
    near_duplicates = [
        " ".join(word if rng.random() > 0.02 else "edit" for word in article)
        for _ in range(60)
    ]
    texts = [
        *near_duplicates,
        *[generate_random_text(3, 200)] * 100,
        *(f"{generate_random_text(10 + n, 70)} {footer}" for n in range(100)),
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(nothing_broadcast, list(enumerate(texts)), 50)


def test_hot_shard_automata_are_broadcast_and_others_built_on_demand(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 200)
    monkeypatch.setattr(substring_dedup, "MAX_BROADCAST_AUTOMATA_BYTES", 60_000)
    select_shards = substring_dedup._busiest_shards
    broadcast_shards = []
    monkeypatch.setattr(
        substring_dedup,
        "_busiest_shards",
        lambda *args: broadcast_shards.extend(select_shards(*args)) or broadcast_shards,
    )
    texts = [
        f"{generate_random_text(100 + n, 20)} {generate_random_text(min(n // 2, 40), 55)}"
        for n in range(300)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 50)
    assert 1 <= len(broadcast_shards) <= 5


def test_texts_sharing_a_doc_id_are_dedup_sources_regardless_of_partitioning(spark):
    words = generate_random_text(1, 80).split()
    variants = [
        " ".join(words[:position] + ["other"] + words[position + 1 :])
        for position in (10, 20, 60, 70)
    ]
    rows = [
        (1, variants[0]),
        (1, variants[1]),
        (1, variants[2]),
        (1, variants[3]),
        (2, variants[0]),
        (3, variants[1]),
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_candidate_passages_exclude_unique_text(spark):
    texts = [generate_random_text(n, 2000) for n in range(20)] + [
        f"{generate_random_text(30 + n, 1000)} {generate_random_text(99, 60)}"
        for n in range(2)
    ]
    passages = shared_passages.find_candidate_passages(
        select_texts(make_documents_df(spark, texts)), 50
    ).collect()
    assert {row.doc_id for row in passages} == {20, 21}
    assert sum(row.n_words for row in passages) <= 2 * (60 + 25)
