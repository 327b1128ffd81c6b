"""Tests for benchmark decontamination, including the suffix automaton against a brute-force window search."""

import pickle
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import decontamination
from halfstar.llm.decontamination import decontaminate
from halfstar.llm.queries import read_input
from halfstar.llm.suffix_automaton import SuffixAutomaton
from halfstar.llm.window_screen import find_candidate_texts
from halfstar.sources.local import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_documents_df, generate_random_text

word_lists = st.lists(st.integers(0, 2), max_size=25)


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.tuples(word_lists, st.integers(1, 6)), max_size=6), word_lists)
def test_automaton_matches_brute_force_window_search(items, text):
    automaton = SuffixAutomaton(
        [item for item, _ in items], [window for _, window in items]
    )
    assert set(automaton.matches(text)) == {
        (start, start + window, item_index)
        for item_index, (item, window) in enumerate(items)
        for item_start in range(len(item) - window + 1)
        for start in range(len(text))
        if text[start : start + window] == item[item_start : item_start + window]
    }


def test_removes_spans_meeting_length_or_coverage_threshold(spark):
    items = create_local_dataframe(
        spark,
        [("long", "a b c d e f g h i j"), ("short", "w x y zé")],
        "item_id string, text string",
    )
    docs = make_documents_df(
        spark, ["Über: B, c;  D e. Then x y zé!", "a b c - w x", "a b", "c d", None]
    ).coalesce(1)
    cleaned = decontaminate(
        docs.sortWithinPartitions("doc_id"), items, window_words=4, item_coverage=0.75
    )
    assert collect_sorted_rows(cleaned, "doc_id") == [
        (0, "Über: . Then !", 9, 7, [(1, 5), (6, 9)], ["long", "short"], 7),
        *[
            (1, "a b c - w x", 5, 0, [], [], 0),
            (2, "a b", 2, 0, [], [], 0),
            (3, "c d", 2, 0, [], [], 0),
        ],
        (4, None, 0, 0, [], [], 0),
    ]


@pytest.mark.parametrize("automaton_bytes", [decontamination.AUTOMATON_BYTES, 50])
def test_removes_passages_formed_by_earlier_removals(
    spark, monkeypatch, automaton_bytes
):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", automaton_bytes)
    inner = generate_random_text(1, 12)
    middle = generate_random_text(2, 18).split()
    outer = generate_random_text(3, 18).split()
    items = create_local_dataframe(
        spark,
        enumerate([inner, " ".join(middle), " ".join(outer)]),
        "item_id long, text string",
    )
    nested = " ".join(
        ["Start", *outer[:9], *middle[:9], inner, *middle[9:], *outer[9:], "end"]
    )
    cleaned = decontaminate(make_documents_df(spark, [nested, f"only {inner}"]), items)
    assert collect_sorted_rows(cleaned, "doc_id") == [
        (0, "Start  end", 50, 12, [(19, 31)], ["0"], 48),
        (1, "only ", 13, 12, [(1, 13)], ["0"], 12),
    ]


def test_automaton_serialized_size_and_peak_memory_are_bounded_per_word():
    rng, n_words = np.random.default_rng(0), 30_000
    items = [
        memoryview(item) for item in (rng.zipf(1.2, n_words) % 60_000).reshape(-1, 50)
    ]
    tracemalloc.start()
    try:
        automaton = SuffixAutomaton(items, [10] * len(items))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(pickle.dumps(automaton)) < 60 * n_words and peak_bytes < 140 * n_words


def test_sharding_benchmark_across_automata_preserves_result(medium, monkeypatch):
    docs, items = (
        read_input(medium.spark, medium.folder, name)
        for name in ("documents", "benchmark")
    )
    unsharded = decontaminate(docs, items)
    assert unsharded.filter("n_hit > 0").count() > 0
    assert decontaminate(unsharded, items).filter("n_hit > 0").count() == 0
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 4000)
    assert collect_sorted_rows(
        decontaminate(docs, items), "doc_id"
    ) == collect_sorted_rows(unsharded, "doc_id")


def test_large_benchmark_texts_are_not_collected_to_driver(
    nothing_broadcast, monkeypatch
):
    passages = [generate_random_text(n, 30) for n in range(12)]
    item_rows = [
        *enumerate(passages),
        (12, passages[0]),
        (None, "two words"),
        (13, None),
    ]
    items = create_local_dataframe(
        nothing_broadcast, item_rows, "item_id long, text string"
    )
    texts = [
        f"{passages[0]} {generate_random_text(100 + n, 20)} {passages[n % 12]}"
        for n in range(40)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "Two words!"),
        (50, None),
        (51, generate_random_text(200, 50)),
    ]
    docs = create_local_dataframe(nothing_broadcast, rows, "doc_id long, text string")
    expected = collect_sorted_rows(decontaminate(docs, items), "doc_id")

    collected_columns = []
    original_to_arrow = type(docs).toArrow
    monkeypatch.setattr(
        type(docs),
        "toArrow",
        lambda df: collected_columns.extend(df.columns) or original_to_arrow(df),
    )
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 1000)
    monkeypatch.setattr(decontamination, "SEARCHED_BYTES", 2000, raising=False)
    assert collect_sorted_rows(decontaminate(docs, items), "doc_id") == expected
    assert "text" not in collected_columns


def test_prefilter_keeps_exactly_the_texts_with_a_matching_window(spark):
    items = make_documents_df(spark, ["a b c d e", "Solo", "x y", "...", None])
    contaminated = ["z B, c; D!", "c d e", "one solo part", "x-y"]
    clean = [
        "a b",
        "c z d e",
        "y x",
        "y",
        "",
        None,
        *(f"a b {n} d e" for n in range(500)),
    ]
    texts = make_documents_df(spark, contaminated + clean)
    assert sorted(
        row.text
        for row in find_candidate_texts(texts, items, lambda n: min(n, 3)).collect()
    ) == sorted(contaminated)
    assert find_candidate_texts(
        texts, make_documents_df(spark, [None]), lambda n: 1
    ).isEmpty()
