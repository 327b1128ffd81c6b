"""Test conversation repair against brute-force and dynamic programming references. All chat turns are synthetic."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import edit_search
from halfstar.llm.conversations import repair_conversations
from halfstar.llm.edit_search import After, cheapest_repair
from halfstar.llm.queries import read_input
from halfstar.sources.local import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import SCHEMAS, read_records

ROLES = ["system", "user", "user", "assistant", "assistant", "tool"]


def brute_force_repair(initials: str, faults: str) -> tuple[int, str]:
    """Return the minimum ``(cost, audit)`` over all ways to edit each turn and insert up to two turns after it."""
    inserts = [(0, "", ""), (2, "I", "u"), (2, "I", "a"), (4, "II", "ua")]
    edit_options = [inserts[:2]]
    for initial, fault in zip(initials, faults):
        penalty = fault == "t"
        keep_or_relabel = [
            (penalty, "K", initial),
            (2 + penalty, "R", "u"),
            (2 + penalty, "R", "a"),
        ]
        edit_options += [[(3, "D", ""), *keep_or_relabel * (fault != "b")], inserts]
    candidates = (zip(*choice) for choice in product(*edit_options))
    is_well_formed = re.compile("(s?(ua)+)?").fullmatch
    return min(
        (sum(costs), "".join(audit))
        for costs, audit, roles in candidates
        if is_well_formed("".join(roles))
    )


def generate_random_turns(seed: int, lengths: list[int]) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            conv_id,
            rng.choice([None, *[rng.randrange(length + 2)] * 20]),
            rng.choice(ROLES),
            rng.choice(["", "Again.", f"Cut {turn}", *[f"Turn {turn}. "] * 4]),
        )
        for conv_id, length in enumerate(lengths)
        for turn in range(length)
    ]


def test_search_matches_brute_force_on_short_conversations():
    cases = [
        turns
        for length in range(3)
        for turns in product(product("suax", "-tb"), repeat=length)
    ]
    cases += random.Random(0).sample(
        list(product(product("suax", "-tb"), repeat=3)), 100
    )
    for turns in cases:
        initials, faults = ("".join(turn[i] for turn in turns) for i in (0, 1))
        assert cheapest_repair(initials, faults) == brute_force_repair(initials, faults)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from(ROLES), st.text("ab. ", max_size=4)), max_size=40
    )
)
def test_search_matches_dynamic_programming_reference(turns):
    initials = "".join(role[0].replace("t", "x") for role, _ in turns)
    faults = "".join((fault or "-")[0] for fault in plain.detect_turn_faults(turns))
    assert cheapest_repair(initials, faults) == plain.find_min_cost_repair(turns)[:2]


def test_memoizing_failed_states_keeps_search_polynomial(monkeypatch):
    calls, original_edits = [], edit_search._edits
    monkeypatch.setattr(
        edit_search,
        "_edits",
        lambda *args, **kwargs: calls.append(1) or original_edits(*args, **kwargs),
    )
    assert cheapest_repair("uxa" * 60, "-" * 180) == (180, "KDK" * 60)
    assert len(calls) < 2 * 180**2


def test_search_returns_none_for_unreachable_end_state():
    assert cheapest_repair("ua", "--", After.USER, After.SYSTEM) is None
    assert cheapest_repair("us", "-b", After.NOTHING, After.SYSTEM) is None
    assert cheapest_repair("us", "--", After.NOTHING, After.SYSTEM) == (3, "DK")


@pytest.mark.parametrize("segment_turns", [1, 7, 256])
def test_report_and_turns_are_independent_of_segment_size(spark, segment_turns):
    rows = generate_random_turns(0, [*range(1, 30), *[3] * 60, 700])
    repaired = repair_conversations(
        create_local_dataframe(spark, rows, SCHEMAS["conversations"]).repartition(4),
        segment_turns,
    )
    assert collect_sorted_rows(repaired.report()) == plain.build_repair_report(rows)
    assert [(row[0], *row[-2:]) for row in collect_sorted_rows(repaired.turns())] == [
        (conv_id, *turn)
        for conv_id, turns in plain.group_turns_by_conversation(rows).items()
        for turn in plain.find_min_cost_repair([turn[1:] for turn in turns])[2]
    ]
    assert (
        repaired.split.selectExpr("max(length(initials))").first()[0] == segment_turns
    )


def test_report_matches_reference_on_all_corpora(corpus):
    rows = read_records(corpus, "conversations", "conv_id", "turn", "role", "text")
    report = repair_conversations(
        read_input(corpus.spark, corpus.folder, "conversations")
    ).report()
    assert collect_sorted_rows(report) == plain.build_repair_report(rows)


def test_segmented_repair_handles_edge_cases_with_broadcast_disabled(
    nothing_broadcast, odd_corpus
):
    rows = read_records(odd_corpus, "conversations", "conv_id", "turn", "role", "text")
    turns = read_input(nothing_broadcast, odd_corpus.folder, "conversations")
    assert collect_sorted_rows(
        repair_conversations(turns, segment_turns=1).report()
    ) == plain.build_repair_report(rows)
