"""Minimum-cost edits that make conversation turns alternate, found with iterative-deepening A* (Korf, 1985).

A sequence of turns is encoded as two strings with one character per turn: ``initials`` (s, u, a, or x for any other
role) and ``faults`` (b blank, d duplicate, t truncated, - none). A well-formed conversation's initials match
``(s?(ua)+)?``. An ``audit`` is an edit script with one character per edit: Delete, Insert, Keep or Rerole (change role).
"""

from collections.abc import Callable, Iterator
from enum import IntEnum
from functools import lru_cache
from math import inf
from typing import NamedTuple

DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATED_COST = 1

_MUST_GO = "bd"
_LEAST_FIX = min(INSERT_COST, REROLE_COST, DELETE_COST - TRUNCATED_COST)


class After(IntEnum):
    """The role of the last turn in the repaired prefix."""

    NOTHING = 0
    SYSTEM = 1
    USER = 2
    ASSISTANT = 3

    @property
    def reply(self) -> "After":
        """The role assigned to the next turn if it is inserted or has its role changed."""
        return After.ASSISTANT if self is After.USER else After.USER


class Repair(NamedTuple):
    """An edit script and its total cost."""

    cost: int
    audit: str


_State = tuple[int, After]
_ROLE_OF = {"s": After.SYSTEM, "u": After.USER, "a": After.ASSISTANT}


@lru_cache(maxsize=1 << 14)
def cheapest_repair(
    initials: str, faults: str, start: After = After.NOTHING, end: After | None = None
) -> Repair | None:
    """Return the minimum-cost repair, breaking ties in ASCII order, or None if no repair exists.

    When repairing part of a conversation, ``start`` is the role of the preceding turn, and ``end`` is the required
    final role once the last turn has been processed. If ``end`` is None, the repair must complete the conversation.

    Each iteration runs a depth-first search, trying edits in ASCII order and pruning where cost plus heuristic exceeds
    the bound. The bound never exceeds the optimal cost, so the first path to reach a goal is optimal. A transposition
    table stores a lower bound on each failed state's remaining cost, so it is not expanded again on a smaller budget.
    """
    heuristic = _build_cost_heuristic(initials, faults, end)
    initial_state = (0, start)
    goals = {
        (len(initials), role)
        for role in ((After.NOTHING, After.ASSISTANT) if end is None else (end,))
    }
    transposition_table: dict[_State, float] = {}

    def get_lower_bound(state: _State) -> float:
        return (
            transposition_table[state]
            if state in transposition_table
            else heuristic(state)
        )

    def get_successors(state: _State) -> Iterator[tuple[str, int, _State]]:
        return _edits(initials, faults, state, may_append=end is None)

    while (bound := get_lower_bound(initial_state)) < inf:
        path = [("", 0, initial_state, get_successors(initial_state))]
        while path:
            _, path_cost, state, successors = path[-1]
            if state in goals:
                return Repair(path_cost, "".join(step[0] for step in path))
            for edit, cost, next_state in successors:
                if path_cost + cost + get_lower_bound(next_state) <= bound:
                    path.append(
                        (edit, path_cost + cost, next_state, get_successors(next_state))
                    )
                    break
            else:
                transposition_table[state] = min(
                    (
                        cost + get_lower_bound(child)
                        for _, cost, child in get_successors(state)
                    ),
                    default=inf,
                )
                path.pop()
    return None


def replay_edits(
    initials: str, audit: str, start: After = After.NOTHING
) -> list[tuple[int | None, str | None]]:
    """Apply an edit script and return each turn's original index (None if inserted) and new role (None if kept)."""
    turns, position, last_role = [], 0, start
    for edit in audit:
        if edit != "D":
            last_role = _ROLE_OF[initials[position]] if edit == "K" else last_role.reply
            turns.append(
                (
                    None if edit == "I" else position,
                    None if edit == "K" else last_role.name.lower(),
                )
            )
        position += edit != "I"
    return turns


def _edits(
    initials: str, faults: str, state: _State, may_append: bool
) -> Iterator[tuple[str, int, _State]]:
    """Yield ``(edit, cost, next_state)`` for each edit that keeps the prefix well-formed, in ASCII order."""
    position, last_role = state
    expected_role = last_role.reply
    if position == len(initials):
        if may_append:
            yield "I", INSERT_COST, (position, expected_role)
        return
    yield "D", DELETE_COST, (position + 1, last_role)
    yield "I", INSERT_COST, (position, expected_role)
    if faults[position] not in _MUST_GO:
        role = _ROLE_OF.get(initials[position])
        penalty = TRUNCATED_COST * (faults[position] == "t")
        if role is expected_role or (
            role is After.SYSTEM and last_role is After.NOTHING
        ):
            yield "K", penalty, (position + 1, role)
        yield "R", REROLE_COST + penalty, (position + 1, expected_role)


def _build_cost_heuristic(
    initials: str, faults: str, end: After | None
) -> Callable[[_State], float]:
    """Build an admissible heuristic: the unavoidable cost of the remaining faults plus the cost of a relaxed problem.

    In the relaxed problem, a single fix resolves a turn with the wrong role and allows either role to follow.
    """
    final_expected_role = After.USER if end is None else end.reply
    fault_costs = [0]
    fix_counts = [
        {
            role: int(role is not final_expected_role)
            for role in (After.USER, After.ASSISTANT)
        }
    ]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        suffix_fixes = fix_counts[-1]
        if fault in _MUST_GO:
            fault_costs.append(fault_costs[-1] + DELETE_COST)
            fix_counts.append(suffix_fixes)
        else:
            fault_costs.append(fault_costs[-1] + TRUNCATED_COST * (fault == "t"))
            mismatch_fixes = 1 + min(suffix_fixes.values())
            fix_counts.append(
                {
                    role: (
                        suffix_fixes[role.reply]
                        if _ROLE_OF.get(initial) is role
                        else mismatch_fixes
                    )
                    for role in suffix_fixes
                }
            )

    def estimate_cost(state: _State) -> float:
        n_remaining = len(initials) - state[0]
        last_role = state[1]
        if end in (After.NOTHING, After.SYSTEM):
            return (
                inf
                if last_role > end
                else max(n_remaining - (last_role < end), 0) * DELETE_COST
            )
        may_keep_system = last_role is After.NOTHING
        return fault_costs[n_remaining] + _LEAST_FIX * max(
            fix_counts[n_remaining][last_role.reply] - may_keep_system, 0
        )

    return estimate_cost
