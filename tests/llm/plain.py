"""Pure-Python reference implementations of conversation repair and the Merkle manifest."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

WHITE_SPACE = " \t\n\v\f\r"
# Maps each role's initial to the roles that may follow it; the empty string is the start state.
ALLOWED_ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def nulls_first(value) -> tuple:
    return value is not None, value


def detect_turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """Return the first matching fault, or None, for each of the ordered ``(role, text)`` pairs."""
    faults, seen = [], set()
    for role, text in turns:
        content = text.strip(WHITE_SPACE)
        checks = {
            "blank": not content,
            "duplicate": (role, text) in seen,
            "truncated": content[-1:] not in ".!?",
        }
        faults.append(next((name for name, applies in checks.items() if applies), None))
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    turns: list[tuple[str, str]],
) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the cost, audit string and repaired turns, by dynamic programming on the best prefix per last role."""

    def expand_with_inserts(prefixes: dict) -> list[tuple]:
        expanded = frontier = list(prefixes.items())
        for _ in range(2):
            frontier = [
                (role[0], (cost + 2, audit + "I", [*prefix, (role, "")]))
                for last_role, (cost, audit, prefix) in frontier
                for role in ("user", "assistant")
                if role[0] in ALLOWED_ROLE_TRANSITIONS[last_role]
            ]
            expanded = expanded + frontier
        return expanded

    best = {"": (0, "", [])}
    for (role, text), fault in zip(turns, detect_turn_faults(turns)):
        candidates = defaultdict(list)
        for last_role, (cost, audit, prefix) in expand_with_inserts(best):
            candidates[last_role].append((cost + 3, audit + "D", prefix))
            for edit, edit_cost, new_role in [
                ("K", 0, role),
                ("R", 2, "user"),
                ("R", 2, "assistant"),
            ]:
                if (
                    fault in (None, "truncated")
                    and new_role
                    and new_role[0] in ALLOWED_ROLE_TRANSITIONS[last_role]
                ):
                    candidates[new_role[0]].append(
                        (
                            cost + edit_cost + bool(fault),
                            audit + edit,
                            [*prefix, (new_role, text)],
                        )
                    )
        best = {last_role: min(repairs) for last_role, repairs in candidates.items()}
    return min(
        repair
        for last_role, repair in expand_with_inserts(best)
        if last_role in ("", "a")
    )


def group_turns_by_conversation(rows: Iterable[tuple]) -> dict[int | None, list[tuple]]:
    """Return each conversation's sorted ``(turn, role, text)`` tuples, replacing null roles and texts with a space."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn, " " if role is None else role, " " if text is None else text)
        )
    return {
        conv_id: sorted(
            conversations[conv_id], key=lambda row: (nulls_first(row[0]), row[1:])
        )
        for conv_id in sorted(conversations, key=nulls_first)
    }


def build_repair_report(rows: Iterable[tuple]) -> list[tuple]:
    """Build the repair report for ``(conv_id, turn, role, text)`` rows, sorted by conversation ID."""
    report = []
    for conv_id, sorted_rows in group_turns_by_conversation(rows).items():
        turn_numbers, turns = {row[0] for row in sorted_rows} - {None}, [
            row[1:] for row in sorted_rows
        ]
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        counts = map(
            detect_turn_faults(turns).count, ("blank", "duplicate", "truncated")
        )
        n_illegal = sum(
            first[0][:1] + second[0][:1] not in ("su", "ua", "au")
            for first, second in pairwise(turns)
        )
        cost, audit, repaired = find_min_cost_repair(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
        report.append(
            (
                conv_id,
                n_gaps,
                *counts,
                n_illegal,
                cost,
                audit,
                sha256("\n".join(map(":".join, repaired))),
            )
        )
    return report


def compute_leaf_hash(row: tuple) -> str:
    """Return the Merkle leaf hash of a ``(doc_id, source, lang, n_chars, text)`` row."""
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(
    digests: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and an inclusion proof per digest, listing its left and right siblings at each level."""
    proofs, indices = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for proof, index in zip(proofs, indices):
            start = index - index % fan_out
            proof.append(
                (
                    "".join(digests[start:index]),
                    "".join(digests[index + 1 : start + fan_out]),
                )
            )
        digests = [
            sha256(*digests[start : start + fan_out])
            for start in range(0, len(digests), fan_out)
        ]
        indices = [index // fan_out for index in indices]
    return digests[0], proofs


def build_manifest_entries(rows: list[tuple], fan_out: int = 8) -> list[tuple]:
    """Return ``(row, leaf, subroot, root, proof)`` tuples in leaf order."""
    if not rows:
        return []
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            nulls_first(row[2]),
            nulls_first(row[0]),
            compute_leaf_hash(row),
        ),
    ):
        rows_by_lang[row[2]].append(row)
    trees = [
        build_merkle_tree([compute_leaf_hash(row) for row in group], fan_out)
        for group in rows_by_lang.values()
    ]
    root, upper_proofs = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (row, compute_leaf_hash(row), subroot, root, lower_proof + upper_proof)
        for group, (subroot, lower_proofs), upper_proof in zip(
            rows_by_lang.values(), trees, upper_proofs
        )
        for row, lower_proof in zip(group, lower_proofs)
    ]


def compute_root_from_proof(digest: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        digest = sha256(left_siblings, digest, right_siblings)
    return digest
