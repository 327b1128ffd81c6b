"""Repair conversations so that user and assistant turns strictly alternate after an optional system turn.

Spark sorts and validates the turns. The minimum-cost edit search (`halfstar.llm.edit_search`) receives only two
characters per turn, a role initial and a fault code, and Spark applies the resulting edits to the texts.

A conversation of up to `SEGMENT_TURNS` turns is shuffled once and searched in one piece. A longer one is range-sorted
into segments of that size. Each segment is searched for every pair of start and end states, and a compact summary
of those searches is used to select the sequence of states that an unsegmented search would have found.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    get,
    length,
    lit,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.corpus import join_measured
from halfstar.llm.edit_search import After, cheapest_repair, replay_edits
from halfstar.operators.joins import join_on, lookup, union_all
from halfstar.operators.ranking import add_row_numbers
from halfstar.sources.scratch import materialize, materialize_with_metrics

SEGMENT_TURNS = 256

_TURN_SORT_COLUMNS = ("turn", "role", "text")
_END_STATES = (*After, None)
_FINAL_STATE_INDEX = _END_STATES.index(None)
_EDITS_DDL = "cost long, audit string, steps array<struct<source: int, role: string>>"
_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(
        ["conv_id", "first_turn", "last_turn", "n_numbers", "cost"], pa.int64()
    )
    | dict.fromkeys(["initials", "faults", "audit", "repaired_sha256"], pa.string())
)


@dataclass(frozen=True)
class RepairedConversations:
    """Repaired segments of single-segment (``whole``) and, if any, multi-segment (``split``) conversations."""

    whole: DataFrame
    split: DataFrame | None

    def turns(self) -> DataFrame:
        """Return each ``conv_id``'s repaired ``role`` and ``text``, with ``segment`` and ``position`` as sort keys.

        ``turn`` is the original turn number. Inserted turns have a null number and an empty text.
        """
        segments = union_all(df for df in (self.whole, self.split) if df is not None)
        turns = segments.selectExpr(
            "conv_id", "segment", "posexplode(repaired) AS (position, repaired)"
        )
        return turns.select("conv_id", "segment", "position", "repaired.*")

    def report(self) -> DataFrame:
        """Return fault counts per ``conv_id``, with the ``cost``, ``audit`` and ``repaired_sha256`` of its repair.

        ``gaps`` counts missing turn numbers, ``illegal`` counts invalid role transitions, and ``blank``, ``duplicate``
        and ``truncated`` count turns by their first fault. The digest covers the ``role:text`` lines. SHA-256 cannot
        be parallelized, so the segments of a long conversation are hashed sequentially.
        """
        summaries = _summarize_segments(self.whole).withColumn(
            "repaired_sha256", sha2("transcript", 256)
        )
        summaries = summaries.drop("segment", "transcript")
        if self.split is not None:
            sorted_df = (
                _summarize_segments(self.split)
                .repartition("conv_id")
                .sortWithinPartitions("conv_id", "segment")
            )
            summaries = summaries.unionByName(
                sorted_df.mapInArrow(
                    _merge_summaries, from_arrow_schema(_SUMMARY_SCHEMA)
                )
            )
        fault_types = ("blank", "duplicate", "truncated")
        return summaries.selectExpr(
            "conv_id",
            "IF(n_numbers = 0, 0, try_subtract(last_turn - (n_numbers - 1), first_turn)) AS gaps",
            *(
                f"bigint(length(faults) - length(replace(faults, '{fault[0]}'))) AS {fault}"
                for fault in fault_types
            ),
            "bigint(length(regexp_replace(initials, '[sa](?=u)|u(?=a)', '')) - 1) AS illegal",
            "cost",
            "audit",
            "repaired_sha256",
        )


def repair_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> RepairedConversations:
    """Repair the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) at minimum edit cost.

    Blank turns and duplicates (same role and text as an earlier turn) must be deleted, at cost 3 each. Others may be
    deleted, kept, or relabelled as user or assistant at cost 2, and cost 1 more if retained without a final ``.``,
    ``!`` or ``?``. Inserting an empty turn costs 2. Ties go to the repair whose audit string is first in ASCII order.
    ``segment_turns`` affects only how the work is partitioned, not the result.

    Roles are identified by their first letter. A null role or text becomes a single space. Null turn numbers sort
    first, equal numbers are ordered by role and text, and rows with a null ``conv_id`` form one conversation. Texts are
    compared in full regardless of length. Other columns are ignored, and empty input produces empty output.
    """
    df = turns.select(
        *(col(name).cast("long").alias(name) for name in ("conv_id", "turn")),
        *(
            coalesce(col(name).cast("string"), lit(" ")).alias(name)
            for name in ("role", "text")
        ),
    )
    long_convs = (
        df.groupBy("conv_id")
        .agg((count("*") > segment_turns).alias("is_long"))
        .where("is_long")
    )
    long_convs, metrics = materialize_with_metrics(long_convs, n=count("*"))
    if not metrics["n"]:
        return RepairedConversations(_repair_whole(df), None)
    df = lookup(df, long_convs, "conv_id")
    split_df = _repair_split(df.where("is_long").drop("is_long"), segment_turns)
    return RepairedConversations(_repair_whole(df.where("is_long IS NULL")), split_df)


def _repair_whole(df: DataFrame) -> DataFrame:
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    segments = _build_segments(
        df.repartition("conv_id").withColumns(
            {"segment": lit(0).cast("long"), "seen": is_duplicate}
        )
    )
    return _repair_segments(segments, lit(After.NOTHING.value), lit(_FINAL_STATE_INDEX))


def _repair_split(df: DataFrame, segment_turns: int) -> DataFrame:
    content_hash = unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    df = add_row_numbers(
        df.withColumn("content", content_hash), ["conv_id", *_TURN_SORT_COLUMNS]
    )
    content_counts = df.groupBy("conv_id", "content").agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    df = join_measured(
        df, content_counts.where("n > 1"), "conv_id", "content", extra_bytes=32
    )
    df = df.selectExpr(
        "*",
        f"place DIV {segment_turns} AS segment",
        "coalesce(place > first, false) AS seen",
    )
    segments = materialize(_build_segments(df))
    boundary_costs = arrow_udf(
        _compute_boundary_costs, "costs array<double>, ranks array<int>"
    )("initials", "faults")
    costs_by_conv = segments.select(
        "conv_id", "segment", boundary_costs.alias("options")
    ).groupBy("conv_id")
    boundary_states = costs_by_conv.applyInArrow(
        _select_boundary_states, "conv_id long, segment long, start long, end long"
    )
    return _repair_segments(
        join_on(segments, materialize(boundary_states), "conv_id", "segment"),
        col("start"),
        col("end"),
    )


def _build_segments(df: DataFrame) -> DataFrame:
    """Aggregate each segment's sorted ``turns`` and encode them as ``initials`` and ``faults`` for the edit search."""
    last_char = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    fault_code = (
        when(last_char == "", "b")
        .when(col("seen"), "d")
        .when(last_char.isin(*".!?"), "-")
        .otherwise("t")
    )
    role_initial = expr("IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'x')")
    turn = struct(
        *_TURN_SORT_COLUMNS,
        "seen",
        role_initial.alias("initial"),
        fault_code.alias("fault"),
    )
    segments = df.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    return segments.withColumns(
        {f"{name}s": array_join(f"turns.{name}", "") for name in ("initial", "fault")}
    )


def _repair_segments(
    segments: DataFrame, start_state: Column, end_state: Column
) -> DataFrame:
    """Find each segment's minimum-cost edits between the given boundary states and apply them to its turns."""

    def apply_edit(step: Column) -> Column:
        source_turn = get("turns", step["source"])
        role = coalesce(step["role"], source_turn["role"])
        text = coalesce(source_turn["text"], lit(""))
        return struct(
            source_turn["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    edits = arrow_udf(_search_repairs, _EDITS_DDL).asNondeterministic()(
        "initials", "faults", start_state, end_state
    )
    return segments.withColumn("edits", edits).select(
        *("conv_id", "segment", "initials", "faults", "edits.cost", "edits.audit"),
        array_compact(array_distinct("turns.turn")).alias("numbers"),
        transform("edits.steps", apply_edit).alias("repaired"),
    )


def _summarize_segments(segments: DataFrame) -> DataFrame:
    return segments.selectExpr(
        *("conv_id", "segment", "initials", "faults", "cost", "audit"),
        "array_min(numbers) AS first_turn",
        "array_max(numbers) AS last_turn",
        "bigint(size(numbers)) AS n_numbers",
        r"binary(array_join(transform(repaired, turn -> concat(turn.role, ':', turn.text)), '\n')) AS transcript",
    )


def _search_repairs(
    initials: pa.Array, faults: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.Array:
    results = []
    for roles, fault_codes, start, end in zip(
        *(column.to_pylist() for column in (initials, faults, starts, ends))
    ):
        repair = cheapest_repair(roles, fault_codes, After(start), _END_STATES[end])
        results.append((*repair, replay_edits(roles, repair.audit, After(start))))
    steps_type = pa.list_(pa.struct({"source": pa.int32(), "role": pa.string()}))
    return pa.array(
        results,
        pa.struct({"cost": pa.int64(), "audit": pa.string(), "steps": steps_type}),
    )


def _compute_boundary_costs(initials: pa.Array, faults: pa.Array) -> pa.Array:
    """Compute each segment's minimum cost and audit string rank (ASCII order) for every pair of boundary states."""
    results = []
    for segment_codes in zip(initials.to_pylist(), faults.to_pylist()):
        costs, audits = zip(
            *(
                cheapest_repair(*segment_codes, *states) or (np.inf, "")
                for states in product(After, _END_STATES)
            )
        )
        results.append((costs, np.unique(audits, return_inverse=True)[1].tolist()))
    return pa.array(
        results,
        pa.struct({"costs": pa.list_(pa.float64()), "ranks": pa.list_(pa.int32())}),
    )


def _select_boundary_states(segments: pa.Table) -> pa.Table:
    """Select the segment boundary states that minimize one conversation's total repair cost.

    A segment's equal-cost audit strings are never prefixes of one another, so the first differing segment breaks ties.
    """
    segments = segments.sort_by("segment")
    option_fields = segments["options"].combine_chunks().flatten()
    costs, ranks = (
        field.flatten().to_numpy().reshape(-1, len(After), len(_END_STATES))
        for field in option_fields
    )
    suffix_costs = np.full((len(costs) + 1, len(_END_STATES)), np.inf)
    suffix_costs[-1, _FINAL_STATE_INDEX] = 0
    for segment in reversed(range(len(costs))):
        suffix_costs[segment, : len(After)] = (
            costs[segment] + suffix_costs[segment + 1]
        ).min(axis=1)
    states = [After.NOTHING.value]
    for cost, rank, suffix_cost in zip(costs, ranks, suffix_costs[1:]):
        states.append(
            int(np.lexsort((rank[states[-1]], cost[states[-1]] + suffix_cost))[0])
        )
    keys = {name: segments[name] for name in ("conv_id", "segment")}
    return pa.table(keys | {"start": states[:-1], "end": states[1:]})


def _merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each conversation's sorted segments to one summary row without buffering their texts."""
    for conv_id, segments in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    ):
        summary = {"conv_id": conv_id, "n_numbers": 0, "cost": 0}
        string_parts, digest, separator = (
            {"initials": [], "faults": [], "audit": []},
            hashlib.sha256(),
            b"",
        )
        for segment in segments:
            summary["cost"] += segment["cost"]
            for name, parts in string_parts.items():
                parts.append(segment[name])
            if segment["n_numbers"]:
                summary["n_numbers"] += segment["n_numbers"] - (
                    segment["first_turn"] == summary.get("last_turn")
                )
                summary.setdefault("first_turn", segment["first_turn"])
                summary["last_turn"] = segment["last_turn"]
            if segment["transcript"]:
                digest.update(separator + segment["transcript"])
                separator = b"\n"
        summary |= {name: "".join(parts) for name, parts in string_parts.items()} | {
            "repaired_sha256": digest.hexdigest()
        }
        yield pa.RecordBatch.from_pylist([summary], _SUMMARY_SCHEMA)
