"""Utilities for merging spans of word positions and removing them from text."""

from collections.abc import Iterable
from itertools import pairwise

import pyarrow as pa

from halfstar.llm.words import TokenizedTexts

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
SPANS_DDL = "array<struct<start: long, end: long>>"

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent ``spans`` and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def merge_spans_per_row(spans: pa.Array) -> list[list[Span]]:
    """Apply `merge_spans` to each row of a `SPANS_TYPE` column. Null rows become empty lists."""
    return [
        merge_spans((span["start"], span["end"]) for span in row) if row else []
        for row in spans.to_pylist()
    ]


def remove_spans(
    text: bytes, spans: list[Span], words: TokenizedTexts, row: int
) -> bytes:
    """Remove already merged ``spans`` from ``text`` (at index ``row`` in ``words``), keeping surrounding separators."""
    word_offset = words.offsets[row]
    byte_ranges = [
        (words.starts[word_offset + start], words.ends[word_offset + end - 1])
        for start, end in spans
    ]
    return b"".join(
        text[start:end]
        for (_, start), (end, _) in pairwise([(0, 0), *byte_ranges, (len(text), 0)])
    )
