"""Tests for batching texts to Python workers and joining findings back to the texts."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from halfstar.llm.corpus import join_findings, select_texts
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.shipping import BATCH_BYTES, ARROW_BATCH_CONFIG_KEY, prepare_session
from tests.comparing import collect_sorted_rows
from tests.plans import count_shuffled_rows


@pytest.mark.parametrize(
    ("own_limit", "text_bytes", "texts_per_batch"),
    [
        (None, BATCH_BYTES // 2, 2),
        (None, 2 * BATCH_BYTES, 1),
        (3 * BATCH_BYTES, BATCH_BYTES, 3),
    ],
)
def test_arrow_batches_are_bounded_without_splitting_texts(
    spark, own_limit, text_bytes, texts_per_batch
):
    session = spark.newSession()
    if own_limit:
        session.conf.set(ARROW_BATCH_CONFIG_KEY, own_limit)
    prepare_session(session)
    docs = session.range(0, 6, 1, 1).selectExpr(
        "id AS doc_id", f"repeat(string(id), {text_bytes}) AS text"
    )

    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [pc.binary_length(batch["text"]).to_pylist()]}
            )

    batches = (
        select_texts(docs).mapInArrow(get_text_lengths, "lengths array<long>").collect()
    )
    assert [row.lengths for row in batches] == [[text_bytes] * texts_per_batch] * (
        6 // texts_per_batch
    )


def test_operator_does_not_modify_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    dedup_lines(session.range(3).selectExpr("id AS doc_id", "'line' AS text")).collect()
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("how", ["left", "inner"])
def test_only_texts_with_findings_are_shuffled(nothing_broadcast, how):
    texts = nothing_broadcast.range(5000).selectExpr(
        "nullif(id, 0) AS doc_id", "string(id) AS text"
    )
    findings = nothing_broadcast.range(0, 6000, 10).selectExpr(
        "nullif(id, 0) AS doc_id", "id AS finding"
    )
    joined = join_findings(texts, findings, "doc_id", how=how)
    expected = [
        (n or None, str(n), None if n % 10 else n)
        for n in range(0, 5000, 1 if how == "left" else 10)
    ]
    assert collect_sorted_rows(joined) == expected
    assert 500 <= sum(count_shuffled_rows(joined, "text")) < 550
