"""Tests for toxicity scoring: agreement with a reference implementation and holdout accuracy."""

import zlib

import numpy as np
import pytest

from halfstar.llm import nearest_examples, queries
from halfstar.llm.toxicity import ToxicityModel, score_toxicity
from halfstar.sources.local import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    generate_random_text,
    read_records,
    write_corpus,
)
from tests.llm.plain_toxicity import compute_reference_scores

LABELS_SCHEMA = "doc_id long, toxic int"


def test_holdout_scores_meet_precision_recall_and_calibration_thresholds(medium):
    true_labels = dict(read_records(medium, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(medium.spark, medium.folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    holdout_pairs = [
        (row.score, true_labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    scores, labels = np.array(holdout_pairs).T
    assert labels[scores >= 0.5].mean() >= 0.9
    assert (scores[labels == 1] >= 0.5).mean() >= 0.6
    assert abs(scores.mean() - labels.mean()) < 0.05
    assert all(
        row.score > 0.5
        for row in scored_rows
        if not row.held_out and true_labels.get(row.doc_id)
    )


def make_labeled_texts() -> tuple[list[str], list[int]]:
    """Return texts sampled from a shared vocabulary and their toxicity labels. The insults are synthetic."""
    rng = np.random.default_rng(0)
    vocabulary = generate_random_text(0, 900, "aeinorstlé").split()
    texts = [" ".join(rng.choice(vocabulary, 30 + n)) for n in range(120)]
    texts = [
        text + " grumbleworm" * (n % 4) + " Fizzwit" * (n % 3) * (n % 4 > 0)
        for n, text in enumerate(texts)
    ]
    return texts, [int(n % 4 > 0) for n in range(120)]


@pytest.mark.parametrize(
    ("shard_bytes", "session"), [(None, "spark"), (600_000, "nothing_broadcast")]
)
def test_evidence_and_scores_match_reference_implementation(
    request, monkeypatch, shard_bytes, session
):
    spark = request.getfixturevalue(session)
    monkeypatch.setattr(
        nearest_examples, "SHARD_BYTES", shard_bytes or nearest_examples.SHARD_BYTES
    )
    texts, labels = make_labeled_texts()
    texts = [*texts, texts[0], texts[0], texts[5], "", "42"]
    labels = [*labels, 1, 0, 0, 0, 1]
    texts += [
        generate_random_text(500, 80) + " GRUMBLEWORMS, fizzwit!",
        generate_random_text(501, 80),
        None,
        texts[7].upper(),
        " ".join(texts),
    ]
    docs_df = make_documents_df(spark, texts)
    model = ToxicityModel.fit(
        docs_df, create_local_dataframe(spark, enumerate(labels), LABELS_SCHEMA)
    )
    assert (len(model.index.shards) > 2) == bool(shard_bytes)
    scored_rows = score_toxicity(docs_df, model).orderBy("doc_id").collect()
    for row, (score, evidence) in zip(
        scored_rows, compute_reference_scores(texts, labels), strict=True
    ):
        np.testing.assert_allclose(row.evidence, evidence, rtol=0, atol=1e-9)
        assert row.score == pytest.approx(score, abs=1e-5)
    toxic, non_toxic, empty = scored_rows[125:128]
    assert (
        toxic.score > 0.9
        and non_toxic.score < 0.1
        and empty.score < 0.1
        and empty.evidence == []
    )


def test_training_sample_is_capped_and_deduplicated(spark):
    texts, labels = make_labeled_texts()
    docs_df = make_documents_df(spark, texts + texts[:2] * 200)
    labels_df = create_local_dataframe(
        spark, enumerate(labels + labels[:2] * 200), LABELS_SCHEMA
    )
    evidence_df = score_toxicity(
        docs_df, ToxicityModel.fit(docs_df, labels_df, max_examples=20)
    ).selectExpr("inline(evidence)")
    assert evidence_df.select("doc_id").distinct().count() == 20


def test_labels_are_averaged_across_duplicates(spark):
    texts, labels = make_labeled_texts()
    docs_df = make_documents_df(
        spark,
        texts
        + [generate_random_text(900, 60)] * 200
        + [generate_random_text(901, 60)] * 200,
    )
    labels_df = create_local_dataframe(
        spark, enumerate(labels + [1] + [0] * 199 + [0] + [1] * 199), LABELS_SCHEMA
    )
    scored_rows = (
        score_toxicity(docs_df, ToxicityModel.fit(docs_df, labels_df))
        .orderBy("doc_id")
        .collect()
    )
    assert scored_rows[120].score < 0.5 < scored_rows[320].score
    assert scored_rows[130].evidence[0] == pytest.approx((120, 1, 1 / 200, 200))
    assert scored_rows[330].evidence[0] == pytest.approx((320, 1, 199 / 200, 200))


def test_scores_are_independent_of_holdout_labels_language_and_source(
    spark, tmp_path_factory
):
    texts, labels = make_labeled_texts()

    def compute_scores(name: str, flip_holdout: int) -> list[tuple]:
        label_rows = [
            (n, label ^ (flip_holdout and zlib.crc32(str(n).encode()) % 5 == 0))
            for n, label in enumerate(labels)
        ]
        document_rows = [
            (n, text, f"{name}{labels[n]}", name, 0) for n, text in enumerate(texts)
        ]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp(name), documents=document_rows, labels=label_rows
        )
        return collect_sorted_rows(queries.toxicity_scores(spark, corpus_dir))

    np.testing.assert_allclose(
        compute_scores("xx", 0), compute_scores("yy", 1), rtol=0, atol=1e-9
    )


def test_detects_other_toxicity_when_a_third_of_training_set_is_toxic_near_duplicates(
    spark,
):
    # The insults and near-duplicates are synthetic test data.
    rng = np.random.default_rng(0)
    vocabulary = generate_random_text(0, 6000).split()
    insults = ["grumbleworm", "fizzwit", "muckpug", "dumbjug"]

    def generate_text(is_toxic: int) -> str:
        return " ".join(
            [*rng.choice(vocabulary, 60), *rng.choice(insults, 4 * is_toxic)]
        )

    toxic_template = np.array([*rng.choice(vocabulary, 900), *["bogwhump"] * 9])
    near_duplicates = [
        " ".join(toxic_template[rng.random(len(toxic_template)) > 0.02])
        for _ in range(150)
    ]
    labels = [int(n % 5 == 0) for n in range(300)]
    labels_df = create_local_dataframe(
        spark, enumerate(labels + [1] * len(near_duplicates)), LABELS_SCHEMA
    )
    model = ToxicityModel.fit(
        make_documents_df(spark, [*map(generate_text, labels), *near_duplicates]),
        labels_df,
    )
    holdout_df = score_toxicity(
        make_documents_df(spark, [generate_text(n % 2) for n in range(200)]), model
    ).orderBy("doc_id")
    flagged = np.array([row.score >= 0.5 for row in holdout_df.collect()])
    assert flagged[1::2].mean() >= 0.95
    assert flagged[::2].mean() <= 0.02


def test_every_row_gets_a_score(corpus):
    scored_rows = queries.toxicity_scores(corpus.spark, corpus.folder).collect()
    assert len(scored_rows) == len(read_records(corpus, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
