"""End-to-end tests of the corpus CLI commands on stored tables."""

import pytest

from halfstar.llm.cli import main
from tests.comparing import collect_sorted_rows


def test_verify_accepts_sealed_corpus_and_rejects_wrong_root_or_modified_documents(
    small, tmp_path, capsys
):
    documents_path = small.path("documents")
    manifest_path = f"{tmp_path}/manifest"
    deduped_path = f"{tmp_path}/shorter"
    main(["seal", documents_path, manifest_path])
    root = capsys.readouterr().out.strip()
    main(["verify", documents_path, manifest_path, root])
    with pytest.raises(SystemExit, match="another root"):
        main(["verify", documents_path, manifest_path, root[::-1]])

    main(["substrings", documents_path, deduped_path, "--window-words", "30"])
    original_df = small.spark.read.parquet(documents_path)
    deduped_df = small.spark.read.parquet(deduped_path)
    n_changed = (
        deduped_df.exceptAll(original_df).filter("n_chars = length(text)").count()
    )
    with pytest.raises(SystemExit, match=f"^{n_changed} sealed .* {n_changed} others"):
        main(["verify", deduped_path, manifest_path, root])


def test_repair_writes_turns_and_matching_report(odd_corpus, tmp_path):
    main(["repair", odd_corpus.path("conversations"), str(tmp_path)])
    turns, report = (
        odd_corpus.spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("turns", "report")
    )
    expected_counts = report.selectExpr(
        "conv_id", "length(replace(audit, 'D')) AS n"
    ).filter("n > 0")
    assert collect_sorted_rows(turns.groupBy("conv_id").count()) == collect_sorted_rows(
        expected_counts
    )


def test_toxicity_writes_scores_with_evidence(small, tmp_path):
    main(
        [
            "toxicity",
            small.path("documents"),
            small.path("labels"),
            f"{tmp_path}/scores",
        ]
    )
    assert (
        small.spark.read.parquet(f"{tmp_path}/scores")
        .filter("score > 0.5")
        .first()
        .evidence
    )
