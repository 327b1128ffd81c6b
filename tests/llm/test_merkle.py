"""Tests for the Merkle manifest against a pure-Python reference implementation."""

import pytest

from halfstar.llm import merkle
from halfstar.llm.merkle import LEAF_FIELDS, Manifest, leaf_hash
from halfstar.llm.queries import read_input
from halfstar.sources.local import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import read_records

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def make_document_rows(counts_by_lang: dict[str | None, int]) -> list[tuple]:
    languages = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [(50 - i, "web", lang, 6, f"Text {i}") for i, lang in enumerate(languages)]


def expected_proofs(rows: list[tuple], fan_out: int = 8) -> list[tuple]:
    entries = enumerate(plain.build_manifest_entries(rows, fan_out), 1)
    return [(row[0], position, *hashes) for position, (row, *hashes) in entries]


@pytest.mark.parametrize(
    "sizes",
    [
        {"en": 1},
        {"en": 9},
        {"en": 1, None: 1},
        {None: 8, "": 2, "Z": 64, "é": 65, "￿": 1, "😀": 3, "a": 1, "b": 1, "c": 17},
    ],
    ids=["one leaf", "one language", "lone leaves", "uneven languages"],
)
def test_proofs_contain_sibling_hashes_for_every_level(spark, sizes):
    rows = make_document_rows(sizes)
    manifest = Manifest.build(
        create_local_dataframe(spark, rows, SCHEMA).repartition(3)
    )
    assert collect_sorted_rows(manifest.proofs(), "position") == expected_proofs(rows)


def test_join_count_is_logarithmic_in_tree_depth(nothing_broadcast, monkeypatch):
    rows = make_document_rows({"en": 200, "de": 1, "fr": 5})
    join_calls = []
    original_join = merkle.join_measured
    monkeypatch.setattr(
        merkle,
        "join_measured",
        lambda *args, **kwargs: join_calls.append(1) or original_join(*args, **kwargs),
    )
    proofs = collect_sorted_rows(
        Manifest.build(
            create_local_dataframe(nothing_broadcast, rows, SCHEMA), fan_out=2
        ).proofs(),
        "position",
    )
    assert proofs == expected_proofs(rows, fan_out=2)
    assert max(len(row[-1]) for row in proofs) == 10 and len(join_calls) == 4


def test_every_row_verifies_in_sample_edge_case_and_empty_corpora(corpus):
    docs = read_input(corpus.spark, corpus.folder, "documents")
    rows = read_records(corpus, "documents", *LEAF_FIELDS)
    manifest = Manifest.build(docs)
    results = manifest.verify(docs.withColumn("leaf", leaf_hash()), on="leaf")
    assert collect_sorted_rows(results, "position") == [
        (*proof, manifest.root, True) for proof in expected_proofs(rows)
    ]
    assert (manifest.root is None) == (not rows)


def test_verification_fails_for_modified_missing_and_duplicate_documents(spark):
    rows = make_document_rows({"en": 12, "de": 3})
    manifest = Manifest.build(create_local_dataframe(spark, rows, SCHEMA))
    # These modifications are synthetic test data.
    changed_text_row = (*rows[0][:4], "text 0")
    changed_lang_row = (49, "web", "de", 6, "Text 1")
    duplicate_id_row = (*rows[3][:4], None)
    results = manifest.verify(
        create_local_dataframe(
            spark,
            [changed_text_row, changed_lang_row, duplicate_id_row, *rows[3:]],
            SCHEMA,
        )
    ).collect()
    failed = {row.doc_id: row for row in results if not row.verified}
    assert len(results) == 15 and set(failed) == {50, 49, 48, 47}
    assert failed[50].folded_root == plain.compute_root_from_proof(
        plain.compute_leaf_hash(changed_text_row), failed[50].proof
    )
    assert failed[48].folded_root is None


@pytest.mark.parametrize("sizes", [{}, {"en": 70, None: 3}])
def test_reloaded_manifest_preserves_proofs_and_finds_unlisted_rows(
    spark, tmp_path, sizes
):
    rows = make_document_rows(sizes)
    new_row = (None, "web", "en", 3, "New")
    Manifest.build(create_local_dataframe(spark, rows, SCHEMA)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    assert collect_sorted_rows(manifest.proofs(), "position") == expected_proofs(rows)
    unlisted = manifest.unlisted(
        create_local_dataframe(spark, [new_row, *rows[1:], *rows[5:6] * 2], SCHEMA)
    )
    assert collect_sorted_rows(unlisted) == [
        (None, plain.compute_leaf_hash(new_row), 1),
        *((45, plain.compute_leaf_hash(row), 2) for row in rows[5:6]),
    ]
