"""Tests for the corpus pipeline stages on synthetic and edge-case inputs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from halfstar.llm.decontamination import decontaminate
from halfstar.llm.queries import read_input
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    generate_random_text,
    rare_language_rows,
    write_corpus,
)
from tests.stopping import SimulatedCrash, stop_before_commit


def test_each_stage_cleans_targeted_documents_and_preserves_the_rest(spark, tmp_path):
    passage = generate_random_text(1, 25)
    article = generate_random_text(2, 3000)
    texts = {doc_id: generate_random_text(100 + doc_id, 60) for doc_id in range(20)}
    texts |= {20: "404 - 500 !!!", 21: None}
    texts |= {
        doc_id: f"{generate_random_text(100 + doc_id, 60)}\nAll rights reserved"
        for doc_id in range(30, 40)
    }
    texts |= dict.fromkeys(range(40, 52), generate_random_text(3, 60))
    texts |= {60: article, 61: article, 62: article + " updated"}
    texts |= {
        70: f"{generate_random_text(4, 40)} [{passage}] {generate_random_text(5, 40)}",
        71: f"Question: {passage}",
    }
    documents = [
        (doc_id, text, "xx", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    input_dir = write_corpus(tmp_path, documents=documents, benchmark=[(1, passage)])
    expected_changes = [
        ({20, 21}, {}),
        (
            set(range(41, 52)),
            {
                doc_id: generate_random_text(100 + doc_id, 60)
                for doc_id in range(31, 40)
            },
        ),
        ({61, 62}, {}),
        ({71}, {70: f"{generate_random_text(4, 40)} [] {generate_random_text(5, 40)}"}),
    ]

    docs = read_input(spark, input_dir, "documents")
    for (_, stage), (removed_ids, edited_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs = materialize(stage(spark, docs, input_dir))
        texts = {
            doc_id: text
            for doc_id, text in (texts | edited_texts).items()
            if doc_id not in removed_ids
        }
        assert sorted(docs.select("doc_id", "text", "n_chars").collect()) == [
            (i, t, len(t)) for i, t in texts.items()
        ]
    assert {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, input_dir).collect()
    } == set(texts)


def test_stages_preserve_schema_and_pack_remaining_documents(corpus):
    docs = original = read_input(corpus.spark, corpus.folder, "documents")
    passthrough_columns = [
        name for name in original.columns if name not in ("text", "n_chars")
    ]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(corpus.spark, docs, corpus.folder))
        assert docs.dtypes == original.dtypes
    assert (
        docs.select(passthrough_columns)
        .exceptAll(original.select(passthrough_columns))
        .isEmpty()
    )
    assert docs.count() >= original.count() / 2
    assert (
        pack(corpus.spark, docs, corpus.folder).filter("start = 0").count()
        == docs.count()
    )


def test_every_stage_accepts_raw_edge_case_rows(odd_corpus):
    docs = read_input(odd_corpus.spark, odd_corpus.folder, "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(odd_corpus.spark, docs, odd_corpus.folder)
            .filter("doc_id IS NULL")
            .collect()
        )


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = make_documents_df(spark, ["words", "123", None]).withColumn(
        "lang", lit(None).cast("string")
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == [0]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_language_filter_keeps_single_document_languages_at_any_corpus_size(
    medium, size
):
    spark = medium.spark
    input_dir = str(Path(medium.folder).with_name(size))
    rare_language_docs = create_local_dataframe(
        spark, rare_language_rows(), "doc_id long, text string, lang string"
    )
    docs = read_input(spark, input_dir, "documents").unionByName(
        rare_language_docs, allowMissingColumns=True
    )
    assert (
        corpus_pipeline.keep_known_languages(spark, docs, input_dir)
        .filter("doc_id < 0")
        .count()
        == 10
    )


def test_duplicate_of_first_document_is_removed_after_footer_dedup(spark):
    bodies = [generate_random_text(seed, 20) for seed in (0, *range(10))]
    footer = generate_random_text(99, 40)
    docs = make_documents_df(spark, [f"{body}\n{footer}" for body in bodies])
    for stage in (
        corpus_pipeline.drop_repeated_lines,
        corpus_pipeline.keep_one_per_group,
    ):
        docs = materialize(stage(spark, docs, ""))
    assert sorted(row.doc_id for row in docs.collect()) == [0, *range(2, 11)]


def test_decontamination_removes_passages_formed_by_earlier_removals(spark, tmp_path):
    outer = generate_random_text(1, 18).split()
    inner = generate_random_text(2, 12)
    text = " ".join([generate_random_text(3, 40), *outer[:9], inner, *outer[9:]])
    items = [(1, " ".join(outer)), (2, inner)]
    input_dir = write_corpus(
        tmp_path, documents=[(1, text, "xx", "web", len(text))], benchmark=items
    )
    cleaned = corpus_pipeline.cut_benchmark_passages(
        spark, read_input(spark, input_dir, "documents"), input_dir
    )
    [second_pass_row] = decontaminate(
        cleaned, read_input(spark, input_dir, "benchmark")
    ).collect()
    assert (second_pass_row.text.split(), second_pass_row.n_hit) == (
        generate_random_text(3, 40).split(),
        0,
    )


def test_interrupted_run_resumes_from_failed_stage(
    spark, tmp_path_factory, monkeypatch
):
    documents = [
        (n, generate_random_text(n // 2, 60), "xx", "web", 0) for n in range(10)
    ]
    input_dir = write_corpus(tmp_path_factory.mktemp("in"), documents=documents)
    output_dir = tmp_path_factory.mktemp("out")
    with pytest.raises(SimulatedCrash), stop_before_commit("4-decontamination"):
        corpus_pipeline.write_sequences(
            spark, input_dir, f"{output_dir}/sequences", f"{output_dir}/work"
        )
    completed_stage_stubs = [
        (name, lambda *_, **__: pytest.fail("A stage ran again"))
        for name, _ in corpus_pipeline.STAGES[:3]
    ]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", completed_stage_stubs + corpus_pipeline.STAGES[3:]
    )
    corpus_pipeline.write_sequences(
        spark, input_dir, f"{output_dir}/sequences", f"{output_dir}/work"
    )
    [sequence] = spark.read.parquet(f"{output_dir}/sequences").collect()
    assert sorted(sequence.doc_ids) == [0, 2, 4, 6, 8] and len(sequence.ids) == 2048
