"""Tests for tokenization, token files and sequence packing, using full-text `tokenizers` output as the reference."""

import os
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, models

from halfstar.llm import packing, queries, tokens
from halfstar.llm.hilbert import hilbert_keys
from halfstar.llm.packing import pack_documents, pack_sequences
from halfstar.llm.token_files import read_token_files, write_token_files
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_documents_df, generate_random_text, read_records
from tests.plans import count_shuffled_rows

BYTE_PAIRS = "byte_bpe_50k.json"
WORD_PAIRS = "word_bpe_49k.json"
FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000.,'|<=_1²é×÷Σİ日\u0301\u0338"]
FRAGMENTS += ["  ", "the", "s", "<|endoftext|>"]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ[queries.TOKENIZER_FOLDER_VARIABLE], name)
    )


def encode_text(name: str, text: str | None, eos_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def crc(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.mark.parametrize(
    ("name", "load"),
    [
        (BYTE_PAIRS, queries.storage_vocabulary),
        (WORD_PAIRS, queries.packing_vocabulary),
    ],
)
def test_cached_chunk_encoding_matches_full_text_encoding(
    spark, monkeypatch, name, load
):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    vocabulary = load(spark)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = vocabulary.encode([text.encode() for text in texts])
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [encode_text(name, text, vocabulary.end_id) for text in texts]

    assert_matches_reference()


def test_text_is_not_chunked_when_tokenizer_merges_across_words(spark, tmp_path):
    Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])).save(
        path := str(tmp_path / "tokenizer.json")
    )
    vocabulary = tokens.Vocabulary.load(spark, path, end_id=70_000)
    assert vocabulary.encode([b"e e"])[0].tolist() == [2, 0, 70_000]
    assert pack_documents(
        make_documents_df(spark, ["e e"]), vocabulary
    ).first().ids == [2, 0, 70_000]


def test_token_files_contain_all_documents_sorted_by_id(corpus):
    index_rows = sorted(
        queries.token_file_index(corpus.spark, corpus.folder).collect(),
        key=lambda row: row.start,
    )
    docs = [
        (doc_id, encode_text(BYTE_PAIRS, text, 0))
        for doc_id, text in read_records(corpus, "documents", "doc_id", "text")
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in index_rows
    ) == Counter((doc_id, len(ids), crc(ids)) for doc_id, ids in docs)
    assert [row.start for row in index_rows] == list(
        accumulate((row.n_tokens for row in index_rows), initial=0)
    )[:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in index_rows]
    assert sort_keys == sorted(sort_keys)


def test_token_files_support_stripe_splits_and_predicate_pushdown(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    docs_df = session.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    write_token_files(
        docs_df,
        queries.storage_vocabulary(session),
        str(tmp_path),
        stripe_bytes=64 << 10,
    )
    (orc_file,) = map(orc.ORCFile, tmp_path.glob("ids/*.orc"))
    assert (
        orc_file.nstripes > 2
        and orc_file.row_index_stride == 1000
        and orc_file.file_version == "0.12"
    )

    session.conf.set("spark.sql.files.maxPartitionBytes", 256 << 10)
    tokens_df = read_token_files(session, str(tmp_path))
    assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > 2

    def count_matched_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        lookup_df = tokens_df.filter(tokens_df.doc_id == doc_id)
        matched_rows = lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(matched_rows), scan.metrics().apply("numOutputRows").value()

    n_matched, n_scanned = count_matched_and_scanned_rows(22_222)
    assert n_matched == 1 and n_scanned <= orc_file.row_index_stride
    assert count_matched_and_scanned_rows(22_223) == (
        0,
        0,
    )  # Within a row group's min/max, so pruning needs the Bloom filter


def test_packed_chunks_cover_documents_and_sequences_without_gaps_or_overlaps(corpus):
    chunks = queries.packed_pieces(corpus.spark, corpus.folder).collect()
    chunks.sort(key=lambda chunk: (chunk.sequence_id, chunk.offset))
    positions = [2048 * chunk.sequence_id + chunk.offset for chunk in chunks]
    assert (
        positions
        == list(accumulate((chunk.length for chunk in chunks), initial=0))[:-1]
    )
    assert all(0 < chunk.length <= 2048 - chunk.offset for chunk in chunks)

    docs = [
        (doc_id, encode_text(WORD_PAIRS, text, 1))
        for doc_id, text in read_records(corpus, "documents", "doc_id", "text")
    ]
    doc_lengths = [
        (chunk.doc_id, chunk.doc_tokens) for chunk in chunks if chunk.start == 0
    ]
    assert Counter(doc_lengths) == Counter((doc_id, len(ids)) for doc_id, ids in docs)
    assert all(
        b.start == (a.start + a.length) % a.doc_tokens
        for a, b in pairwise(chunks + chunks[:1])
    )
    ids_by_doc = {(doc_id, len(ids)): ids for doc_id, ids in docs}
    assert all(
        c.ids_crc32
        == crc(ids_by_doc[c.doc_id, c.doc_tokens][c.start : c.start + c.length])
        for c in chunks
    )


def test_packing_clusters_topics_regardless_of_input_partitioning(
    spark, nothing_broadcast
):
    topics = [generate_random_text(topic, 30).split() for topic in range(6)]
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(topics[doc_id % 6], 400)) for doc_id in range(180)]
    vocabulary = queries.packing_vocabulary(spark)
    chunks_df = pack_documents(make_documents_df(spark, texts), vocabulary).drop("ids")
    ordered_topics = [
        row.doc_id % 6
        for row in chunks_df.filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    ]
    assert np.mean([a == b for a, b in pairwise(ordered_topics)]) > 0.8
    repacked_df = pack_documents(
        make_documents_df(nothing_broadcast, texts).repartition(5), vocabulary
    ).drop("ids")
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(chunks_df)


@pytest.mark.parametrize(("n_words", "sizes"), [(10, [8, 8]), (11, [8, 4])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, n_words, sizes):
    docs_df = make_documents_df(spark, ["the " * n_words])
    vocabulary = queries.packing_vocabulary(spark)
    sequences = (
        pack_sequences(docs_df, vocabulary, pad_id=-1, sequence_length=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert [len(row.ids) for row in sequences] == sizes
    assert [i for row in sequences for i in row.ids if i >= 0] == encode_text(
        WORD_PAIRS, "the " * n_words, 1
    )


def test_token_ids_are_shuffled_once_and_sharding_preserves_sequences(
    nothing_broadcast, monkeypatch
):
    docs_df = make_documents_df(
        nothing_broadcast,
        [generate_random_text(n % 150, n % 7 + 500 * (n == 3)) for n in range(200)],
    ).cache()
    vocabulary = queries.packing_vocabulary(nothing_broadcast)
    chunks = (
        pack_documents(docs_df, vocabulary, 4)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    monkeypatch.setattr(
        packing, "TOKENS_PER_SHARD", sum(chunk.length for chunk in chunks) // 20
    )
    sequences_df = pack_sequences(docs_df, vocabulary, pad_id=-1, sequence_length=4)
    [n_shuffled] = count_shuffled_rows(sequences_df, "packed_ids")
    assert 200 <= n_shuffled <= 220 and not count_shuffled_rows(
        sequences_df, "sequence_id"
    )
    rows = sorted(sequences_df.collect())
    assert [i for row in rows for i in row.ids if i >= 0] == [
        i for chunk in chunks for i in chunk.ids
    ]
    assert [
        doc_offset for row in rows for doc_offset in zip(row.doc_ids, row.offsets)
    ] == [(c.doc_id, c.offset) for c in chunks]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
