"""Tests for SimHash near-duplicate detection against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from halfstar.llm import components, queries, simhash
from halfstar.sources.local import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import generate_random_text, read_records


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def partition(nodes, edges) -> set[frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return set(groups.values())


def brute_force_clusters(fingerprints) -> set[frozenset]:
    return partition(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if ((a ^ b) % 2**64).bit_count() <= 4
        ],
    )


def test_fingerprints_and_groups_match_brute_force(corpus):
    docs = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in read_records(corpus, "documents", "doc_id", "text")
    ]
    expected = Counter()
    for group in brute_force_clusters([fingerprint for _, fingerprint in docs]):
        members = [doc for doc in docs if doc[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        )
    assert (
        Counter(
            map(tuple, queries.simhash_groups(corpus.spark, corpus.folder).collect())
        )
        == expected
    )


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_every_difference_within_hamming_radius_is_cleared_by_some_mask(radius):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    masks = np.array(simhash.covering_masks(radius)).view(np.uint64)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert np.bitwise_count(masks).min() >= 32


@pytest.mark.parametrize("block", [1000, 10])
def test_skewed_buckets_preserve_connectivity_with_bounded_edge_count(
    spark, monkeypatch, block
):
    monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", block)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    rng = np.random.default_rng(0)
    sparse_fingerprints = {
        -1 ^ sum(1 << int(bit) for bit in rng.choice(40, 5, replace=False))
        for _ in range(500)
    }
    fingerprints = sparse_fingerprints | set(range(512))
    edges = (
        simhash.link_fingerprints(
            create_local_dataframe(session, zip(fingerprints), "fingerprint long")
        )
        .distinct()
        .collect()
    )
    assert partition(fingerprints, edges) == brute_force_clusters(fingerprints)
    assert len(edges) < 20 * len(fingerprints)


def test_connected_components_of_chains_stars_and_random_graphs(
    nothing_broadcast, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    edges = [(n, n + 1) for n in range(1500)] + [(-1, -n) for n in range(2, 6000)]
    edges += [
        (a, b)
        for a, b in np.random.default_rng(0).integers(2000, 4000, (900, 2)).tolist()
        if a != b
    ]
    roots = components.connected_components(
        create_local_dataframe(nothing_broadcast, edges, "a long, b long")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(roots) == len(nodes)
    actual = {
        frozenset(node for node, root in roots if root == component_id)
        for component_id in {root for _, root in roots}
    }
    assert actual == partition(nodes, edges)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_random_text(1, 3000)
    text_b = generate_random_text(2, 50)
    text_c = generate_random_text(3, 50)
    rows = [
        (7, text_a),
        (3, text_a + " end"),
        (3, text_a + " end"),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (None, text_c),
    ]
    rows += [(8, None), (9, " ")]
    docs = create_local_dataframe(
        spark, [(*row, "x") for row in rows], "doc_id long, text string, n string"
    )
    assert collect_sorted_rows(simhash.drop_near_duplicates(docs)) == [
        (None, text_c, "x"),
        *sorted([(3, text_a + " end", "x"), (3, text_b, "x")]),
        (8, None, "x"),
    ]
