"""Tests for secret scanning against a Python regex reference. All credentials here are fake test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from halfstar.llm import queries
from halfstar.llm.secrets import (
    RandomnessModel,
    find_secrets,
    generate_labelled_samples,
)
from halfstar.sources.local import create_local_dataframe
from tests.llm.corpora import make_documents_df, read_records

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_regex_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(medium):
    return RandomnessModel.fit(
        generate_labelled_samples(
            queries.read_input(medium.spark, medium.folder, "documents")
        )
    )


def scan_for_secrets(spark, model, texts) -> list[list[tuple]]:
    rows = (
        find_secrets(make_documents_df(spark, texts), model)
        .select("doc_id", "secrets")
        .collect()
    )
    return [list(map(tuple, spans)) for _, spans in sorted(rows)]


def test_counts_and_digests_match_regex_reference(corpus):
    expected = Counter()
    for doc_id, text in read_records(corpus, "documents", "doc_id", "text"):
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in find_regex_spans(text)
        )
        counts = [serialized_spans.count(kind) for kind, *_ in RULES]
        expected[
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    actual = queries.secret_spans(corpus.spark, corpus.folder).collect()
    assert (
        Counter(
            (*row[:-1], re.sub(r"random:\d+:\d+,?", "", row.spans).rstrip(","))
            for row in actual
        )
        == expected
    )


def test_span_offsets_with_overlapping_rejected_and_many_matches(spark, model):
    parts = [
        "token",
        "ApiKey",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "AKIA",
        "Z9" * 4,
        "abc123",
        "0f" * 6,
        "x",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)] + [
        f"é token={'ab' * 12};" * 20_000
    ]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_for_secrets(spark, model, texts)
    ]
    assert actual == [find_regex_spans(text) for text in texts]


def test_random_keys_are_reported_and_ordinary_identifiers_are_not(spark, model):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters,
        string.ascii_letters + "+/",
        string.ascii_lowercase,
        string.ascii_uppercase,
    ]
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=32))
        for alphabet in alphabets * 50
    ]
    actual = scan_for_secrets(spark, model, [f"é {key}." for key in keys])
    assert sum(spans == [("random", 2, 34)] for spans in actual) >= 0.95 * len(keys)

    identifiers = """AbstractSingletonProxyFactoryBean getElementsByClassName internationalization_settings
        MAXIMUM_RETRY_INTERVAL_SECONDS docs/reference/getting-started report-2021-03-15-final 12345678901234567890"""
    assert scan_for_secrets(spark, model, [identifiers]) == [[]]


def test_scan_ignores_clean_prose_and_uses_no_python_udf_or_shuffle(medium):
    result = queries.secret_spans(medium.spark, medium.folder)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result._jdf.queryExecution().executedPlan().toString(),
    )
    assert (
        result.where(
            "spans LIKE '%random%' AND n_assign + n_access + n_hex = 0"
        ).count()
        == 0
    )


def test_training_labels_determine_randomness_classification(spark):
    samples = [
        ("abab" * 20, True),
        ("cdcd" * 20, False),
        (None, True),
        ("abab", None),
        ("é", False),
    ]
    model = RandomnessModel.fit(
        create_local_dataframe(spark, samples, "sample string, is_random boolean")
    )
    assert scan_for_secrets(spark, model, ["ab" * 10, "cd" * 10]) == [
        [("random", 0, 20)],
        [],
    ]


def smoothed_bigram_probability(bigram: str, bigram_counts: Counter) -> float:
    """Return P(second | first) from ``bigram_counts``, smoothed with 50 pseudocounts from a character-class prior."""
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "+/_-",
    ]
    first_class, second_class = (
        next(char_class for char_class in char_classes if char in char_class)
        for char in bigram
    )

    def count_bigrams(
        first_chars: str, second_chars: str = "".join(char_classes)
    ) -> int:
        return sum(
            n
            for (first, second), n in bigram_counts.items()
            if first in first_chars and second in second_chars
        )

    prior = (
        (count_bigrams(first_class, second_class) + 1)
        / (count_bigrams(first_class) + len(char_classes))
        / len(second_class)
    )
    return (bigram_counts[bigram] + 50 * prior) / (count_bigrams(bigram[0]) + 50)


def test_log_ratios_and_random_spans_match_python_reference(spark):
    rng = random.Random(1)
    words = ["get", "User", "_id", "MAX", "path/", "v2", "-list"]
    keys = ["".join(rng.choices("abXY019+tesr", k=30)) for _ in range(60)]
    names = ["".join(rng.choices(words, k=8)) for _ in range(60)]
    samples = [(key, True) for key in keys] + [(name, False) for name in names]
    model = RandomnessModel.fit(
        create_local_dataframe(spark, samples, "sample string, is_random boolean")
    )
    key_bigrams, name_bigrams = (
        Counter(re.findall(r"(?=(\S\S))", " ".join(texts))) for texts in (keys, names)
    )

    def compute_log_ratio(token: str) -> float:
        bigrams = re.findall("(?=(..))", token)
        return sum(
            math.log(
                smoothed_bigram_probability(bigram, key_bigrams)
                / smoothed_bigram_probability(bigram, name_bigrams)
            )
            for bigram in bigrams
        )

    tokens = [
        key[: n // 2] + name[n // 3 :] for n, (key, name) in enumerate(zip(keys, names))
    ] + ["ab019" * 5, "aX"]
    actual = (
        make_documents_df(spark, tokens)
        .select("doc_id", model.log_ratio(col("text")))
        .collect()
    )
    assert [value for _, value in sorted(actual)] == pytest.approx(
        [compute_log_ratio(token) for token in tokens]
    )

    text = " é, ".join(tokens)
    candidates = (
        match
        for match in re.finditer(r"(?a)[\w+/-]{20,}", text)
        if not re.fullmatch("[0-9a-f]+", match[0])
    )
    expected = [
        ("random", *match.span())
        for match in candidates
        if compute_log_ratio(match[0]) >= 8
    ]
    assert 5 < len(expected) < 55
    assert [
        span
        for span in scan_for_secrets(spark, model, [text])[0]
        if span[0] == "random"
    ] == expected
