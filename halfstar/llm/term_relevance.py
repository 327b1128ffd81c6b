"""Supervised term weighting for toxicity, learned from labelled examples.

A term's weight grows with the evidence that it is overrepresented in toxic examples. Without these weights, a text's
topic words would dominate its few abusive words. Weights are never zero, and a cluster of near-duplicates counts as
one example.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, log, when

from halfstar.llm.arrays import (
    map_texts,
    offsets_to_row_indices,
    text_chunks,
    to_utf8_bytes,
)
from halfstar.llm.near_copies import (
    SIGNATURE_LENGTH,
    cluster_signatures,
    compute_minhash_signatures,
)
from halfstar.llm.terms import count_all_terms
from halfstar.llm.words import tokenize_letters
from halfstar.sources.scratch import materialize_with_metrics

# A term that reaches all three thresholds gets the maximum weight.
TOXIC_DOCUMENTS_SATURATION = 3
LIFT_SATURATION = 3
LOG_LIKELIHOOD_RATIO_SATURATION = 20

MAX_COUNT_PER_DOCUMENT = (
    5  # prevents one repetitive text from inflating a term's weight
)


def compute_term_relevance(examples: DataFrame) -> tuple[DataFrame, int]:
    """Return every ``term`` in ``examples`` with its ``relevance`` and ``count``, and the number of distinct terms.

    Each example has a zero-based ``number``, a ``text`` and a ``toxic_share``, the fraction of its labels that are toxic.
    """
    schema = "term long, toxic double, clean double, toxic_documents double"
    term_counts = examples.mapInArrow(
        partial(_aggregate_term_counts, _example_weights(examples)), schema
    )
    sums = (
        expr(f"rint(sum({name}) * 1e8) / 1e8 AS {name}")
        for name in term_counts.columns[1:]
    )  # round for order-independent sums
    term_counts, totals = materialize_with_metrics(
        term_counts.groupBy("term").agg(*sums),
        n=F.count("*"),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
    )
    has_both_classes = totals["toxic"] and totals["clean"]
    relevance = (
        _relevance(round(totals["toxic"] / (totals["toxic"] + totals["clean"]), 12))
        if has_both_classes
        else lit(1.0)
    )
    return (
        term_counts.select(
            "term", relevance.alias("relevance"), expr("float(toxic + clean) AS count")
        ),
        totals["n"],
    )


def _example_weights(examples: DataFrame) -> np.ndarray:
    """Return sample weights indexed by example number. Near-duplicates of the same class share a total weight of 1."""
    signature = map_texts(
        lambda texts: pa.array(
            [
                row.tobytes()
                for row in compute_minhash_signatures(tokenize_letters(texts))
            ]
        ),
        "binary",
    )
    signatures = (
        examples.select("number", "toxic_share", signature.alias("signature"))
        .toArrow()
        .sort_by("number")
    )
    cluster_ids = cluster_signatures(
        np.frombuffer(
            b"".join(to_utf8_bytes(signatures["signature"])), np.uint64
        ).reshape(-1, SIGNATURE_LENGTH)
    )
    cluster_ids = 2 * cluster_ids + (signatures["toxic_share"].to_numpy() >= 0.5)
    return 1 / np.bincount(cluster_ids)[cluster_ids]


def _aggregate_term_counts(
    example_weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        terms, (term_ids, counts, offsets) = count_all_terms(
            to_utf8_bytes(chunk["text"])
        )
        row_indices = offsets_to_row_indices(offsets)
        counts = np.minimum(counts, MAX_COUNT_PER_DOCUMENT)
        weights = example_weights[chunk["number"].to_numpy()][row_indices]
        toxic_weights = weights * chunk["toxic_share"].to_numpy()[row_indices]
        weighted_counts = {
            "toxic": toxic_weights * counts,
            "clean": (weights - toxic_weights) * counts,
            "toxic_documents": toxic_weights,
        }
        sums = {
            name: np.bincount(term_ids, values, len(terms)).astype(float)
            for name, values in weighted_counts.items()
        }
        yield pa.record_batch({"term": terms} | sums)[1:]


def _relevance(toxic_share: float) -> Column:
    """Return a term's weight in (0, 1], given the fraction ``toxic_share`` of all counts that come from toxic examples.

    The weight multiplies three factors: support (document frequency in toxic examples), lift, and significance by
    Dunning's G statistic. The product is squared so that hundreds of ordinary words do not outweigh one abusive word.
    """
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / toxic_share
    clean_rate = clean / (1 - toxic_share)

    def log_likelihood_term(count: Column, rate: Column) -> Column:
        return when(count > 0, count * log(rate / (toxic + clean))).otherwise(0)

    g_statistic = when(
        toxic_rate > clean_rate,
        2
        * (
            log_likelihood_term(toxic, toxic_rate)
            + log_likelihood_term(clean, clean_rate)
        ),
    )
    support, lift, significance = (
        least(factor, lit(1.0))
        for factor in (
            (1 + col("toxic_documents")) / (1 + TOXIC_DOCUMENTS_SATURATION),
            (1 + toxic_rate) / (1 + clean_rate) / LIFT_SATURATION,
            (1 + g_statistic.otherwise(0)) / (1 + LOG_LIKELIHOOD_RATIO_SATURATION),
        )
    )
    return (support * lift * significance) ** 2
