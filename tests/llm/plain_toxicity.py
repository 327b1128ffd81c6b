"""Reference toxicity scorer using brute-force nearest-neighbour search over dict-based term vectors.

Assumes that no two labelled examples are near-duplicates.
"""

import math
import re
from collections import Counter, defaultdict

import numpy as np

Vector = dict[str, float]
Example = tuple[int, float, float, int]

WILDCARD_TERM = ""


def compute_reference_scores(
    texts: list[str | None], labels: list[int]
) -> list[tuple[float, list[Example]]]:
    """Return the score and evidence for each text, using its index as its ID. ``labels`` apply to the first texts."""
    labels_by_doc = defaultdict(list)
    for text, label in zip(texts, labels):
        labels_by_doc[texts.index(text)].append(label)
    toxic_rates = {
        doc_id: sum(doc_labels) / len(doc_labels)
        for doc_id, doc_labels in labels_by_doc.items()
    }
    term_counts = [_count_terms(text or "") for text in texts]
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    weights = {
        term: relevance * (1 + math.log((1 + len(texts)) / (1 + doc_freqs[term])))
        for term, relevance in _compute_term_relevances(
            [(term_counts[doc_id], rate) for doc_id, rate in toxic_rates.items()]
        ).items()
    }
    vectors = [
        _normalize(
            {
                term: n**0.5 * weights[term]
                for term, n in counts.items()
                if term in weights
            }
        )
        for counts in term_counts
    ]

    def find_nearest(doc_id: int, exclude_id: int | None = None) -> list[Example]:
        cosines = {
            other: sum(w * vectors[other].get(t, 0) for t, w in vectors[doc_id].items())
            for other in toxic_rates
        }
        ranked = sorted(
            toxic_rates.keys() - {exclude_id},
            key=lambda other: (-round(cosines[other], 12), other),
        )
        return [
            (other, cosines[other], toxic_rates[other], len(labels_by_doc[other]))
            for other in ranked[:7]
            if cosines[other]
        ]

    intercept, slope = _fit_logistic_regression(
        [
            (_compute_weighted_vote(find_nearest(doc_id, doc_id)), rate)
            for doc_id, rate in toxic_rates.items()
        ]
    )
    evidence = map(find_nearest, range(len(texts)))
    return [
        (
            1 / (1 + math.exp(-intercept - slope * _compute_weighted_vote(examples))),
            examples,
        )
        for examples in evidence
    ]


def _count_terms(text: str) -> Counter:
    words = re.findall(r"[^\W\d_]+", text.lower())
    return Counter(
        term
        for word in words
        for term in {WILDCARD_TERM, word, *(word[:n] for n in range(3, 8))}
    )


def _compute_term_relevances(examples: list[tuple[Counter, float]]) -> Vector:
    toxic = Counter()
    clean = Counter()
    toxic_doc_freqs = Counter()
    for counts, toxic_rate in examples:
        for term in counts.keys() - {WILDCARD_TERM}:
            toxic[term] += toxic_rate * min(counts[term], 5)
            clean[term] += (1 - toxic_rate) * min(counts[term], 5)
            toxic_doc_freqs[term] += toxic_rate
    prior = toxic.total() / (toxic.total() + clean.total())
    relevances = {WILDCARD_TERM: 1.0}
    for term in toxic:
        total = toxic[term] + clean[term]
        cells = [(toxic[term], prior * total), (clean[term], (1 - prior) * total)]
        g_stat = (
            2
            * sum(
                observed * math.log(observed / expected)
                for observed, expected in cells
                if observed
            )
            * (toxic[term] > prior * total)
        )
        lift = (1 + toxic[term] / prior) / (1 + clean[term] / (1 - prior))
        relevances[term] = (
            min((1 + toxic_doc_freqs[term]) / 4, 1)
            * min(lift / 3, 1)
            * min((1 + g_stat) / 21, 1)
        ) ** 2
    return relevances


def _normalize(vector: Vector) -> Vector:
    norm = math.hypot(*vector.values())
    return {term: weight / norm for term, weight in vector.items()}


def _compute_weighted_vote(examples: list[Example]) -> float:
    distances = [max(1 - cosine, 0) for _, cosine, _, _ in examples]
    weights = [1 / (distance + distances[-1] / 100 + 1e-9) for distance in distances]
    return sum(weight * example[2] for weight, example in zip(weights, examples)) / (
        sum(weights) or 1
    )


def _fit_logistic_regression(samples: list[tuple[float, float]]) -> np.ndarray:
    """Fit the intercept and slope by gradient ascent."""
    votes, targets = np.array([*samples, (0, 0.1), (1, 0.9)]).T
    features = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(30_000):
        coefficients += (
            4
            * features.T
            @ (targets - 1 / (1 + np.exp(-features @ coefficients)))
            / len(votes)
        )
    return coefficients
