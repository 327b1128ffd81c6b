"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Texts are TF-IDF vectors (`halfstar.llm.terms`) in which abusive terms have the highest weights
(`halfstar.llm.term_relevance`). Every word also counts towards a wildcard term, so cosine similarity reflects the
density of abusive words as well as which ones occur. Block-max indexes find the exact nearest neighbours
(`halfstar.llm.nearest_examples`), their votes are weighted by inverse distance, and a logistic regression fitted on
leave-one-out votes calibrates the vote into a probability.

The wildcard term makes clean texts similar to each other, with cosines close to 1. The vote therefore depends on the
relative distances of a text's neighbours, and the evidence should be interpreted the same way.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
    tanh,
    try_divide,
    try_element_at,
    zeroifnull,
)

from halfstar.llm.corpus import ROW_KEY, select_texts, with_results
from halfstar.llm.nearest_examples import ExampleIndex
from halfstar.operators.joins import broadcast_if_small, union_all
from halfstar.sources.scratch import materialize, materialize_with_metrics

MAX_EXAMPLES = 20_000
NEIGHBOURS = 7
DISTANCE_MARGIN = 0.01  # fraction of the farthest neighbour's distance; an exact match gets about 100x its weight

_MIN_DISTANCE = 1e-9


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with the ``intercept`` and ``slope`` that map their vote to log odds."""

    index: ExampleIndex
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "ToxicityModel":
        """Fit on at most ``max_examples`` distinct texts from ``docs`` whose ``toxic`` value in ``labels`` is 0 or 1.

        Duplicate texts become one example with the smallest ``doc_id``, whose vote is the toxic fraction of all their
        labels. Each class is capped at half of ``max_examples``, and calibration restores the true class proportions.
        Document frequencies come from all ``docs``. Labels containing nulls are ignored, duplicate labels count once,
        and an id's labels apply to each of its texts. Empty ``docs`` or ``labels`` produce a model with no examples.
        """
        texts = select_texts(docs)
        examples, class_sizes = _sample_examples(texts, labels, max_examples)
        index = ExampleIndex.build(examples, texts)
        other_neighbours = F.slice(
            F.filter("nearest", lambda example: example["doc_id"] != col("doc_id")),
            1,
            NEIGHBOURS,
        )
        leave_one_out = index.with_nearest(examples, NEIGHBOURS + 1).select(
            "toxic_share", other_neighbours.alias("others")
        )
        targets, votes = (
            column.to_numpy()
            for column in leave_one_out.select(
                "toxic_share", _weighted_vote("others")
            ).toArrow()
        )
        return cls(index, *_calibrate(votes, targets, class_sizes))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``evidence``, its nearest examples, to ``docs``.

    Each example has a ``doc_id``, ``cosine``, ``toxic_share`` and ``n_labels``; ties are broken by the smaller id. A
    text that is null or has no words has no neighbours and scores as if all its neighbours were clean, as does every
    text if the model had no labels. Very long texts are scored in full. Rows are scored independently, regardless of
    ids and duplicates. Input columns named like the output columns are overwritten. Empty input returns no rows.
    """
    score = (
        1 + tanh((model.intercept + model.slope * _weighted_vote("nearest")) / 2)
    ) / 2
    results = struct(score.alias("score"), col("nearest").alias("evidence"))
    return with_results(
        docs, results, lambda df: model.index.with_nearest(df, NEIGHBOURS)
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a materialized stratified sample and the full clean and toxic class sizes. Only sampled texts are shuffled."""
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int").alias("toxic"))
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    labelled = (
        texts.select(*ROW_KEY)
        .distinct()
        .join(valid_labels, "doc_id")
        .groupBy("text_hash")
    )
    aggregations = (
        F.min("doc_id").alias("doc_id"),
        avg("toxic").alias("toxic_share"),
        count("*").alias("n_labels"),
    )
    is_toxic = col("toxic_share") >= 0.5
    labelled, class_sizes = materialize_with_metrics(
        labelled.agg(*aggregations), clean=count_if(~is_toxic), toxic=count_if(is_toxic)
    )
    class_samples = (
        labelled.filter(class_filter).orderBy("text_hash").limit(max_examples // 2)
        for class_filter in (~is_toxic, is_toxic)
    )
    sample = union_all(class_samples).toArrow().sort_by("text_hash")
    sample = texts.sparkSession.createDataFrame(
        sample.append_column("number", [np.arange(len(sample))])
    )
    examples = texts.join(
        broadcast_if_small(sample, max_examples), list(ROW_KEY)
    ).distinct()
    return materialize(examples), np.array([class_sizes["clean"], class_sizes["toxic"]])


def _weighted_vote(neighbours_col: str) -> Column:
    """Return the neighbours' mean ``toxic_share``, weighted by inverse cosine distance, or 0 if there are none."""
    margin = (
        DISTANCE_MARGIN * (1 - try_element_at(neighbours_col, lit(-1))["cosine"])
        + _MIN_DISTANCE
    )

    def add_vote(acc: Column, neighbour: Column) -> Column:
        weight = 1 / (1 - neighbour["cosine"] + margin)
        return array(acc[0] + weight * neighbour["toxic_share"], acc[1] + weight)

    return aggregate(
        neighbours_col,
        lit([0.0, 0.0]),
        add_vote,
        lambda acc: zeroifnull(try_divide(acc[0], acc[1])),
    )


def _calibrate(
    votes: np.ndarray, targets: np.ndarray, class_sizes: np.ndarray
) -> list[float]:
    """Fit Platt scaling on leave-one-out votes and return the intercept and slope of the log odds."""
    classes = (targets >= 0.5).astype(int)
    sample_weights = class_sizes[classes] / np.bincount(classes)[classes]
    # Two pseudo-observations that agree with their votes keep the fit finite and increasing on small samples.
    votes = np.append(votes, (0, 1))
    targets = np.append(targets, (0.1, 0.9))
    sample_weights = np.append(sample_weights, (1, 1))
    design_matrix = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        hessian = (
            design_matrix.T
            * (sample_weights * probabilities * (1 - probabilities))
            @ design_matrix
        )
        coefficients += np.linalg.solve(
            hessian + 1e-6 * np.eye(2),
            design_matrix.T @ (sample_weights * (targets - probabilities)),
        )
    return coefficients.tolist()
