"""Test association rules, genre tastes and recommendation metrics on inputs with known results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from halfstar.models.list_quality import evaluate_recommendations
from halfstar.models.rules import (
    MOVES_PER_ROW,
    _extend_itemsets,
    mine_association_rules,
)
from halfstar.models.tastes import TasteModel
from halfstar.plans import modelling
from halfstar.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.frames import to_pandas, make_movies_df, make_ratings_df


@pytest.mark.parametrize("moves_per_row", [2, MOVES_PER_ROW])
def test_association_rules_of_all_lengths_match_brute_force(
    shuffling, monkeypatch, moves_per_row
):
    monkeypatch.setattr("halfstar.models.rules.MOVES_PER_ROW", moves_per_row)
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample([-3, 2, 9, 10, 11, 2**40], rng.randint(1, 6)))
        for _ in range(60)
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 7)
        for itemset in combinations(basket, size)
    )
    expected = {}
    for itemset, n in counts.items():
        for consequent in itemset:
            antecedent = tuple(movie for movie in itemset if movie != consequent)
            if antecedent and n >= 12 and 2 * n >= counts[antecedent]:
                confidence = n / counts[antecedent]
                expected[antecedent, consequent] = pytest.approx(
                    (n, n / 60, confidence, confidence * 60 / counts[(consequent,)])
                )

    liked_rows = [
        (user, movie, rating)
        for user, basket in enumerate(baskets)
        for movie in basket
        for rating in (3.0, 5.0)
    ]
    ratings = make_ratings_df(
        shuffling, [*liked_rows, (90, 2, 5.0), (90, 2, 2.5), (91, 2, None)]
    )
    rules = mine_association_rules(
        ratings, min_users=2, min_support=Fraction(1, 5)
    ).collect()
    assert {(tuple(rule[0]), rule[1]): rule[2:] for rule in rules} == expected
    assert (
        len(rules) == len(expected)
        and max(len(antecedent) for antecedent, _ in expected) >= 3
    )


def test_large_basket_pairs_are_distributed_across_partitions(shuffling):
    shuffling.conf.set("spark.sql.shuffle.partitions", "8")
    basket = shuffling.range(1).selectExpr(
        "array(id) AS movies", "sequence(id + 1, 10000L) AS rest", "1L AS n"
    )
    pair_counts = [
        n
        for _, n in _extend_itemsets(basket)
        .groupBy(spark_partition_id())
        .agg(F.sum(F.size("rest")))
        .collect()
    ]
    assert (
        sum(pair_counts) == 10_000 * 9999 // 2
        and max(pair_counts) < sum(pair_counts) / 4
    )


def test_evaluation_excludes_rated_movies_and_counts_unrecommendable_likes(shuffling):
    history = [
        (1, 10, 1.0),
        (2, 10, 1.0),
        (3, 10, 1.0),
        (2, 20, 3.0),
        (3, 20, 3.0),
        (3, 30, 5.0),
        (1, 20, None),
    ]
    holdout = [(1, 10, 5.0), (1, 20, 4.0), (1, 99, 5.0), (7, 30, 4.5), (2, 30, 3.5)]
    metrics = evaluate_recommendations(
        make_ratings_df(shuffling, history),
        make_ratings_df(shuffling, holdout),
        lengths=(1, 4),
    )
    assert collect_sorted_rows(metrics) == [
        ("effect", 1, 2, 1, 0.5, 0.5, 0.5, 1),
        ("effect", 4, 2, 2, 0.25, 0.75, 1.0, 3),
        ("most_rated", 1, 2, 1, 0.5, 0.25, 0.5, 2),
        ("most_rated", 4, 2, 2, 0.25, 0.75, 1.0, 3),
    ]


def test_taste_model_is_saved_and_reduces_error_when_genre_preferences_differ(
    shuffling, tmp_path
):
    movies = make_movies_df(
        shuffling,
        [(1, "", "A"), (2, "", "B"), (3, "", "A|C|A"), (4, "", "C|A"), (5, "", None)],
    )
    history = make_ratings_df(
        shuffling, [(1, 1, 5.0), (1, 2, 1.0), (2, 1, 1.0), (2, 2, 5.0)] * 5
    )
    holdout = make_ratings_df(
        shuffling,
        [(1, 1, 5.0), (1, 3, 4.0), (1, 4, None), (1, 5, 3.0), (1, 6, 3.0), (9, 1, 3.0)],
    )
    predictions = modelling.write_taste_model(history, holdout, movies, str(tmp_path))[
        modelling.PREDICTIONS
    ]

    saved_tastes = TasteModel.load(shuffling, f"{tmp_path}/{modelling.MODEL}").tastes
    assert collect_sorted_rows(saved_tastes) == [
        (1, "A", 5, 1.0),
        (1, "B", 5, -1.0),
        (2, "A", 5, -1.0),
        (2, "B", 5, 1.0),
    ]
    assert list(to_pandas(predictions.orderBy("user_id", "movie_id")).pred) == [
        4.0,
        3.5,
        3.5,
        3.0,
        3.0,
        3.0,
    ]
    metrics = read_table(shuffling, f"{tmp_path}/{modelling.RESULT}").first()
    assert tuple(metrics) == pytest.approx((5, 0.5, 1.0))
