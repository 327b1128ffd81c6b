"""Association rules between liked movies, mined by pattern growth in DataFrames.

The projected database has rows ``(movies, rest, n)``: ``n`` users like the itemset ``movies`` and every movie in
``rest``, each of which is a frequent extension of that itemset. An iteration moves one movie from ``rest`` into the
itemset, counts the movies after it, and prunes infrequent extensions from ``rest``. Duplicate rows are merged, and
counts are partially aggregated before the shuffle.

Rows contain only frequent movies. At a support of one user in 1,000 there are at most 1,000 times as many of them as
the mean number of likes per user, so even the most active user's row does not grow with the data. Unlike MLlib's
FP-growth, this never builds one movie's whole conditional tree in a single task.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from halfstar.operators.joins import lookup, union_all
from halfstar.operators.totals import get_liked_pairs
from halfstar.session import shuffle_partitions
from halfstar.sources.scratch import materialize, materialize_with_metrics

MIN_USERS = 20
MIN_SUPPORT = Fraction(1, 1000)
MIN_CONFIDENCE = 0.5
MOVES_PER_ROW = 128


def mine_association_rules(
    ratings: DataFrame,
    min_users: int = MIN_USERS,
    min_support: Fraction = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules of any length of the form "users who like all of ``if_movie_ids`` also like ``then_movie_id``".

    ``n_users`` counts the users who like all movies in a rule. It is at least ``min_users``, and at least
    ``min_support`` of the users with any like; ``support`` is that fraction. ``confidence`` is ``n_users`` divided by
    the number of users who match the antecedent, and ``lift`` is the confidence divided by the consequent's support.
    ``if_movie_ids`` is an array sorted in ascending order.
    """
    likes, user_metrics = materialize_with_metrics(
        get_liked_pairs(ratings), n=count_distinct("user_id")
    )
    singletons, *larger_itemsets = find_frequent_itemsets(
        likes, max(min_users, ceil(min_support * user_metrics["n"]))
    )
    itemsets = union_all([singletons, *larger_itemsets])
    rules = (
        itemsets.filter("size(movies) > 1")
        .withColumn("then_movie_id", explode("movies"))
        .selectExpr(
            "array_remove(movies, then_movie_id) AS if_movie_ids",
            "then_movie_id",
            "n_users",
        )
    )
    rules_with_counts = lookup(
        rules, itemsets.toDF("if_movie_ids", "n_if"), "if_movie_ids", how="inner"
    )
    consequents = singletons.selectExpr(
        "movies[0] AS then_movie_id", "n_users AS n_then"
    )
    confidence = col("n_users") / col("n_if")
    confident_rules = rules_with_counts.filter(confidence >= min_confidence)
    return lookup(
        confident_rules, consequents, "then_movie_id", how="inner", census=rules
    ).select(
        *rules.columns,
        (col("n_users") / user_metrics["n"]).alias("support"),
        confidence.alias("confidence"),
        (confidence * user_metrics["n"] / col("n_then")).alias("lift"),
    )


def find_frequent_itemsets(likes: DataFrame, min_users: int) -> Iterator[DataFrame]:
    """For each size from 1, yield the itemsets (ascending ``movies`` arrays) with ``n_users`` of at least ``min_users``.

    ``likes`` must contain distinct pairs of ``user_id`` and ``movie_id``.
    """
    like_counts = likes.groupBy("movie_id").agg(count("*").alias("n_users"))
    frequent = materialize(like_counts.filter(col("n_users") >= min_users))
    yield frequent.selectExpr("array(movie_id) AS movies", "n_users")

    # Sort by ascending frequency so that popular movies come last in an itemset and few rows share a prefix.
    movies_by_frequency = sort_array(collect_list(struct("n_users", "movie_id")))[
        "movie_id"
    ]
    baskets = (
        lookup(likes, frequent, "movie_id", how="inner")
        .groupBy("user_id")
        .agg(movies_by_frequency.alias("rest"))
    )
    projected = baskets.selectExpr(
        "CAST(array() AS array<bigint>) AS movies", "rest", "1L AS n"
    )
    while True:
        extended = _extend_itemsets(
            materialize(
                projected.filter("size(rest) > 1")
                .groupBy("movies", "rest")
                .agg(expr("sum(n) AS n"))
            )
        )
        candidates = extended.select("movies", explode("rest").alias("last"), "n")
        support_counts = candidates.groupBy("movies", "last").agg(
            F.sum("n").alias("n_users")
        )
        frequent, metrics = materialize_with_metrics(
            support_counts.filter(col("n_users") >= min_users), n=count("*")
        )
        if not metrics["n"]:
            return
        yield frequent.selectExpr(
            "sort_array(array_append(movies, last)) AS movies", "n_users"
        )
        extensions = frequent.groupBy("movies").agg(
            collect_list("last").alias("extensions")
        )
        projected = lookup(extended, extensions, "movies", how="inner")
        projected = projected.select(
            "movies", array_intersect("rest", "extensions").alias("rest"), "n"
        )


def _extend_itemsets(projected: DataFrame) -> DataFrame:
    """Emit a row per movie in ``rest`` except the last, adding it to the itemset and keeping later movies as ``rest``.

    This is quadratic in a row's length, so long rows are first split across tasks, `MOVES_PER_ROW` extensions each.
    """
    is_long = size("rest") > MOVES_PER_ROW + 1
    chunk_starts = explode(sequence(lit(1), size("rest") - 1, lit(MOVES_PER_ROW)))
    suffixes = projected.filter(is_long).withColumn("first", chunk_starts)
    suffixes = suffixes.selectExpr(
        "movies", "slice(rest, first, size(rest)) AS rest", "n"
    )
    rebalanced = projected.filter(~is_long).union(
        suffixes.repartition(
            shuffle_partitions(projected.sparkSession), "movies", "rest"
        )
    )
    explode_sql = f"posexplode(slice(rest, 1, least(size(rest) - 1, {MOVES_PER_ROW}))) AS (position, movie)"
    return rebalanced.selectExpr("*", explode_sql).selectExpr(
        "array_append(movies, movie) AS movies",
        "slice(rest, position + 2, size(rest)) AS rest",
        "n",
    )
