"""Evaluate how well recommendation lists drawn from all rated movies retrieve what users later like.

Each method defines one global movie ranking, and a user's list is the top movies that the user has not rated. The
longest list is built once per method. Its hits are summed per rank, and metrics for shorter lists come from those sums.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, try_divide

from halfstar.functions.stats import tie_key
from halfstar.models.factors import MOVIE, USER
from halfstar.models.fitting import DEFAULT_LAM, fit
from halfstar.models.recommend import get_top_k_unrated
from halfstar.operators.joins import lookup, union_with_label, union_all
from halfstar.operators.ranking import add_row_numbers
from halfstar.operators.totals import get_liked_pairs, filter_rated
from halfstar.session import map_concurrently
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.scratch import materialize, materialize_with_metrics

LIST_LENGTHS = (1, 5, 10, 20)

_METRIC_COLUMNS = ("n_hits", "found_share", "n_users_hit", "n_movies_listed")


def evaluate_recommendations(
    history: DataFrame,
    held_out: DataFrame,
    lengths: Sequence[int] = LIST_LENGTHS,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Compute precision, recall, hit rate and coverage at each ``k`` for the ``most_rated`` and ``effect`` rankings.

    A user's relevant movies are those they like in ``held_out`` and have not rated in ``history``. Every user with a
    relevant movie is evaluated, including cold-start users; if there are no such users, the three rates are null.
    Movies are ranked using only ``history``.
    """
    spark = history.sparkSession
    held_out_likes = materialize(get_liked_pairs(held_out))
    user_history = lookup(
        filter_rated(history), held_out_likes.select(USER).distinct(), USER, how="inner"
    )
    seen = materialize(user_history.select(USER, MOVIE).distinct())
    relevant_pairs = materialize(held_out_likes.join(seen, [USER, MOVIE], "anti"))
    per_user = union_with_label(
        "role", {"liked": relevant_pairs, "seen": seen}
    ).groupBy(USER)
    user_counts = per_user.agg(
        expr("count_if(role = 'seen') AS n"),
        expr("count_if(role = 'liked') AS n_likes"),
    )
    users, user_metrics = materialize_with_metrics(
        user_counts.filter("n_likes > 0"), n=count("*")
    )

    movie_effects = fit(history, factors=[MOVIE], lam=lam).effects[MOVIE]
    scores = {"most_rated": col("n"), "effect": tie_key("effect")}

    def evaluate(method: str) -> DataFrame:
        ranked_movies = add_row_numbers(
            movie_effects, [scores[method].desc(), MOVIE]
        ).selectExpr(MOVIE, "place - 1 AS rank")
        recommendations = get_top_k_unrated(
            ranked_movies, users, seen, max(lengths)
        ).select(USER, "place", MOVIE, "n_likes")
        return _compute_gains_by_rank(materialize(recommendations), relevant_pairs)

    gains = union_with_label(
        "method", dict(zip(scores, map_concurrently(spark, evaluate, scores)))
    )
    gains_at_k = gains.withColumn("k", explode(lit(list(lengths)))).filter("place <= k")
    sums = gains_at_k.groupBy("method", "k").agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
    method_k_pairs = create_local_dataframe(
        spark, product(scores, lengths), "method string, k int"
    )
    n_users = lit(user_metrics["n"]).cast("bigint")
    return (
        method_k_pairs.join(sums, ["method", "k"], "left")
        .fillna(0, list(_METRIC_COLUMNS))
        .select(
            "method",
            "k",
            n_users.alias("n_users"),
            "n_hits",
            try_divide("n_hits", col("k") * n_users).alias("precision"),
            try_divide("found_share", n_users).alias("recall"),
            try_divide("n_users_hit", n_users).alias("hit_rate"),
            "n_movies_listed",
        )
    )


def _compute_gains_by_rank(
    recommendations: DataFrame, relevant_pairs: DataFrame
) -> DataFrame:
    """Return the increments to `_METRIC_COLUMNS` by ``place``. Users count at their first hit, movies at their best rank."""

    def select_gains(df: DataFrame, **metric_exprs: str) -> DataFrame:
        return df.selectExpr(
            "place",
            *(f"{metric_exprs.get(name, 0)} AS {name}" for name in _METRIC_COLUMNS),
        )

    hits = recommendations.join(relevant_pairs, [USER, MOVIE], "semi")
    best_rank = F.min("place").alias("place")
    return union_all(
        [
            select_gains(hits, n_hits="1", found_share="1 / n_likes"),
            select_gains(hits.groupBy(USER).agg(best_rank), n_users_hit="1"),
            select_gains(
                recommendations.groupBy(MOVIE).agg(best_rank), n_movies_listed="1"
            ),
        ]
    )
