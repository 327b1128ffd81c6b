"""Top-k recommendations from the additive model, without cross joining users and movies.

An additive model ranks the movies identically for all users, so a user's list is the first ``k`` ranks that they
have not rated. A user's rated ranks are OR-ed into a bitmap of 64-bit words, whose unset bits give the list.
The list of a user with ``n`` ratings lies within the first ``n + k`` ranks, so almost all ratings can be
filtered out before aggregation. The results are exact, even for a user who has rated nearly everything.

Most users need only the top `NEAR_RANKS` movies, which are broadcast. Only the remaining users' ratings and lists
are joined to the rest of the ranking.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col

from halfstar.functions.stats import tie_key
from halfstar.models.effects import EffectModel
from halfstar.models.factors import GENRES, MOVIE, RELEASE_YEAR, USER
from halfstar.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    lookup,
    materialize_if_shuffled,
)
from halfstar.operators.ranking import add_row_numbers, top_k_per_group
from halfstar.operators.totals import filter_rated
from halfstar.sources.scratch import materialize

# A recommendation has no rating timestamp, so its model has no week effect.
RECOMMENDING_ORDER = (MOVIE, USER, RELEASE_YEAR, GENRES)

NEAR_RANKS = 2048

_WORD = 64


def recommend(
    model: EffectModel, ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` unrated movies with the highest unclamped ``pred`` per user of ``model``, ranked by ``place``.

    ``ratings`` must be the model's training data. Candidates are the catalog movies seen during training.
    """
    recommendations = get_top_k_unrated(
        _rank_movies(model, movies), model.effects[USER], filter_rated(ratings), k
    )
    return recommendations.select(
        USER, "place", MOVIE, (col("effect") + col("appeal") + model.mu).alias("pred")
    )


def get_top_k_unrated(
    ranked_movies: DataFrame, users: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """For each of ``users``, return the top ``k`` of ``ranked_movies`` that they have not ``seen``, ranked by ``place``.

    ``ranked_movies`` must have a zero-based ``rank``. A user's ``n`` must be at least their number of movies in
    ``seen``. The other columns of ``ranked_movies`` and ``users`` are preserved.
    """
    rank_limit = users.select(F.max("n") + k).scalar()
    candidates = materialize(ranked_movies.filter(col("rank") < rank_limit))
    seen = seen.select(USER, MOVIE)
    if fits_broadcast(candidates):
        return _recommend_from_candidates(candidates, users, seen, k)
    light_users = users.filter(f"n + {k} <= {NEAR_RANKS}")
    heavy_users = users.filter(f"n + {k} > {NEAR_RANKS}")
    top_candidates = broadcast_if_small(
        candidates.filter(f"rank < {NEAR_RANKS}"), NEAR_RANKS
    )
    recommendations = _recommend_from_candidates(top_candidates, light_users, seen, k)
    if n_heavy_users := heavy_users.count():
        seen_by_heavy_users = materialize(
            lookup(
                seen,
                broadcast_if_small(heavy_users.select(USER), n_heavy_users),
                USER,
                how="inner",
            )
        )
        recommendations = recommendations.unionByName(
            _recommend_from_candidates(candidates, heavy_users, seen_by_heavy_users, k)
        )
    return recommendations


def _recommend_from_candidates(
    candidates: DataFrame, users: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Compute `get_top_k_unrated` for ``users`` whose recommendations all lie within ``candidates``."""
    rated_ranks = lookup(seen, candidates, MOVIE, how="inner").select(USER, "rank")
    excluded_ranks = lookup(rated_ranks, users, USER, how="inner", census=seen).filter(
        f"rank < n + {k}"
    )
    top_ranks = _find_first_unrated_ranks(users.drop("n"), excluded_ranks, k)
    return lookup(
        materialize_if_shuffled(top_ranks, candidates), candidates, "rank", how="inner"
    )


def _rank_movies(model: EffectModel, movies: DataFrame) -> DataFrame:
    """Return the candidate movies with ``appeal``, the sum of their non-user effects, and a zero-based ``rank``."""
    movie_effects = {
        factor: table for factor, table in model.effects.items() if factor != USER
    }
    movie_model = EffectModel(0.0, model.lam, model.n, movie_effects)
    candidates = movie_model.with_effects(movies).filter("movie_effect IS NOT NULL")
    scores = candidates.select(MOVIE, movie_model.prediction().alias("appeal"))
    return add_row_numbers(scores, [tie_key("appeal").desc(), MOVIE]).selectExpr(
        MOVIE, "appeal", "place - 1 AS rank"
    )


def _find_first_unrated_ranks(
    users: DataFrame, rated_ranks: DataFrame, k: int
) -> DataFrame:
    """Return each user's first ``k`` ranks that are not in ``rated_ranks``, with the columns of ``users``.

    A run of unrated ranks starts at 0 or just after a rated rank, so only the bitmap words covering ``k`` ranks from
    those positions are checked. Of these, the first ``k`` with an unset bit are guaranteed to contain the result.
    """
    n_words = ceil(k / _WORD)
    initial_words = users.selectExpr(
        "*", f"explode(sequence(0L, {n_words - 1})) AS word", "0L AS bits"
    )
    rated_words = rated_ranks.selectExpr(
        "*", f"explode(sequence(0, {n_words})) AS ahead"
    ).selectExpr(
        *users.columns,
        f"rank DIV {_WORD} + ahead AS word",
        f"IF(ahead = 0, shiftleft(1L, rank % {_WORD}), 0) AS bits",
    )
    bitmap_words = (
        initial_words.unionByName(rated_words)
        .groupBy(*users.columns, "word")
        .agg(bit_or("bits").alias("bits"))
    )
    unrated_ranks = (
        top_k_per_group(bitmap_words.filter("bits != -1"), [USER], k, ["word"])
        .selectExpr(
            "*",
            f"explode(sequence(0, least(bit_count(bits) + {k}, {_WORD}) - 1)) AS bit",
        )
        .filter("getbit(bits, bit) = 0")
        .selectExpr(*users.columns, f"word * {_WORD} + bit AS rank")
    )
    return top_k_per_group(unrated_ranks, [USER], k, ["rank"])
