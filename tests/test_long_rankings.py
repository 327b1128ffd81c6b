"""Tests for recommendations when the movie ranking is too large to broadcast."""

from halfstar.models import recommend
from halfstar.sources.local import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.plans import count_shuffled_rows


def test_heavy_user_does_not_force_shuffle_of_other_users_recommendations(
    shuffling, monkeypatch
):
    monkeypatch.setattr(recommend, "NEAR_RANKS", 8, raising=False)
    # User 30 needs the last rank within NEAR_RANKS, user 31 the first beyond it, and user 32 has only two unrated movies.
    rated = {user: [user % 5, 40 + user] for user in range(30)} | {
        30: range(5),
        31: range(6),
        32: range(1, 99),
    }
    users = create_local_dataframe(
        shuffling,
        [(user, len(movies)) for user, movies in rated.items()],
        "user_id bigint, n bigint",
    )
    pairs = create_local_dataframe(
        shuffling,
        [(user, m) for user in rated for m in rated[user]],
        "user_id bigint, movie_id bigint",
    )
    ranked_movies = shuffling.range(100).selectExpr("id AS movie_id", "id AS rank")

    recommendations = recommend.get_top_k_unrated(
        ranked_movies, users, pairs, 3
    ).select("user_id", "place", "movie_id")
    unrated = {
        user: [movie for movie in range(100) if movie not in movies]
        for user, movies in rated.items()
    }
    assert sorted(collect_sorted_rows(recommendations)) == [
        (user, *entry)
        for user in rated
        for entry in enumerate(unrated[user][:3], start=1)
    ]
    assert sum(count_shuffled_rows(recommendations, "place")) <= 2 * 3
