"""DuckDB SQL fragments shared by the query definitions, written for readability over performance."""

from collections.abc import Sequence

RELEASE_YEAR = r"try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER)"

N_GENRES = "(len(string_split(genres, '|')) - len(regexp_extract_all(genres, 'no genres listed')))::INTEGER"

GENRE_ARRAY = "coalesce(string_split(genres, '|'), [NULL])"

RATED_AT = "make_timestamp(epoch_s * 1000000)"

# Round to the nearest Sunday. DuckDB weeks start on Monday, so add 3.5 + 1 days, truncate, then subtract a day.
WEEK = f"(date_trunc('week', {RATED_AT} + INTERVAL 108 HOUR)::DATE - 1)"

FIVE_FACTORS = ("movie_id", "user_id", "genres", "release_year", "week")
YEAR_FIRST_FACTORS = ("movie_id", "user_id", "release_year", "genres", "week")
TWO_FACTORS = ("movie_id", "user_id")

LAMBDA_GRID = "SELECT (30 + range) / 10 AS lam FROM range(41)"

WELL_FORMED_RATINGS = r"""
SELECT line_no, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
       try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS epoch_s
FROM (SELECT line_no, string_split(line, '::') AS f FROM rating_lines)
WHERE len(f) = 4
  AND regexp_full_match(f[1], ' *[0-9]{1,18} *') AND regexp_full_match(f[2], ' *[0-9]{1,18} *')
  AND regexp_full_match(f[3], ' *[0-9]+(\.[0-9]+)? *') AND regexp_full_match(f[4], ' *[0-9]{1,10} *')
  AND try_cast(f[3] AS DOUBLE) * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) AND NOT regexp_matches(f[3], '\.[0-9]+[1-9]')
"""

DELIVERED_MOVIES = """
SELECT try_cast(f[1] AS BIGINT) AS movie_id,
       nullif(arg_max(f[2], line_no), '') AS title, nullif(arg_max(f[3], line_no), '') AS genres
FROM (SELECT line_no, string_split(line, '::') AS f FROM movie_lines)
WHERE len(f) = 3 AND regexp_full_match(f[1], ' *[0-9]{1,18} *')
GROUP BY movie_id
"""


def described(ratings: str = "ratings", movies: str = "movies") -> str:
    """Build a subquery that enriches ``ratings`` with title, genres, release year and week."""
    return f"""(
        SELECT r.*, title, genres, {RELEASE_YEAR} AS release_year, {WEEK} AS week
        FROM {ratings} r LEFT JOIN {movies} m USING (movie_id)
    )"""


def with_effects(source: str, factors: Sequence[str], fit: str = "lam") -> str:
    """Build a subquery that fits effects on the ``is_train`` rows of ``source`` and scores all rows.

    One model is fitted per value of the ``fit`` column. The subquery adds ``mu``, ``pred`` and
    per-factor columns such as ``week_n`` and ``week_effect``.
    """
    query = f"SELECT *, avg(if(is_train, rating, NULL)) OVER (PARTITION BY {fit}) AS mu, mu AS pred FROM {source}"
    for factor in factors:
        query = f"""
        SELECT * REPLACE (pred + {factor}_effect AS pred) FROM (
            SELECT *, count(if(is_train, 1, NULL)) OVER level AS {factor}_n,
                   coalesce(sum(if(is_train, rating - pred, NULL)) OVER level / ({factor}_n + lam), 0)
                       AS {factor}_effect
            FROM ({query}) WINDOW level AS (PARTITION BY {fit}, {factor})
        )"""
    return f"({query})"


def with_fitted_effects(
    factors: Sequence[str],
    lambdas_sql: str = "SELECT 5.0::DOUBLE AS lam",
    train: str = "ratings",
    test: str = "(FROM probe_ratings WHERE rating IS NOT NULL)",
    movies: str = "movies",
) -> str:
    """Apply `with_effects` to the non-null ratings in ``train`` and all rows in ``test``, once per lambda."""
    columns = "user_id, movie_id, rating, epoch_s"
    train_test_sql = f"""(
        SELECT {columns}, true AS is_train FROM {train} WHERE rating IS NOT NULL
        UNION ALL SELECT {columns}, false FROM {test}
    )"""
    return with_effects(
        f"(FROM {described(train_test_sql, movies)}, ({lambdas_sql}))", factors
    )


def top_ten_recommendations(ratings: str = "ratings", movies: str = "movies") -> str:
    """Build a query for each user's top ten unrated movies, using a cross join of users and movies."""
    return f"""
    WITH fit AS (FROM {with_fitted_effects(YEAR_FIRST_FACTORS[:4], train=ratings, movies=movies)} WHERE is_train),
    users AS (SELECT user_id, min(mu + user_id_effect) AS baseline FROM fit GROUP BY user_id),
    candidates AS (
        SELECT movie_id, min(movie_id_effect + release_year_effect + genres_effect) AS appeal
        FROM fit SEMI JOIN {movies} USING (movie_id) GROUP BY movie_id
    )
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(appeal, 9) DESC, movie_id)::INTEGER AS place,
           movie_id, baseline + appeal AS pred
    FROM (FROM users, candidates) ANTI JOIN fit USING (user_id, movie_id) QUALIFY place <= 10
    """


def rmse(pred: str = "pred") -> str:
    """Build an expression for the root mean squared error of ``pred``."""
    return f"sqrt(avg(({pred} - rating) ** 2))"


def clamped(pred: str = "pred") -> str:
    """Build an expression that clamps ``pred`` to the rating scale."""
    return f"(CASE WHEN {pred} < 0.5 THEN 0.5 WHEN {pred} > 5 THEN 5 ELSE {pred} END)"


def stratified_sample(source: str, seed: int, copies_apart: bool = False) -> str:
    """Build a subquery of non-null ratings with their ``stratum``, flagging a 10% stratified sample as ``drawn``."""
    row_hash = f"md5(concat_ws(':', {seed}, user_id, movie_id, epoch_s{', rating, nth' if copies_apart else ''}))"
    return f"""(
        WITH pool AS (
            SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, rating, epoch_s) AS nth
            FROM {source} WHERE rating IS NOT NULL
        ),
        breaks AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS edges FROM pool),
        binned AS (
            SELECT pool.*, greatest(1, len([edge FOR edge IN edges IF edge < rating]))::INTEGER AS stratum
            FROM pool, breaks
        )
        SELECT * EXCLUDE (nth),
               row_number() OVER (PARTITION BY stratum ORDER BY {row_hash}, rating)
                   <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS drawn
        FROM binned
    )"""


def held_out(source: str, seed: int, copies_apart: bool = False) -> str:
    """Build a subquery of non-null ratings, flagging sampled rows as ``drawn`` and held-out rows as ``held``.

    A sampled row is held out of training only if its user and movie also appear in the unsampled rows.
    """
    return f"""(
        SELECT * EXCLUDE (stratum),
               drawn AND bool_or(NOT drawn) OVER (PARTITION BY user_id)
                     AND bool_or(NOT drawn) OVER (PARTITION BY movie_id) AS held
        FROM {stratified_sample(source, seed, copies_apart)}
    )"""
