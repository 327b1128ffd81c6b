"""Small tables covering the input edge cases. All content, including the malformed lines, is synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from halfstar.sources import schemas
from tests.frames import write_parquet

SCHEMAS = {
    "ratings": schemas.RATINGS_SCHEMA,
    "probe_ratings": schemas.RATINGS_SCHEMA,
    "movies": schemas.MOVIES_SCHEMA,
    "rating_lines": schemas.NUMBERED_LINES_SCHEMA,
    "movie_lines": schemas.NUMBERED_LINES_SCHEMA,
    "rating_feed": schemas.FEED_SCHEMA,
}

TITLES = [
    *(
        None,
        "",
        "Twin (1999)",
        "Twin (1999)",
        "twin (1999)",
        "Twin (1999) ",
        '"Quoted, The: Part 2 (1995)',
    ),
    *(
        "B (1984) (1956)",
        "2124: X (1968)",
        "C (12345)",
        "D (1972-1974)",
        "E ( 1966 )",
        "Wide (１９９４)",
        "Zero (0000)",
    ),
    *(
        "Now (2009)",
        "Soon (2010)",
        "Café (2001)",
        "Café (2001)",
        "\U0001f3ac (2003)",
        "￮ (2003)",
    ),
    "Long " * 400 + "(1977)",
]
GENRES = [
    None,
    "",
    "(no genres listed)",
    "A",
    "A",
    "A|B",
    "A|B",
    "B|A",
    "A|A",
    "A|",
    " A | B",
    "a",
    "A|B|C|D",
]
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0]
EDGE_CASE_RATINGS = [None, None, 0.0, 0.75, 3.3, 5.5, -1.0]
EDGE_CASE_TIMESTAMPS = [
    None,
    None,
    0,
    -1,
    -43_200,
    -43_201,
    -(2**31),
    2**31 - 1,
    1_704_283_200,
    1_705_406_400,
    1_688_299_200,
]
EDGE_CASE_IDS = [0, -7, 2**63 - 1, -(2**63)]

BAD_RATING_LINES = [
    *(
        "",
        "   ",
        "user::movie::rating::seconds",
        "1,2,3,4",
        "1::2::3",
        "1::2::3::4::5",
        "1::2::3::4::",
        "1:::2::3::4",
    ),
    *(
        "::2::3::4",
        "-1::2::3::4",
        "1.0::2::3::4",
        "1234567890123456789::2::3::4",
        "1::x::3::4",
        "1::２::3::4",
    ),
    *(
        "1::2::::4",
        "1::2::NaN::4",
        "1::2::3,5::4",
        '1::2::"3"::4',
        "1::2::.5::4",
        "1::2::3.::4",
        "1::2::3e0::4",
    ),
    *(
        "1::2::0::4",
        "1::2::3.25::4",
        "1::2::5.5::x",
        "1::2::3::",
        "1::2::3::12345678901",
        "1::2::3::4\t",
    ),
    *(
        "1::2::3::4\u0085",
        "1::2::5.00000000000000001::4",
        "1::2::0.49999999999999999::4",
    ),
]
BAD_MOVIE_LINES = [
    "",
    "id::title::genres",
    "4\tTabs (1990)\tA",
    "5::Short",
    "6::Two::Many::A",
    "+7::Signed::A",
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all six tables, with the ratings skewed towards one user, one movie and one duplicated row."""
    rng = random.Random(7)
    titles = TITLES + [f"Film {i} ({1950 + i})" for i in range(45)]
    movies = [(i + 1, title, GENRES[i % len(GENRES)]) for i, title in enumerate(titles)]
    rated_movies = [movie_id for movie_id, _, _ in movies[:-6]] + EDGE_CASE_IDS
    users = list(range(1, 60)) + EDGE_CASE_IDS

    def make_rating(user: int | None = None, movie: int | None = None) -> tuple:
        return (
            rng.choice(users) if user is None else user,
            rng.choice(rated_movies) if movie is None else movie,
            rng.choice(EDGE_CASE_RATINGS if rng.random() < 0.1 else VALID_RATINGS),
            (
                rng.choice(EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.1
                else rng.randrange(10**9, 125 * 10**7)
            ),
        )

    ratings = [make_rating() for _ in range(700)]
    ratings += [
        make_rating(user=1, movie=movie) for movie in rated_movies for _ in range(4)
    ]
    ratings += (
        [make_rating(movie=3) for _ in range(200)]
        + [(2, 3, 4.0, 10**9)] * 300
        + ratings[:150]
    )
    ratings += [
        (70, 61, 5.0, 5),
        (70, 62, None, 6),
        (71, 63, None, None),
        (71, 63, None, None),
        (3, 900, 2.0, 7),
    ]
    probe = [make_rating() for _ in range(200)] + [
        make_rating(user=80),
        make_rating(movie=64),
        make_rating(movie=901),
        make_rating(81, 902),
    ]
    probe += [make_rating(user=1) for _ in range(40)] + probe[:30] + [(71, 63, 3.0, 9)]

    def format_line(user: int, movie: int, rating: float, epoch_s: int) -> str:
        return rng.choice(["{}::{}::{:g}::{}", " 00{} :: {} :: 0{:.2f} :: {} "]).format(
            user, movie, rating, epoch_s
        )

    source_rows = [row for row in ratings[::5] if None not in row] + [
        (2, 3, 4.0, 10**9)
    ] * 40
    for _ in range(500):
        user, movie, epoch_s = (
            rng.randrange(1, 70),
            rng.randrange(1, 70),
            rng.randrange(10**9, 11 * 10**8),
        )
        source_rows.append((user, movie, rng.choice(VALID_RATINGS), epoch_s))
    rating_lines = (
        [format_line(*row) for row in source_rows]
        + BAD_RATING_LINES
        + ["9::9::5::9999999999"]
    )
    movie_lines = [
        f"{i}::{title or ''}::{genres or ''}" for i, title, genres in movies[::2]
    ]
    movie_lines += BAD_MOVIE_LINES
    movie_lines += [
        " 003 ::Changed (1990)::",
        "200::New: One (2008):::A",
        "200::::",
        "9::A (1991)::B",
    ]

    feed = []
    for event_id in range(400):
        noon_or_midnight = datetime(2008, 11, 30, 12, tzinfo=UTC) + timedelta(
            hours=12 * (event_id // 4)
        )
        logged_at = noon_or_midnight - timedelta(microseconds=event_id % 2)
        user, movie, rating, epoch_s = make_rating(
            user=rng.choice([None, 1, 90]), movie=rng.choice([None, 3, 903])
        )
        if event_id % 3:
            epoch_s = int(logged_at.timestamp()) - rng.choice([0, 0, 3600, 10**6])
        feed += [(event_id, user, movie, rating, epoch_s, logged_at)] * rng.choice(
            [1, 1, 1, 2, 5]
        )
    rng.shuffle(feed)

    def number_and_shuffle(lines: list[str]) -> list[tuple]:
        return rng.sample([(3 * i, text) for i, text in enumerate(lines)], len(lines))

    tables = [
        ratings,
        probe,
        movies,
        number_and_shuffle(rating_lines),
        number_and_shuffle(movie_lines),
        feed,
    ]
    for (name, schema), rows in zip(SCHEMAS.items(), tables):
        write_parquet(rows, schema, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write all six tables with no rows."""
    for name, schema in SCHEMAS.items():
        write_parquet([], schema, data_dir / f"{name}.parquet")
    return str(data_dir)
