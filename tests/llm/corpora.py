"""Small test corpora. All texts, chat turns, credentials and insults in this directory are synthetic test data."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.sources.dataset import Dataset
from halfstar.sources.local import create_local_dataframe
from tests.frames import write_parquet

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score segments evidence secrets spans n_lines n_words N_HIT item_ids text_hash fingerprint leads key dropped row"
    " shard origin content payload response_id part count document results original cut toxic held_out"
    " n_removed passage windows leaf place node path shown segment seen cost audit"
).split()

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def generate_random_text(seed: int, n_words: int, letters: str = "aeinorstl") -> str:
    """Generate random words that are very unlikely to overlap with those from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(n_words)
    )


def rare_language_rows() -> list[tuple[int, str, str]]:
    """Return ``(doc_id, text, lang)`` for ten documents, each written in a different script."""
    alphabets = (
        "".join(chr(ord(first) + offset) for offset in range(12))
        for first in "αаաაאبकกあ가"
    )
    return [
        (-1 - n, generate_random_text(n, 40, letters), f"rare{n}")
        for n, letters in enumerate(alphabets)
    ]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with IDs starting at 0."""
    return create_local_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def read_records(dataset: Dataset, table: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a table as row tuples, without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(dataset.path(table), columns=list(columns)).to_pylist()
    ]


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every corpus table with `CONFLICTING_COLUMNS` added. Tables not provided are written empty."""
    for name, ddl in SCHEMAS.items():
        extra_cols = [
            column
            for column in CONFLICTING_COLUMNS
            if column not in StructType.fromDDL(ddl).names
        ]
        schema = StructType.fromDDL(
            ddl + "".join(f", {column} string" for column in extra_cols)
        )
        write_parquet(
            [(*row, *extra_cols) for row in tables.get(name, [])],
            schema,
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_edge_case_corpus(data_dir: Path) -> str:
    """Write a corpus with nulls in every column, empty and very long texts, ties, and duplicate rows and IDs."""
    passage = generate_random_text(1, 30)
    page = "<p>" + generate_random_text(2, 300)
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "\n\n",
            "12 345 !?",
            "one",
            "Two Words",
            "two  words",
            "\u0301",
            "😀 😀",
        ),
        "ÉTÉ été Straße İstanbul 日本語のテキスト हिन्दी\u00a0nbsp\u2003em  \u0085 x×, <|endoftext|> it's \x00 nul",
        f"{generate_random_text(3, 40)} {passage.upper()}, {generate_random_text(4, 40)}",
        passage,
        "\n".join(generate_random_text(100 + line, 40) for line in range(1500)),
        "z" * 200_000,
        f'😀 Password = "hunter2hunter2" token:abc AKIA{"Q7" * 9} {"0f" * 14} secret={"ab12" * 8}',
        *(
            f"{generate_random_text(10 + i, 60)}\n  {'Home | ABOUT' if i % 2 else 'home | about'}\r"
            for i in range(12)
        ),
        *(generate_random_text(40 + i, 50, "uykwzgh") for i in range(6)),
    ]
    documents = [
        (
            doc_id,
            text,
            None if doc_id % 7 == 0 else "xx" if doc_id < 28 else "yy",
            None,
            text and len(text) or None,
        )
        for doc_id, text in enumerate(texts)
    ]
    documents += [
        documents[16],
        documents[16],
        (17, generate_random_text(50, 60), "xx", "web", 1),
        (-5, passage, "xx", "web", 1),
    ]
    documents += [
        (None, generate_random_text(51, 60), "xx", "web", None),
        (None, None, None, None, None),
    ] * 2
    return write_corpus(
        data_dir,
        documents=documents,
        pages=[
            *[
                (1, "http://a.example/", page),
                (9, None, page),
                (9, None, page),
                (None, "", page),
                (4, "x", page + " "),
            ],
            *[
                (5, "http://a.example/é b\r\nWARC-Type: revisit", None),
                (6, "x", ""),
                (None, None, None),
            ],
            *[
                (10, "x", "é" * 500),
                (11, "x", "é" * 500),
                (12, "x", "e" * 999),
                (13, "x", "e" * 999),
            ],
            (14, "x", "\r\n\r\nWARC/1.1\r\n\r\n" + generate_random_text(5, 200_000)),
        ],
        embeddings=[
            *[
                (0, [1, 0]),
                (1, [1, 1]),
                (2, [1, -1]),
                (2, [1, -1]),
                (3, [5, 0]),
                (3, [9, 0]),
                (100, [1, 0]),
            ],
            *[
                (200, None),
                (300, [0, 0]),
                (400, [1, None]),
                (4, [float("nan"), 1]),
                (5, [float("-inf"), 1]),
            ],
            *[(None, [1, 0]), (6, []), (500, [1, 0, 0])],
        ],
        benchmark=[
            (2, passage),
            (10, passage),
            (10, passage),
            (3, "TWO, words"),
            (4, None),
            (5, "?!"),
            (None, "one"),
        ],
        labels=[
            (16, 1),
            (16, 0),
            (17, 0),
            (18, 0),
            (18, 0),
            (19, None),
            (None, 1),
            (1, 1),
            (0, 0),
            (999, 1),
        ],
        conversations=[
            *[
                (1, 0, "system", "Be brief."),
                (1, 1, "user", "Hi?"),
                (1, 1, "user", "Hi?"),
                (1, 5, "assistant", "Yes"),
            ],
            *[
                (2, None, None, None),
                (2, None, "user", "Why!\n"),
                (2, 3, "", "é 😀."),
                (2, 3, "tool", " \t\x0b"),
            ],
            *[
                (3, None, "assistant", "z" * 200_000),
                (None, 1, "user", "Lost."),
                (None, 2, "User", "Found.\u00a0"),
            ],
            *[
                (4, -(2**40), "user", "Early."),
                (4, 2**40, "agent", "Late."),
                (5, 0, "system", ""),
            ],
        ],
    )
