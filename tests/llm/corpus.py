"""Small synthetic text corpora for tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "doc",
    "size",
    "draw",
    "score",
    "count",
    "root",
    "lines",
    "spans",
    "copies",
    "cutoff",
    "a.b",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "an ber cho de el fin gar ho is ju ka lem mo nu or pe qua ri sto tu ve wi".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words with a skewed distribution: a few are common and most are rare."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 3])))
        for _ in range(num_words)
    ]


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, blank and very long texts, plus texts with varied whitespace and Unicode scripts."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One  TWO two  É é\x1c \x00",
        "日本語 🙂🙂 it's 12,5%\r\n\n  end 　\n",
        "x" * 5_000,
        " ".join(generate_words(random.Random(0), 30_000)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that have conflicting names."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def with_edge_case_rows(texts: list[str | None]) -> list[tuple]:
    """Assign unique ids to `texts` and the edge-case texts, then add a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *make_edge_case_texts()], start=-2))
    return [
        *rows,
        rows[0],
        (rows[1][0], "another text under that id"),
        (None, "a text without an id"),
    ]
