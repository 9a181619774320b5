"""Small synthetic test corpora built from randomly generated words."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_NAMES = (
    "row",
    "node",
    "count",
    "size",
    "length",
    "block",
    "part",
    "digit",
    "found",
    "lane",
    "_salt",
    "a.b c",
)


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def random_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def replace_words(text: str, count: int, seed: object) -> str:
    """Replace ``count`` randomly chosen words in ``text`` with new ones."""
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), count),
        words(count, ("new", seed)),
    ):
        tokens[index] = word
    return " ".join(tokens)


def edge_case_texts() -> list[str | None]:
    return [
        None,
        "",
        " \n\t ",
        "one",
        "One  TWO",
        "É é 漢字 😀",
        "a\0b",
        random_text(60_000, "very long"),
        "x" * 50_000,
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with collision-prone names, typed as maps, which Spark can neither sort nor hash."""
    return df.select(
        "*",
        *(
            F.create_map(F.lit("name"), F.lit(name)).alias(name)
            for name in CLASHING_NAMES
        ),
    )
