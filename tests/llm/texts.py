"""Helpers for building synthetic test texts and document DataFrames."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ter sun va ri on pel du gra nis tho be wa cru ém ßa ñu".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score row variant spans cut class_id count key start ids lang_pred label verdict text.x size".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "!!! ???",
    "12 34",
    "a",
    "\0\0\0",
    "🙂 日本語のテキスト。",
    "x" * 70_000,
]


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def sentences(seed: object, count: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        make_text((seed, i), rng.randint(4, 14)).capitalize() + "."
        for i in range(count)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with new words."""
    return " ".join(
        f"new{i}x{len(positions)}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(spark, texts) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, or from plain texts with IDs assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
