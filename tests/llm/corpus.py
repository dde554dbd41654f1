"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key text_hash label score merit kept keep n_words n_tokens n_lines n_dropped n_shingles "
    "position high seed weight cell value probability sampled component_id part host _route"
).split()

LONG_TEXT = " ".join(f"word{n % 9973}" + "\n" * (n % 50 == 49) for n in range(150_000))
EDGE_CASE_ROWS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "Same words in a repeated row"),
    (9005, "Same words in a repeated row"),
    (9006, "one text under this id"),
    (9006, "and quite another text under this id"),
    (None, "a text without an id"),
    (None, None),
    (
        9007,
        "ÉCOLE école İstanbul ΟΔΟΣ e\u0301 no\u00a0break 漢字 😀 nul\x00byte \u2028 x",
    ),
    (-(2**62), "x" * 70_000),
    (2**63 - 1, LONG_TEXT),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def assert_conflicting_columns_unchanged(df: DataFrame) -> None:
    extra_columns = [*CONFLICTING_COLUMNS, "a.b"]
    assert df.columns[-len(extra_columns) :] == extra_columns
    assert all(list(row[-len(extra_columns) :]) == extra_columns for row in df.take(5))


def prose(generator: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""

    def generate_word() -> str:
        word_id = int(5000 ** generator.random())
        return "".join(
            f"{'bdfgklmnrs'[int(digit)]}{'aeiou'[int(digit) % 5]}"
            for digit in str(word_id)
        )

    punctuation = generator.choices(["", ",", "."], [20, 1, 2], k=n_words)
    text = " ".join(generate_word() + mark for mark in punctuation)
    return re.sub(r"(^|\. )\w", lambda match: match[0].upper(), text)


def junk(generator: random.Random, n_words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or pipe-separated like a menu."""
    words = prose(generator, n_words).split()
    variants = (
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word + generator.choice("#$%&") * 3 for word in words),
        " | ".join(words),
    )
    return generator.choice(variants)


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
