"""Text statistics and the derived ratios used as features by the quality models."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_divide, zeroifnull

from varve.llm.arrays import GOLDEN_GAMMA, RaggedArray
from varve.llm.documents import select_texts
from varve.llm.text import (
    CASE_SENSITIVE_TABLE,
    WHITESPACE,
    split_batches,
    hash_spans,
    hash_words,
    encode_utf8,
)

REPEAT_WINDOW = 3

# Character classes to count, each defined by the leading UTF-8 bytes of its characters.
CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": ascii_uppercase.encode(),
    "n_other_letters": ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "n_digits": digits.encode(),
    "n_pauses": b".,;:",
    "n_exclamations": b"!?",
}
NON_CHARACTER_BYTES = WHITESPACE.encode() + bytes(range(0x80, 0xC0))
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_doubled_words",
)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash` and the following counts over each row's full text.

    Words are case-sensitive and delimited by ASCII whitespace. A null text has no words.

        n_words, n_distinct_words: total and distinct words.
        n_doubled_words: words identical to the preceding word.
        n_repeat_words: words covered by a trigram that occurs at least twice in the text.
        word_chars: code points in words. `CHARACTER_CLASSES` defines additional per-class counts.
        n_lines, n_dup_lines: non-blank lines, and those that duplicate an earlier line.
    """

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            texts = encode_utf8(chunk["text"])
            counts = (
                _count_characters(texts) | _count_lines(texts) | _count_words(texts)
            )
            keys = {name: chunk[name] for name in ("doc_id", "text_hash")}
            yield pa.record_batch(keys | {name: counts[name] for name in COUNT_COLUMNS})

    schema = ", ".join(
        f"{name} bigint" for name in ("doc_id", "text_hash", *COUNT_COLUMNS)
    )
    return select_texts(docs).mapInArrow(compute_counts, schema)


def text_ratios() -> dict[str, Column]:
    """Return ratios in [0, 1] over the `compute_text_statistics` columns; 0 for a blank text."""

    def ratio(numerator: Column | str, denominator: str) -> Column:
        return zeroifnull(try_divide(numerator, denominator))

    n_punctuation = expr("word_chars - n_capitals - n_other_letters - n_digits")
    return {
        **{
            name.removeprefix("n_"): ratio(name, "word_chars")
            for name in CHARACTER_CLASSES
        },
        "marks": ratio(n_punctuation, "word_chars"),
        "unusual_marks": ratio(n_punctuation - col("n_pauses"), "word_chars"),
        "word_starts": ratio("n_words", "word_chars"),
        "dup_lines": ratio("n_dup_lines", "n_lines"),
        "repeat_words": ratio("n_repeat_words", "n_words"),
        "distinct_words": ratio("n_distinct_words", "n_words"),
        "doubled_words": ratio("n_doubled_words", "n_words"),
    }


def _count_characters(texts: RaggedArray) -> dict[str, np.ndarray]:
    bin_indices = texts.spread(np.arange(len(texts)) * 256) + texts.values
    byte_counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    counts = {
        name: byte_counts[:, list(lead_bytes)].sum(1)
        for name, lead_bytes in CHARACTER_CLASSES.items()
    }
    return counts | {
        "word_chars": texts.lengths - byte_counts[:, list(NON_CHARACTER_BYTES)].sum(1)
    }


def _count_lines(texts: RaggedArray) -> dict[str, np.ndarray]:
    stops = np.flatnonzero(texts.values == ord("\n"))
    starts = np.concatenate([[0], stops[:-1] + 1])
    in_word = np.frombuffer(
        texts.values.tobytes().translate(CASE_SENSITIVE_TABLE), np.uint8
    ) != ord(" ")
    lines = RaggedArray(
        hash_spans(texts.values, starts, stops), np.searchsorted(starts, texts.offsets)
    )
    lines = lines.where(np.logical_or.reduceat(in_word, starts))
    return {
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths - lines.distinct().lengths,
    }


def _count_words(texts: RaggedArray) -> dict[str, np.ndarray]:
    words = hash_words(texts, CASE_SENSITIVE_TABLE)
    positions = words.positions
    starts = np.flatnonzero(positions + REPEAT_WINDOW <= words.spread(words.lengths))
    windows = (
        words.window_hashes(range(REPEAT_WINDOW)).values
        + words.rows.view(np.uint64) * GOLDEN_GAMMA
    )
    repeat_starts = starts[pd.Series(windows[starts]).duplicated(keep=False).to_numpy()]
    in_repeat = np.zeros(len(words.values), bool)
    in_repeat[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    equals_previous = (words.values == np.roll(words.values, 1)) & (positions > 0)
    return {
        "n_words": words.lengths,
        "n_repeat_words": words.total(in_repeat),
        "n_distinct_words": words.distinct().lengths,
        "n_doubled_words": words.total(equals_previous),
    }
