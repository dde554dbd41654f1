"""Tests that repeated lines are removed from all but one document, regardless of batch size."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    ascii_lower,
    prose,
)
from varve.llm.line_dedup import apply_bitmaps, drop_repeated_lines, build_keep_bitmaps

FOOTER = "This footer is long enough to count as a repeated line."


def brute_force_line_dedup(rows):
    def normalise(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalise(line)]
        return (
            len(normalise(line)) < 40
            or len(doc_ids) < 5
            or doc_id == max(doc_ids - {None})
        )

    return Counter(
        (
            n,
            text
            and "\n".join(line for line in text.split("\n") if should_keep(n, line)),
        )
        for n, text in rows
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_deduplicated_texts_match_brute_force(
    spark, configure, as_if_large, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    rng = random.Random(8)
    lines = [prose(rng, 10) for _ in range(60)] + ["é" * 39, "É" * 40, "é" * 40, ""] * 4
    lines += [FOOTER, f"\t{FOOTER.upper()} \r"] * 20
    rows = [(n, "\n".join(rng.choices(lines, k=n % 12))) for n in range(90)]
    rows += [
        *EDGE_CASE_ROWS,
        *rows[20:23],
        (None, FOOTER),
        (30, f"{FOOTER}\nanother text of this id\n"),
    ]

    deduplicated_df = drop_repeated_lines(documents(spark, rows))
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == brute_force_line_dedup(rows)


def test_keeps_lines_below_distinct_document_threshold(spark):
    rows = [(n, f"{FOOTER}\n{FOOTER}") for n in range(4)] * 2
    assert build_keep_bitmaps(documents(spark, rows)).count() == 0


def test_bitmaps_have_one_bit_per_line_and_are_compressed(spark):
    docs = documents(spark, [(n, f"a\n{FOOTER}" + "\nb" * 7998) for n in range(5)])
    bitmaps = build_keep_bitmaps(docs)
    bitmap_by_doc_id = {row.doc_id: row.keep for row in bitmaps.collect()}
    assert set(bitmap_by_doc_id) == {0, 1, 2, 3} and len(bitmap_by_doc_id[0]) < 50
    assert (
        zlib.decompress(bitmap_by_doc_id[0], wbits=-15)
        == bytes([0b10111111]) + b"\xff" * 999
    )
    assert_conflicting_columns_unchanged(apply_bitmaps(docs, bitmaps).select("row.*"))


def test_empty_input_returns_no_rows_and_preserves_schema(spark):
    docs = documents(spark, [])
    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.dtypes == docs.dtypes and deduplicated_df.count() == 0
