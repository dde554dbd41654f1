"""Tests that benchmark overlaps are detected despite word substitutions and clean texts are kept."""

import random
import re
from itertools import combinations
from unittest.mock import patch

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from varve.llm import bloom, decontamination
from varve.llm.decontamination import (
    DEFAULT_SEEDS,
    SpacedSeeds,
    find_contaminated_texts,
    find_overlaps,
    summarise_overlaps,
)
from varve.llm.documents import exclude_documents

COLUMNS = (
    "doc_id",
    "item_id",
    "first_word",
    "last_word",
    "item_first_word",
    "n_substituted",
)
ITEM = [f"item{n}" for n in range(13)]


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)
    )


def brute_force_overlaps(rows, items):
    overlaps = []
    for doc_id, text in rows:
        doc_words = re.findall(r"[^\W_]+", text.lower())
        for item_id, item in items:
            item_words = re.findall(r"[^\W_]+", item.lower())
            window_size = min(len(item_words), 13)
            max_mismatches = DEFAULT_SEEDS.tolerated(window_size)
            for shift in range(-len(item_words), len(doc_words)):
                last_start = min(len(doc_words), len(item_words) + shift) - window_size
                mismatches = {
                    start: sum(
                        doc_words[n] != item_words[n - shift]
                        for n in range(start, start + window_size)
                    )
                    for start in range(max(shift, 0), last_start + 1)
                }
                if starts := [
                    start
                    for start, count in mismatches.items()
                    if count <= max_mismatches
                ]:
                    span = (starts[0], starts[-1] + window_size - 1, starts[0] - shift)
                    overlaps.append((doc_id, item_id, *span, min(mismatches.values())))
    return sorted(overlaps)


@pytest.mark.parametrize("filter_bits", [64, bloom.MAX_BITS])
def test_overlaps_match_brute_force_even_with_saturated_bloom_filter(
    spark, filter_bits
):
    rng = random.Random(4)
    items = list(enumerate(prose(rng, n) for n in (3, 7, 9, 12, 13, 20, 40)))
    rows = []
    for doc_id in range(60):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 4]) :]
        leaked_text = " ".join(
            word if rng.random() > 0.12 else "other" for word in words
        )
        padding = [prose(rng, rng.choice([0, 2, 20])) for _ in range(2)]
        rows.append((doc_id, f"{padding[0]} {leaked_text} {padding[1]}"))

    with patch.object(bloom, "MAX_BITS", filter_bits):
        actual = collect_sorted_rows(
            find_overlaps(documents(spark, rows), benchmark(spark, items)), *COLUMNS
        )
    assert actual == brute_force_overlaps(rows, items) and 15 < len(actual) < 60


def expected_summaries(overlaps):
    for doc_id in {row[0] for row in overlaps}:
        doc_overlaps = [row for row in overlaps if row[0] == doc_id]
        min_item_id = min(
            (row[1] for row in doc_overlaps if row[1] is not None), default=None
        )
        yield doc_id, len(doc_overlaps), max(
            last - first + 1 for _, _, first, last, *_ in doc_overlaps
        ), min_item_id


@pytest.mark.parametrize("max_places", [0, 3])
def test_overlaps_match_brute_force_with_high_frequency_seeds(spark, max_places):
    rng = random.Random(8)

    def generate_words(count):
        return [f"w{rng.randrange(4)}" for _ in range(count)]

    phrase_variants = [
        generate_words(rng.choice([0, 1, 4]))
        + ITEM[:8]
        + generate_words(rng.choice([0, 2, 6]))
        for _ in range(30)
    ]
    items = [
        (n or None, " ".join(item))
        for n, item in enumerate(phrase_variants[1:] + phrase_variants[:1] * 5)
    ]
    items = [(item_id, item) for item_id, item in items if len(item.split()) > 8]
    rows = []
    for doc_id in range(150):
        leaked_words = [
            w if rng.random() > 0.15 else "other" for w in rng.choice(phrase_variants)
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    generate_words(doc_id % 3)
                    + leaked_words[doc_id % 2 :]
                    + generate_words(doc_id % 4)
                ),
            )
        )

    tables = documents(spark, rows), benchmark(spark, items)
    actual = collect_sorted_rows(
        find_overlaps(*tables, max_places=max_places), *COLUMNS
    )
    expected = [
        overlap for item in items for overlap in brute_force_overlaps(rows, [item])
    ]
    assert_same_rows(actual, expected)
    assert 30 < len({row[0] for row in actual}) < 130
    summary_df = summarise_overlaps(*tables, max_places=max_places).drop("text_hash")
    assert_same_rows(collect_sorted_rows(summary_df), expected_summaries(expected))


def test_counts_items_sharing_a_template_without_materialising_all_pairs(spark):
    n_items = decontamination.MAX_POSTINGS_PER_SEED + 1
    template = " ".join(ITEM)
    items = [(n, f"{template} a{n} b{n} c{n} d{n} e{n}") for n in range(n_items)]
    rows = [(n, f"{'before ' * n}{template}") for n in range(50)] + [
        (None, items[-1][1])
    ]
    tables = documents(spark, [*rows, (50, "clean")]), benchmark(spark, items)
    expand_members = decontamination._for_members

    with patch.object(
        decontamination, "_for_members", wraps=expand_members
    ) as expand_spy:
        actual = collect_sorted_rows(summarise_overlaps(*tables).drop("text_hash"))
    assert actual == [(None, n_items, 18, 0), *((n, n_items, 13, 0) for n in range(50))]
    assert (
        sum(expand_members(*call.args).count() for call in expand_spy.call_args_list)
        < 3 * n_items
    )
    assert collect_sorted_rows(find_contaminated_texts(*tables), "doc_id") == [
        row[:1] for row in actual
    ]


def test_common_phrase_does_not_cause_join_explosion(spark):
    def build_text(kind, n):
        return " ".join([*ITEM[:9], *(f"{kind}{n}x{step}" for step in range(9))])

    items = benchmark(spark, [(n, build_text("item", n)) for n in range(400)])
    rows = [(n, build_text("text" if n != 7 else "item", n)) for n in range(400)]
    original_join = decontamination._hits
    join_results = []

    def record_join(doc_seeds, item_seeds):
        join_results.append(original_join(doc_seeds, item_seeds))
        return join_results[-1]

    with patch.object(decontamination, "_hits", record_join):
        overlaps_df = find_overlaps(documents(spark, rows), items)
    assert collect_sorted_rows(overlaps_df, *COLUMNS) == [(7, 7, 0, 17, 0, 0)]
    assert sum(hits.count() for hits in join_results) < 400


@pytest.mark.parametrize("max_places", [0, decontamination.MAX_POSTINGS_PER_SEED])
def test_tolerates_any_two_substitutions_but_not_three(spark, max_places):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = (
        " ".join("x" if n in positions else word for n, word in enumerate(ITEM))
        for positions in substitutions
    )
    items = benchmark(spark, [(1, " ".join(ITEM))])
    overlaps_df = find_overlaps(
        documents(spark, enumerate(texts)), items, max_places=max_places
    )
    assert collect_sorted_rows(overlaps_df, "doc_id") == [
        (n,) for n, positions in enumerate(substitutions) if len(positions) == 2
    ]


def test_drops_only_contaminated_rows_among_edge_cases(spark):
    item = " ".join(f"é{word}" for word in ITEM)
    contaminated_rows = [
        (None, item),
        (9006, f"«{item.upper()}»".replace(" ", "—\n")),
        (1, item),
        (1, item),
    ]
    contaminated_rows.append((2, f"{EDGE_CASE_ROWS[-1][1]} {item.replace(' ', ', ')}"))
    items = benchmark(
        spark, [(None, item), (None, item), (2, None), (3, ""), (4, "one")]
    )
    docs = documents(spark, EDGE_CASE_ROWS + contaminated_rows)

    clean_df = exclude_documents(docs, find_overlaps(docs, items))
    assert collect_sorted_rows(clean_df, "doc_id", "text") == collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS), "doc_id", "text"
    )
    assert_conflicting_columns_unchanged(clean_df)


def test_empty_tables_have_no_overlaps(spark):
    rows = [(1, " ".join(ITEM))]
    assert find_overlaps(documents(spark, rows), benchmark(spark, [])).count() == 0
    assert find_overlaps(documents(spark, []), benchmark(spark, rows)).count() == 0


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("111111",))
