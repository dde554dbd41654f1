"""Tests that the Jaccard join matches a brute-force all-pairs comparison exactly."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    ascii_lower,
    prose,
    split_words,
)
from tests.support import collect_sorted_rows
from varve.llm import jaccard_join, signature_tree
from varve.llm.arrays import RaggedArray
from varve.llm.jaccard_join import (
    drop_near_duplicates,
    link_documents,
    find_similar_documents,
)
from varve.llm.shingles import SimilarityConfig
from varve.llm.tiles import TileSize, summarise_pairs

TINY_TILES = TileSize(sets=8, shingles=600)


def build_shingle_set(text, width=5):
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(a, b, threshold_percent):
    return bool(a) and 100 * len(a & b) >= threshold_percent * len(a | b)


def brute_force_links(rows, similarity):
    shingle_sets = {
        doc_id: build_shingle_set(text, similarity.words) for doc_id, text in rows
    }
    pairs = combinations(shingle_sets, 2)
    links = [
        (a, b)
        for a, b in pairs
        if is_similar(shingle_sets[a], shingle_sets[b], similarity.percent)
    ]
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in links:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, len(shingle_sets[n]), min(components[n]), sum(n in link for link in links))
        for n in shingle_sets
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"edit{rng.randrange(3)}"]
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Build a near-duplicate cluster (a third of rows), a chain, duplicates and shared passages."""
    rng = random.Random(5)
    template = prose(rng, 120)
    passage = prose(rng, 60)
    texts = [apply_random_edits(rng, template, rng.randint(0, 3)) for _ in range(70)]
    texts += [f"{passage} {prose(rng, rng.randint(1, 30))}" for _ in range(40)]
    chain_words = prose(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    for length in (1, 3, 5, 6, 9, 20, 50, 300, 2000) * 3:
        texts += [
            text := prose(rng, length),
            apply_random_edits(rng, text.upper(), length // 60),
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity, tile",
    [
        (SimilarityConfig(), TileSize()),
        (SimilarityConfig(), TINY_TILES),
        (SimilarityConfig(2, 50), TINY_TILES),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, rows, similarity, tile):
    components_df = link_documents(
        documents(spark, rows + rows[::7]), similarity, tile, count_links=True
    )
    actual = collect_sorted_rows(
        components_df, "doc_id", "n_shingles", "component_id", "n_links"
    )
    assert actual == brute_force_links(rows, similarity)


def test_components_stay_exact_when_large_groups_are_connected_first(spark, rows):
    with patch.object(jaccard_join, "CROWD_TILES", 1):
        components_df = link_documents(documents(spark, rows), tile=TINY_TILES)
    actual = collect_sorted_rows(components_df, "doc_id", "n_shingles", "component_id")
    assert actual == [row[:3] for row in brute_force_links(rows, SimilarityConfig())]


def test_large_groups_of_near_duplicates_and_near_misses_take_linear_work(spark):
    shared_prefix = prose(random.Random(5), 150)
    suffixes = (
        " ".join(f"{n}.{i}" for i in range(36 if n % 2 else 2)) for n in range(3000)
    )
    docs = documents(
        spark, enumerate(f"{shared_prefix} {suffix}" for suffix in suffixes)
    )
    with patch.object(
        jaccard_join, "summarise_pairs", wraps=summarise_pairs
    ) as summarise_spy:
        components_df = link_documents(docs, tile=TileSize(sets=32))
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == [
        (n, n * (n % 2)) for n in range(3000)
    ]
    assert (
        sum(call.args[0].count() for call in summarise_spy.call_args_list) <= 3 * 3000
    )


def test_pairs_only_distinct_shingle_sets(spark, rows):
    members, pairs = find_similar_documents(documents(spark, rows), tile=TINY_TILES)
    min_id_by_set = {
        frozenset(build_shingle_set(text)): doc_id for doc_id, text in reversed(rows)
    }
    assert collect_sorted_rows(members) == [
        (n, min_id_by_set[frozenset(build_shingle_set(text))]) for n, text in rows
    ]
    assert collect_sorted_rows(pairs) == sorted(
        (*sorted((min_id_by_set[a], min_id_by_set[b])), len(a & b) / len(a | b))
        for a, b in combinations(min_id_by_set, 2)
        if is_similar(a, b, 80)
    )


def test_deduplicates_edge_cases_and_pair_exactly_at_threshold(spark):
    words = [f"w{n}" for n in range(15)]
    at_threshold = [(1, " ".join(words[:12])), (2, " ".join(words[:14]))]
    below_threshold = [(3, " ".join(words[:2:-1])), (4, " ".join(words[::-1]))]
    duplicates = [
        (5, None),
        (6, "ONE"),
        (7, "a text without an id"),
        (8, EDGE_CASE_ROWS[-1][1] + " more"),
    ]
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *at_threshold, *below_threshold, *duplicates]
    )

    deduplicated_df = drop_near_duplicates(docs)
    dropped_rows = [
        (2, at_threshold[1][1]),
        (9004, "one"),
        EDGE_CASE_ROWS[-1],
        (9006, "one text under this id"),
    ]
    expected = {*EDGE_CASE_ROWS, *at_threshold, *below_threshold, *duplicates} - {
        *dropped_rows
    }
    actual = [tuple(row) for row in deduplicated_df.select("doc_id", "text").collect()]
    assert len(actual) == len(expected) and set(actual) == expected
    assert_conflicting_columns_unchanged(deduplicated_df)


def test_empty_input_returns_no_components(spark):
    assert link_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("n_left", [None, 1, 23])
def test_signature_trees_find_all_similar_pairs(n_left):
    rng = random.Random(1)
    sets = [set(rng.sample(range(9), rng.randint(1, 9))) for _ in range(60)]
    ragged = RaggedArray.of_arrow(pa.array(map(list, sets)))
    pairs = signature_tree.find_similar_pairs(ragged, ragged.lengths, 70, n_left)
    assert sorted(map(tuple, pairs.T.tolist())) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(60), 2)
        if is_similar(sets[a], sets[b], 70) and (n_left is None or a < n_left <= b)
    ]


def test_signature_trees_prune_disjoint_sets():
    duplicated_sets = RaggedArray.of_arrow(
        pa.array([np.arange(50) + n // 2 * 50 for n in range(512)])
    )
    with patch.object(
        signature_tree, "_promising", wraps=signature_tree._promising
    ) as compare_spy:
        pairs = signature_tree.find_similar_pairs(
            duplicated_sets, duplicated_sets.lengths, 80
        )
    assert np.array_equal(np.sort(pairs[0]), np.arange(0, 512, 2))
    assert sum(len(call.args[2]) for call in compare_spy.call_args_list) < 4 * 512
