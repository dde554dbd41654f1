"""Tests for connected components on edge-case graphs."""

import random
from itertools import pairwise

from varve.operators.components import connected_components


def compute_component_roots(spark, edges):
    return dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )


def test_handles_long_shuffled_chain_star_and_self_loop(spark):
    chain_nodes = random.Random(1).sample(range(150), 150)
    star_edges = [(999, leaf) for leaf in range(200, 300)]
    roots = compute_component_roots(
        spark, [*pairwise(chain_nodes), *star_edges, *star_edges, (-5, -5)]
    )
    assert roots == {
        **dict.fromkeys(range(1, 150), 0),
        **dict.fromkeys([*range(201, 300), 999], 200),
    }


def test_empty_graph_has_no_components(spark):
    assert compute_component_roots(spark, []) == {}
