"""Partition shingle sets into tiles of bounded size and run similarity joins on pairs of tiles.

Input sets come from `shingles.build_prefix_sets`. A row's `tile` and `host` (candidate tile)
identify the tile pair it is compared in. A task receives at most two tiles, regardless of how many
sets are similar.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from varve.llm.arrays import RaggedArray
from varve.llm.sharing import store
from varve.llm.signature_tree import find_similar_pairs
from varve.operators.joins import lookup_join
from varve.operators.ordering import with_running_total

SORT_KEY_SHINGLES = 4


@dataclass(frozen=True)
class TileSize:
    """Maximum sets and shingles per tile. The shingle limit excludes the tile's last set."""

    sets: int = 512
    shingles: int = 1 << 18


def similarity_sort_key(salt: int = 0) -> Column:
    """Return a sort key that tends to co-locate similar sets: their smallest non-prefix hashes."""
    suffix = F.slice("shared", col("n_prefix") + 1, size("shared"))
    hashes = transform(suffix, lambda shingle: xxhash64(lit(salt), shingle))
    return F.slice(sort_array(hashes), 1, SORT_KEY_SHINGLES)


def assign_tiles(
    sets: DataFrame, tile_size: TileSize, *order_by: Column | str
) -> DataFrame:
    """Add each set's `tile` and `reach`, a running total of set weights in `order_by` order."""
    min_weight = math.ceil(tile_size.shingles / tile_size.sets)
    weights = sets.select(
        "doc_id",
        struct(*order_by).alias("order"),
        greatest(size("shared"), lit(min_weight)).alias("weight"),
    )
    running_totals = with_running_total(
        store(weights), ["order", "doc_id"], "weight", "reach"
    )
    tiles = running_totals.selectExpr(
        "doc_id", "reach", f"(reach - weight) DIV {tile_size.shingles} AS tile"
    )
    return sets.join(tiles, "doc_id")


def with_candidate_tiles(
    tiled_sets: DataFrame, percent: int, group: Column | None = None
) -> DataFrame:
    """Return one row per set and candidate tile (`host`) that could contain a similar set.

    The first common shingle of two similar sets must be in both prefixes, with enough shingles
    remaining to meet the threshold. This is checked against each tile's best-case bounds for that
    shingle. Pairs within the same `group` may be skipped.
    """
    tiled_sets = store(tiled_sets)
    prefix = posexplode(F.slice("shared", 1, col("n_prefix"))).alias(
        "position", "shingle"
    )
    postings = (
        tiled_sets.withColumns({"n_shared": size("shared"), "group": lit(group)})
        .select("doc_id", "tile", "group", "n_shingles", "n_shared", prefix)
        .withColumn("n_ahead", col("n_shared") - col("position"))
    )
    bounds = [
        F.max("n_ahead").alias("most_ahead"),
        F.min("n_shingles").alias("least_size"),
    ]
    max_overlap = least("n_ahead", "most_ahead")
    is_candidate = 100 * max_overlap >= percent * (
        col("n_shingles") + col("least_size") - max_overlap
    )

    index_postings, join_keys = postings, ["shingle"]
    if group is not None:
        group_stats = postings.groupBy("shingle", "group").agg(
            count("*").alias("size"),
            F.max("n_ahead").alias("n_ahead"),
            F.min("n_shingles").alias("n_shingles"),
        )
        largest_group = F.max(struct("size", "group"))["group"].alias("largest")
        with_bounds = lookup_join(
            postings,
            group_stats.groupBy("shingle").agg(largest_group, *bounds),
            "shingle",
        )
        in_largest_group = (col("group") == col("largest")).alias("inside")
        postings = store(
            with_bounds.where(is_candidate).select(*postings.columns, in_largest_group)
        )
        # Sets in a shingle's largest group probe only tiles where sets outside that group contain it.
        probe_flags = when(col("inside"), lit([False])).otherwise(lit([False, True]))
        index_postings = postings.withColumn("inside", explode(probe_flags))
        join_keys = ["shingle", "inside"]
    tile_bounds = index_postings.groupBy(*join_keys, col("tile").alias("host")).agg(
        *bounds
    )
    candidates = lookup_join(postings, tile_bounds, *join_keys, how="inner").where(
        is_candidate
    )
    return tiled_sets.join(candidates.select("doc_id", "host").distinct(), "doc_id")


def find_pairs(visitors: DataFrame, percent: int) -> DataFrame:
    """Return the similar pairs in each tile pair as `left_id` < `right_id` and their `jaccard`."""

    def compute_pairs(tile_pair: pa.Table) -> pa.Table:
        tile_pair, pairs = _join_tiles(tile_pair, percent)
        ids, sizes = (
            tile_pair[name].to_numpy()[pairs[:2]] for name in ("doc_id", "n_shingles")
        )
        jaccard = pairs[2] / (sizes.sum(0) - pairs[2])
        return pa.table(
            {"left_id": ids.min(0), "right_id": ids.max(0), "jaccard": jaccard}
        )

    schema = "left_id bigint, right_id bigint, jaccard double"
    return _group_by_tile_pair(visitors).applyInArrow(compute_pairs, schema)


def summarise_pairs(visitors: DataFrame, percent: int) -> DataFrame:
    """Find pairs as in `find_pairs`, but return one row per tile pair and matched `doc_id`:

    root: the representative of the set's connected component within the tile pair.
    n_links: the sum of `n_copies` over the sets it matches.
    """

    def summarise(tile_pair: pa.Table) -> pa.Table:
        tile_pair, (left, right, _) = _join_tiles(tile_pair, percent)
        ids = tile_pair["doc_id"].to_numpy()
        n_copies = tile_pair["n_copies"].to_numpy()
        n_links = np.zeros(len(ids), np.int64)
        np.add.at(n_links, left, n_copies[right])
        np.add.at(n_links, right, n_copies[left])
        columns = {
            "doc_id": ids,
            "root": ids[_find_component_roots(len(ids), left, right)],
            "n_links": n_links,
        }
        return pa.table(columns).filter(n_links > 0)

    return _group_by_tile_pair(visitors).applyInArrow(
        summarise, "doc_id bigint, root bigint, n_links bigint"
    )


def _group_by_tile_pair(visitors: DataFrame) -> GroupedData:
    return visitors.groupBy(least("tile", "host"), greatest("tile", "host"))


def _join_tiles(tile_pair: pa.Table, percent: int) -> tuple[pa.Table, np.ndarray]:
    """Join two tiles, or self-join one. Return the sorted sets and their similar pairs."""
    tile_pair = tile_pair.sort_by("reach")
    tiles = tile_pair["tile"].to_numpy()
    candidate_tiles = tile_pair["host"].to_numpy()
    n_left = (
        None if tiles[0] == candidate_tiles[0] else int((tiles < candidate_tiles).sum())
    )
    if n_left in (0, len(tiles)):
        return tile_pair, np.zeros((3, 0), np.int64)  # One side of the join is empty.
    sets = RaggedArray.of_arrow(tile_pair["shared"])
    sizes = tile_pair["n_shingles"].to_numpy()
    return tile_pair, find_similar_pairs(sets, sizes, percent, n_left)


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of a small graph with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
