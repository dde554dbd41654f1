"""Signature trees for similarity joins over a bounded number of sets within a single task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from varve.llm.arrays import RaggedArray

WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class TreeLevel:
    """One level of a signature tree. Node `n` has children 2n and 2n + 1 in the level below.

    A node's bitmap is the bitwise OR of its children's. `least` and `most` are the minimum and
    maximum set sizes in its subtree.
    """

    bitmaps: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def parents(self) -> TreeLevel:
        left_children = np.arange(0, len(self.bitmaps), 2)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, left_children),
            np.minimum.reduceat(self.least, left_children),
            np.maximum.reduceat(self.most, left_children),
        )


def build_token_bitmaps(sets: RaggedArray) -> np.ndarray:
    """Build a bitmap of 64-bit words per set, with one bit per token found in two or more sets.

    Each token has its own bit, so the popcount of the AND of two bitmaps is their exact overlap.
    """
    _, token_ids, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    shared_mask = is_shared[token_ids]
    bits = (np.cumsum(is_shared) - 1)[token_ids[shared_mask]].view(np.uint64)
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(bitmaps, (sets.rows[shared_mask], bits >> 6), np.uint64(1) << (bits & 63))
    return bitmaps


def find_similar_pairs(
    sets: RaggedArray, sizes: np.ndarray, percent: int, n_left: int | None = None
) -> np.ndarray:
    """Find all pairs of sets with a Jaccard similarity of at least `percent`.

    The result has one column per pair and three rows: left index, right index and overlap.

    `sizes` holds the full set sizes, since `sets` may omit tokens that occur in no other set.
    If `n_left` is given, the first `n_left` sets are compared only against the remaining sets.
    Pruning is most effective when adjacent sets are similar.
    """
    bitmaps = build_token_bitmaps(sets)
    height = (len(sets) - 1).bit_length()

    def build_tree(leaves: slice) -> list[TreeLevel]:
        levels = [TreeLevel(bitmaps[leaves], sizes[leaves], sizes[leaves])]
        for _ in range(height):
            levels.append(levels[-1].parents())
        return levels

    left = build_tree(slice(n_left))
    pairs = _traverse(
        left, left if n_left is None else build_tree(slice(n_left, None)), percent
    )
    pairs[1] += n_left or 0
    return pairs[:, pairs[0] != pairs[1]]


def _traverse(
    left: list[TreeLevel], right: list[TreeLevel], percent: int
) -> np.ndarray:
    """Traverse both trees together, pruning node pairs that cannot contain a similar pair."""
    batch_size = max(WORDS_PER_BATCH // left[0].bitmaps.shape[1], 1)
    stack = [(len(left) - 1, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    matches = [np.zeros((3, 0), np.int64)]
    while stack:
        level, left_nodes, right_nodes = stack.pop()
        pairs = _promising(left[level], right[level], left_nodes, right_nodes, percent)
        if level == 0:
            matches.append(pairs)
            continue
        left_nodes = (2 * pairs[0, :, None] + [0, 0, 1, 1]).ravel()
        right_nodes = (2 * pairs[1, :, None] + [0, 1, 0, 1]).ravel()
        is_valid = (left_nodes < len(left[level - 1].least)) & (
            right_nodes < len(right[level - 1].least)
        )
        if left is right:
            is_valid &= left_nodes <= right_nodes
        left_nodes = left_nodes[is_valid]
        right_nodes = right_nodes[is_valid]
        for start in range(0, len(left_nodes), batch_size):
            stack.append(
                (
                    level - 1,
                    left_nodes[start:][:batch_size],
                    right_nodes[start:][:batch_size],
                )
            )
    return np.concatenate(matches, axis=1)


def _promising(
    left: TreeLevel,
    right: TreeLevel,
    ours: np.ndarray,
    theirs: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return the node pairs that pass the size and overlap filters, with their overlap upper bound.

    `ours` and `theirs` are node indices into `left` and `right`. The bounds are exact for leaves,
    so any leaf pair that passes is similar.
    """
    size_bound = np.minimum(left.most[ours], right.most[theirs])
    size_mask = 100 * size_bound >= percent * np.maximum(
        left.least[ours], right.least[theirs]
    )
    ours, theirs = ours[size_mask], theirs[size_mask]
    n_common = np.bitwise_count(left.bitmaps[ours] & right.bitmaps[theirs]).sum(
        1, np.int64
    )
    max_overlap = np.minimum(n_common, size_bound[size_mask])
    min_union = left.least[ours] + right.least[theirs] - max_overlap
    return np.stack([ours, theirs, max_overlap])[
        :, 100 * max_overlap >= percent * min_union
    ]
