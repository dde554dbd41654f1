"""Isolation forest (Liu, Ting and Zhou): anomalies take fewer random splits to isolate.

A standard tree only splits within the range of its training points, so it cannot distinguish a
point far outside that range from one on its boundary. Each node therefore stores the bounding box
of its points. A new point outside the box terminates at that node with the probability that a
random split would have separated it from the box, and is scored by its expected path length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationTree:
    """A tree stored as arrays indexed by node. The root is 1; node `n` has children 2n and 2n + 1."""

    low: np.ndarray
    high: np.ndarray
    feature: np.ndarray
    split: np.ndarray
    is_leaf: np.ndarray
    splits_left: np.ndarray

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(points))
        active = np.arange(len(points))
        nodes = np.ones(len(points), np.intp)
        reach_prob = np.ones(len(points))
        while len(active):
            active_points = points[active]
            low = self.low[nodes]
            high = self.high[nodes]
            distance = np.abs(active_points - np.clip(active_points, low, high))
            isolation_prob = (
                distance / np.maximum(distance + high - low, np.finfo(float).tiny)
            ).mean(1)
            lengths[active] += reach_prob * (
                1 + (1 - isolation_prob) * self.splits_left[nodes]
            )
            is_internal = ~self.is_leaf[nodes]
            nodes = 2 * nodes + (
                points[active, self.feature[nodes]] > self.split[nodes]
            )
            reach_prob = reach_prob * (1 - isolation_prob)
            active = active[is_internal]
            nodes = nodes[is_internal]
            reach_prob = reach_prob[is_internal]
        return lengths


@dataclass(frozen=True)
class IsolationForest:
    trees: list[IsolationTree]
    tree_size: int

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 per row of `points`. Shorter paths score higher."""
        mean_length = sum(tree.path_lengths(points) for tree in self.trees) / len(
            self.trees
        )
        return 2.0 ** -(mean_length / (1 + search_length(self.tree_size)))


def grow_forest(
    points: np.ndarray, n_trees: int, tree_size: int, seed: int
) -> IsolationForest:
    """Fit each tree on a sample of up to `tree_size` points. `points` must not be empty."""
    rng = np.random.default_rng(seed)
    sample_size = min(tree_size, len(points))
    samples = (rng.choice(points, sample_size, replace=False) for _ in range(n_trees))
    return IsolationForest([_grow_tree(sample, rng) for sample in samples], sample_size)


def search_length(n_points: int) -> float:
    """Return the average number of splits needed to isolate one of `n_points` points."""
    if n_points <= 2:
        return float(n_points == 2)
    return 2 * (np.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


def _grow_tree(points: np.ndarray, rng: np.random.Generator) -> IsolationTree:
    n_nodes = 2 << (len(points) - 1).bit_length()
    low, high = np.zeros((2, n_nodes, points.shape[1]))
    split, splits_left = np.zeros((2, n_nodes))
    feature = np.zeros(n_nodes, np.intp)
    is_leaf = np.zeros(n_nodes, bool)
    stack = [(1, points)]
    while stack:
        node, node_points = stack.pop()
        low[node], high[node] = node_points.min(0), node_points.max(0)
        splittable_features = np.flatnonzero(low[node] < high[node])
        if 2 * node >= n_nodes or not len(splittable_features):
            is_leaf[node], splits_left[node] = True, search_length(len(node_points))
            continue
        feature[node] = split_feature = rng.choice(splittable_features)
        max_split = np.nextafter(high[node, split_feature], -np.inf)
        split[node] = min(
            rng.uniform(low[node, split_feature], high[node, split_feature]), max_split
        )
        right_mask = node_points[:, split_feature] > split[node]
        stack += [
            (2 * node, node_points[~right_mask]),
            (2 * node + 1, node_points[right_mask]),
        ]
    return IsolationTree(low, high, feature, split, is_leaf, splits_left)
