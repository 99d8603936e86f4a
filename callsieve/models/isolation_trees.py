"""NumPy routines for training and scoring isolation trees in Python workers.

A tree is three arrays laid out as a complete binary heap: node ``i`` has the children ``2i`` and
``2i + 1``, and the root is 1. A branch that terminates early routes every row left down to the last level.
All rows therefore take the same number of steps, which allows branchless, vectorised traversal.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The split feature and threshold of each internal node, and the path length of each leaf.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


def expected_path_length(num_rows: int) -> float:
    """Return the average number of random splits needed to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return float(num_rows == 2)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def grow_tree(sample: np.ndarray, rng: np.random.Generator) -> Tree:
    """Build a tree by splitting ``sample`` on random features and thresholds, up to the depth of a balanced tree."""
    max_depth = (len(sample) - 1).bit_length()
    num_leaves = 2**max_depth
    features = np.zeros(num_leaves, np.int32)
    thresholds = np.full(num_leaves, np.inf)
    lengths = np.zeros(num_leaves)
    stack = [(1, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        splittable_features = (
            np.flatnonzero((rows != rows[:1]).any(axis=0)) if depth < max_depth else ()
        )
        if len(splittable_features) == 0:
            lengths[(node << (max_depth - depth)) - num_leaves] = (
                depth + expected_path_length(len(rows))
            )
            continue
        features[node] = splittable_features[rng.integers(len(splittable_features))]
        values = rows[:, features[node]]
        thresholds[node] = rng.uniform(values.min(), values.max())
        right_mask = values > thresholds[node]
        stack += [
            (2 * node, depth + 1, rows[~right_mask]),
            (2 * node + 1, depth + 1, rows[right_mask]),
        ]
    return features, thresholds, lengths


def raw_scores(
    trees: Sequence[Tree], sample_size: int, points: np.ndarray
) -> np.ndarray:
    """Return a score between -1 and 0 for each row of ``points``. Shorter paths give lower scores."""
    if sample_size < 2:
        return np.full(len(points), -0.5)
    flat_values = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    path_lengths = np.zeros(len(points))
    for features, thresholds, lengths in trees:
        nodes = np.ones(len(points), np.intp)
        for _ in range(len(lengths).bit_length() - 1):
            nodes = 2 * nodes + (
                flat_values.take(row_offsets + features.take(nodes))
                > thresholds.take(nodes)
            )
        path_lengths += lengths.take(nodes - len(lengths))
    return -np.exp2(-path_lengths / len(trees) / expected_path_length(sample_size))
