"""Vantage-point trees over 64-bit fingerprints, with overlapping branches.

Each node partitions fingerprints by Hamming distance to a vantage point (Yianilos, "Data Structures
and Algorithms for Nearest Neighbor Search in General Metric Spaces", 1993). By the triangle
inequality, two fingerprints within `reach` of each other differ by at most `reach` in that
distance. Extending the inner branch that far past the boundary guarantees that every close pair
shares a branch, so no cross-branch comparisons are needed.

Overlap compounds with depth, so `reach` must be small. A pair within `radius` bits is within
`radius // 2` in at least one 32-bit half, so a separate tree is built for each half.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

HALF_MASKS = (0xFFFFFFFF, 0xFFFFFFFF << 32)
_ALL_BITS = 2**64 - 1
_LEAF_POINTS = 384
_COMPARISON_BATCH_SIZE = 1 << 20


class Split(NamedTuple):
    """Split rule for a node. Distances to `vantage` use only the bits in `mask`."""

    vantage: int
    mask: int
    boundary: int
    reach: int

    def branches(
        self, points: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign the given `indices` of `points` to the inner and outer branches."""
        distance = np.bitwise_count((points[indices] ^ self.vantage) & self.mask)
        return (
            indices[distance <= self.boundary + self.reach],
            indices[distance > self.boundary],
        )


# Maps each internal node id to its split and first child id. The root is 0; leaves are not stored.
Tree = dict[int, tuple[Split, int]]


def build_tree(points: np.ndarray, half_mask: int, radius: int, leaf_size: int) -> Tree:
    """Build a tree, splitting until each leaf is within `leaf_size` or too dense to split."""
    tree: Tree = {}
    for _ in _partition_points(points, half_mask, radius, leaf_size, tree):
        pass
    return tree


def route_to_leaves(points: np.ndarray, tree: Tree) -> Iterator[tuple[int, np.ndarray]]:
    """Route `points` through `tree`, yielding the id and points of each leaf reached."""
    stack = [(0, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if node not in tree:
            yield node, points[indices]
        elif len(indices):
            split, first_child = tree[node]
            stack += enumerate(split.branches(points, indices), first_child)


def find_close_pairs(
    points: np.ndarray, half_mask: int, radius: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of `points` within `radius`, in bounded batches of shape (2, n).

    Includes every such pair within `radius // 2` on the `half_mask` bits. May yield duplicates.
    """
    for indices in _partition_points(points, half_mask, radius, _LEAF_POINTS, {}):
        leaf = points[indices]
        step = max(_COMPARISON_BATCH_SIZE // max(len(indices), 1), 1)
        for start in range(0, len(leaf), step):
            is_close = (
                np.bitwise_count(leaf[start : start + step, None] ^ leaf[start:])
                <= radius
            )
            pairs = (
                np.array(np.divmod(np.flatnonzero(is_close), is_close.shape[1])) + start
            )
            yield indices[pairs[:, pairs[0] < pairs[1]]]


def _partition_points(
    points: np.ndarray, half_mask: int, radius: int, leaf_size: int, tree: Tree
) -> Iterator[np.ndarray]:
    """Populate `tree` in place and yield the point indices of each leaf."""
    rng = np.random.default_rng(len(points))
    stack = [(0, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        split = len(indices) > leaf_size and _find_best_split(
            points[indices], half_mask, radius, rng
        )
        if split:
            tree[node] = (split, 2 * len(tree) + 1)
            stack += enumerate(split.branches(points, indices), tree[node][1])
        else:
            yield indices


def _find_best_split(
    points: np.ndarray, half_mask: int, radius: int, rng: np.random.Generator
) -> Split | None:
    """Find the split that minimizes comparisons, over sampled vantage points and all boundaries.

    If the points are too similar under `half_mask`, fall back to all bits with `reach = radius`.
    """
    points = points[:: len(points) // 1024 + 1]
    for mask, reach, trials in ((half_mask, radius // 2, 8), (_ALL_BITS, radius, 32)):
        vantages = rng.choice(points, trials)
        distances = np.bitwise_count((vantages[:, None] ^ points) & mask)
        hist = np.bincount(
            (distances + 65 * np.arange(trials)[:, None]).ravel(), None, 65 * trials
        )
        cdf = np.cumsum(hist.reshape(trials, 65), axis=1) / len(points)
        costs = cdf[:, reach:] ** 2 + (1 - cdf[:, : 65 - reach]) ** 2
        best_idx, boundary = np.unravel_index(costs.argmin(), costs.shape)
        if costs[best_idx, boundary] < 0.9:
            return Split(int(vantages[best_idx]), mask, int(boundary), reach)
    return None
