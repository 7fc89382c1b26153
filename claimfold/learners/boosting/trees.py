"""Regression trees and vectorised tree traversal for batches of rows."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

_MAX_CACHED_SPLITS = 2048


class Split(NamedTuple):
    """Values strictly below the threshold go left; missing values go left if ``missing_left``."""

    feature: int
    threshold: float
    missing_left: bool


class Branch(NamedTuple):
    """An internal node. Each child is either another branch or a leaf value in log odds."""

    split: Split
    gain: float
    left: "Tree"
    right: "Tree"


Tree = Branch | float

# Identifies a node by its path from the root, as (split, went left) pairs.
Path = tuple[tuple[Split, bool], ...]


def leaf_values(tree: Tree) -> list[float]:
    """Return the leaf values from left to right."""
    if isinstance(tree, Branch):
        return leaf_values(tree.left) + leaf_values(tree.right)
    return [tree]


def add_leaf_offset(tree: Tree, offset: float) -> Tree:
    """Return the tree with ``offset`` added to every leaf."""
    if isinstance(tree, Branch):
        return tree._replace(
            left=add_leaf_offset(tree.left, offset),
            right=add_leaf_offset(tree.right, offset),
        )
    return tree + offset


def to_probability(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


class Router:
    """Routes a batch of rows to leaves. Split results are cached, as splits recur across trees."""

    def __init__(self, n_rows: int, get_column: Callable[[int], np.ndarray]) -> None:
        self._n_rows = n_rows
        self._column = get_column
        self._sides: dict[Split, np.ndarray] = {}

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Router":
        """Create a router from a feature matrix in which NaN marks missing values."""
        return cls(len(matrix), np.ascontiguousarray(matrix.T).__getitem__)

    def goes_left(self, split: Split) -> np.ndarray:
        """Return a boolean mask of the rows that the split sends left."""
        if split not in self._sides:
            if len(self._sides) == _MAX_CACHED_SPLITS:
                self._sides.clear()
            self._sides[split] = self._compare(split)
        return self._sides[split]

    def leaf_numbers(self, tree: Tree) -> np.ndarray:
        """Return each row's leaf index, with leaves numbered from left to right."""
        index_type = np.min_scalar_type(len(leaf_values(tree))).type
        indices, _ = self._leaf_numbers(tree, index_type(0))
        return np.broadcast_to(indices, self._n_rows)

    def running_margins(
        self, trees: Iterable[Tree], base_margin: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the rows' cumulative log odds after each tree."""
        margins = base_margin
        for tree in trees:
            margins = margins + np.take(leaf_values(tree), self.leaf_numbers(tree))
            yield margins

    def margins(
        self, trees: Iterable[Tree], base_margin: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the rows' log odds after applying all trees."""
        margins = np.zeros(self._n_rows) + base_margin
        for tree in trees:
            margins += np.take(leaf_values(tree), self.leaf_numbers(tree))
        return margins

    def _compare(self, split: Split) -> np.ndarray:
        values = self._column(split.feature)
        threshold = split.threshold
        return ~(values >= threshold) if split.missing_left else values < threshold

    def _leaf_numbers(
        self, tree: Tree, start: np.integer
    ) -> tuple[np.ndarray, np.integer]:
        if not isinstance(tree, Branch):
            return start, start + 1
        left, middle = self._leaf_numbers(tree.left, start)
        right, end = self._leaf_numbers(tree.right, middle)
        # Single-byte arithmetic is many times faster than selecting with a mask.
        return right - self.goes_left(tree.split).view(np.uint8) * (right - left), end
