"""Boosting hyperparameters and the regularised objective they define."""

import math
from dataclasses import dataclass
from operator import add, sub
from typing import NamedTuple

import numpy as np

# Gains equal to this many decimals are ties, so summation order cannot affect split selection.
GAIN_DECIMALS = 6

_MIN_DENOMINATOR = 1e-12
# Rounding error alone cannot give an empty node a hessian sum this large.
_SAFE_HESSIAN = 0.1


class Totals(NamedTuple):
    """Sums over the rows of a node. Fields are arrays when multiple nodes are scored at once."""

    gradient: float | np.ndarray
    hessian: float | np.ndarray
    n_rows: float | np.ndarray

    def plus(self, other: "Totals") -> "Totals":
        """Return the element-wise sum of both totals."""
        return Totals(*map(add, self, other))

    def minus(self, subset: "Totals") -> "Totals":
        """Return the totals excluding the rows in ``subset``."""
        return Totals(*map(sub, self, subset))


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    Attributes:
        rounds: Number of trees, or the maximum number under early stopping.
        learning_rate: Shrinkage factor applied to each leaf's Newton step.
        max_depth: Maximum tree depth; None for no limit.
        max_leaves: Maximum leaves per tree, which enables best-first growth; None for no limit.
        min_leaf_rows: Minimum number of rows per leaf.
        min_leaf_hessian: Minimum hessian sum per leaf.
        min_gain: Threshold that a split's gain must exceed.
        l1: L1 regularisation on leaf values.
        l2: L2 regularisation on leaf values.
        claim_weight: Sample weight of the positive class (claims).
        row_share: Fraction of rows sampled for each tree.
        resample_every: Number of rounds between row resampling.
        column_share: Fraction of features sampled for each tree.
        second_order: Score splits using hessians; otherwise use squared error of the gradients.
        max_bins: Maximum bins per feature; None tries every distinct value as a threshold.
        seed: Random seed for row and column sampling.
    """

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int | None = 6
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    min_leaf_hessian: float = 0.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    claim_weight: float = 1.0
    row_share: float = 1.0
    resample_every: int = 1
    column_share: float = 1.0
    second_order: bool = True
    max_bins: int | None = 255
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_depth is None and self.max_leaves is None:
            raise ValueError("Limit the trees by max_depth or max_leaves.")
        for name in ("learning_rate", "row_share", "column_share"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1.")
        for name in ("rounds", "min_leaf_rows", "resample_every"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1.")

    @property
    def needs_row_counts(self) -> bool:
        """Whether row counts can affect a split. A minimum hessian already prevents empty leaves."""
        min_rows_implied = (
            self.min_leaf_rows == 1 and self.min_leaf_hessian >= _SAFE_HESSIAN
        )
        return not (self.second_order and min_rows_implied)

    @property
    def of_sums(self) -> tuple:
        """The settings that determine a node's totals, given the bag and the previous trees."""
        return self.max_bins, self.row_share, self.claim_weight, self.needs_row_counts

    def size(self, totals: Totals) -> float:
        """Return a node's row count, or its hessian sum if row counts are not tracked."""
        return totals.n_rows if self.needs_row_counts else totals.hessian

    def score(self, totals: Totals) -> float | np.ndarray:
        """Return the loss reduction for a leaf with these totals."""
        curvature = totals.hessian if self.second_order else totals.n_rows
        return self._excess(totals.gradient) ** 2 / (
            abs(curvature) + (self.l2 or _MIN_DENOMINATOR)
        )

    def leaf_value(self, totals: Totals) -> float:
        """Return the log-odds contribution of a leaf with these totals."""
        step = self._excess(totals.gradient) / (
            abs(totals.hessian) + (self.l2 or _MIN_DENOMINATOR)
        )
        return -self.learning_rate * math.copysign(step, totals.gradient)

    def can_hold(self, totals: Totals, n_leaves: int = 1) -> bool | np.ndarray:
        """Return whether the totals meet the hessian and row minimums for ``n_leaves`` leaves."""
        meets_min_hessian = totals.hessian >= n_leaves * self.min_leaf_hessian
        if not self.needs_row_counts:
            return meets_min_hessian
        return meets_min_hessian & (totals.n_rows >= n_leaves * self.min_leaf_rows)

    def is_worth_splitting(self, gain: float) -> bool:
        """Return whether the gain exceeds both ``min_gain`` and the rounding tolerance."""
        return gain > max(self.min_gain, 10.0**-GAIN_DECIMALS)

    def _excess(self, gradient: float | np.ndarray) -> float | np.ndarray:
        """Return the gradient magnitude after L1 soft-thresholding."""
        if not self.l1:
            return abs(gradient)
        excess = abs(gradient) - self.l1
        return excess * (excess > 0)
