"""Gradient-boosted trees with log loss, trained on histograms aggregated by Spark over all rows.

The objective is that of Friedman (2001) and Chen and Guestrin (2016); best-first growth follows
Shi (2007). Unlike MLlib's booster, it supports L1 and L2 penalties, leaf limits, column sampling
per tree, periodic bagging, learned routing of missing values and early stopping with patience.
"""

from claimfold.learners.boosting.estimator import Booster, EarlyStopping, fit_together
from claimfold.learners.boosting.model import BoostedTrees
from claimfold.learners.boosting.settings import BoostingSettings

__all__ = [
    "BoostedTrees",
    "Booster",
    "BoostingSettings",
    "EarlyStopping",
    "fit_together",
]
