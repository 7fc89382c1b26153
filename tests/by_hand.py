"""Brute-force reference implementations of the metrics and learners, for small arrays."""

import numpy as np

from claimfold.learners.boosting import BoostingSettings


def auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def gini(labels, scores) -> float:
    """Return the normalised Gini coefficient."""
    return 2 * auc(labels, scores) - 1


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the intercept and weights, fitted by Newton's method with an L2 penalty of 1."""
    design = np.column_stack([np.ones(len(labels)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + penalty
        weights -= np.linalg.solve(hessian, design.T @ (p - labels) + penalty @ weights)
    return weights


def fit_predict_boosting(
    x: np.ndarray, y: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    """Fit boosted trees without subsampling and return the final probabilities."""
    full_masks = np.ones(len(y), bool), np.ones(x.shape[1], bool)
    return fit_predict_by_round(x, y, settings, [full_masks] * settings.rounds)[-1]


def fit_predict_by_round(
    x: np.ndarray,
    y: np.ndarray,
    settings: BoostingSettings,
    masks: list,
    train_rows=slice(None),
) -> list[np.ndarray]:
    """Return all rows' probabilities after each boosting round, growing trees one split at a time.

    ``masks`` holds each round's row and column masks, and ``train_rows`` selects the training rows.
    Split thresholds are values observed in the node; rows at or below the threshold go left.
    """
    weights = np.where(y == 1, settings.claim_weight, 1.0)
    base_rate = np.average(y[train_rows], weights=weights[train_rows])
    margins = np.full(len(y), np.log(base_rate / (1 - base_rate)))
    predictions = []
    for in_bag, column_mask in masks:
        p = 1 / (1 + np.exp(-margins))
        g = in_bag * weights * (p - y)
        h = in_bag * weights * p * (1 - p)
        for leaf in _grow_tree(x[:, column_mask], g, h, settings):
            step = _soft_threshold(g[leaf].sum(), settings) / (
                h[leaf].sum() + settings.l2
            )
            margins[leaf] -= settings.learning_rate * step
        predictions.append(1 / (1 + np.exp(-margins)))
    return predictions


def _soft_threshold(gradient_sum: float, settings: BoostingSettings) -> float:
    return np.sign(gradient_sum) * max(abs(gradient_sum) - settings.l1, 0)


def _grow_tree(x, g, h, settings: BoostingSettings) -> list[np.ndarray]:
    def evaluate_leaf(rows: np.ndarray, depth: int) -> dict:
        gain, left = (
            (0, None)
            if depth == settings.max_depth
            else _find_best_split(x, g, h, rows, settings)
        )
        return {"rows": rows, "depth": depth, "gain": gain, "left": left}

    leaves = [evaluate_leaf(np.arange(len(g)), 0)]
    while len(leaves) != settings.max_leaves:
        leaves.sort(key=lambda leaf: leaf["gain"])
        if leaves[-1]["gain"] <= settings.min_gain:
            break
        best_leaf = leaves.pop()
        for child_mask in (best_leaf["left"], ~best_leaf["left"]):
            leaves.append(
                evaluate_leaf(best_leaf["rows"][child_mask], best_leaf["depth"] + 1)
            )
    return [leaf["rows"] for leaf in leaves]


def _find_best_split(
    x, g, h, rows, settings: BoostingSettings
) -> tuple[float, np.ndarray | None]:
    g, h = g[rows], h[rows]

    def score_node(mask: np.ndarray) -> float:
        n_rows = np.count_nonzero(h[mask])
        hessian = h @ mask
        if n_rows < settings.min_leaf_rows or hessian < settings.min_leaf_hessian:
            return -np.inf
        curvature = hessian if settings.second_order else n_rows
        return _soft_threshold(g @ mask, settings) ** 2 / (curvature + settings.l2)

    best_split = (0, None)
    parent_score = score_node(np.ones(len(rows), bool))
    for values in x[rows].T:
        missing = np.isnan(values)
        for threshold in np.unique(values[~missing]):
            for missing_left in (False, True) if missing.any() else (False,):
                left = (values <= threshold) | (missing & missing_left)
                gain = round(score_node(left) + score_node(~left) - parent_score, 6)
                if gain > best_split[0]:
                    best_split = gain, left
    return best_split
