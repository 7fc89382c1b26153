"""Test that models in a parameter grid share histograms and match independently fitted models."""

from dataclasses import replace

import numpy as np

from claimfold.learners.boosting import Booster, BoostingSettings, fit_together
from claimfold.learners.boosting.blocks import BlockScanner
from claimfold.learners.boosting.trees import leaf_values


def test_grid_models_share_histograms_until_trees_diverge(spark, monkeypatch):
    # The split at x >= 25 is learned first; the later split at x < 2 requires small leaves.
    df = spark.range(2000, numPartitions=2).selectExpr(
        "id", "id % 50 AS x", "int(x >= 25 OR x < 2) AS target"
    )
    base = BoostingSettings(rounds=8, learning_rate=0.3, max_depth=1, row_share=0.8)
    grid = [base, replace(base, min_leaf_rows=300), replace(base, row_share=0.5)]
    independent_models = [Booster(["x"], settings).fit(df) for settings in grid]
    original_scan = BlockScanner.scan
    models_per_scan = []

    def scan_spy(scanner, requests, trees):
        models_per_scan.append(len(requests))
        return original_scan(scanner, requests, trees)

    monkeypatch.setattr(BlockScanner, "scan", scan_spy)
    grid_models = fit_together(Booster(["x"]), df, grid)
    assert models_per_scan[:2] == [2, 2] and models_per_scan[-1] == 3
    for pair in zip(grid_models, independent_models):
        leaves = (
            np.concatenate(list(map(leaf_values, model.trees[0]))) for model in pair
        )
        np.testing.assert_allclose(*leaves, rtol=1e-9)
