"""Tests that long boosting runs on large datasets avoid unnecessary work."""

from types import SimpleNamespace

import numpy as np

from claimfold.learners.binning import FeatureBins
from claimfold.learners.boosting import (
    Booster,
    BoostingSettings,
    EarlyStopping,
    estimator,
)
from claimfold.learners.boosting.blocks import ModelKey, persist_blocks
from claimfold.learners.boosting.histograms import BinLayout


def test_blocks_are_persisted_deserialized_with_disk_fallback(spark):
    blocks = persist_blocks(spark.sparkContext.parallelize([1]))
    storage_level = blocks.getStorageLevel()
    blocks.unpersist()
    assert storage_level.deserialized and storage_level.useDisk


def test_per_code_sums_across_blocks_expand_to_bin_histograms():
    layout = BinLayout([FeatureBins(np.arange(float(n)), False) for n in (3, 200, 5)])
    rng = np.random.default_rng(0)
    codes, _ = layout.unpack(layout.pack(rng.integers(0, [3, 200, 5], (400, 3)) * 1.0))
    (gradients, hessians), sums = rng.random((2, 400)), layout.empty_sums(
        2, n_counted=1
    )
    for block in slice(0, 200), slice(200, 400):
        sums.add(codes[block], [50, 150], gradients[block] + 1j * hessians[block])
    first_node_mask = np.arange(400) % 200 < 50
    expected = layout.histograms(
        codes, [first_node_mask, ~first_node_mask], gradients, hessians
    )
    expected[1, 2] = 0
    np.testing.assert_allclose(layout.by_bin(sums), expected)


def test_early_stopping_overshoot_is_bounded_in_long_runs(spark, monkeypatch):
    key = ModelKey(0, BoostingSettings(rounds=3000))
    requested_tree_counts = []

    # Each stub tree is a single leaf holding its round number; the loss is lowest at round 1,550.
    def fake_grow(n_trees):
        requested_tree_counts.append(n_trees[key])
        return {key: np.arange(1.0, n_trees[key] + 1).tolist()}

    def fake_scores(new_trees):
        return {key: [abs(tree - 1550) for tree in new_trees[key]]}

    validation_stub = SimpleNamespace(scores=fake_scores, close=lambda: None)
    monkeypatch.setattr(estimator, "LossValidation", lambda *_: validation_stub)
    df = spark.range(1).selectExpr("'valid' AS split_role")
    run = estimator._TrainingRun(
        Booster(["x"], key.settings, EarlyStopping()), df, {key: 0.0}
    )
    run.train(SimpleNamespace(grow=fake_grow))
    assert len(run.model(key.settings).trees[0]) == 1550
    assert max(np.diff(requested_tree_counts)) <= 50
