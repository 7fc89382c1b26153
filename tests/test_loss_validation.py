"""Tests that validation loss from cached blocks matches the fitted model's loss curve."""

import numpy as np

from claimfold.learners.boosting import (
    BoostedTrees,
    Booster,
    BoostingSettings,
    EarlyStopping,
    estimator,
)


def test_validation_history_matches_loss_curve_without_rescoring(spark, monkeypatch):
    monkeypatch.setattr(estimator, "_MIN_ROUNDS_PER_CHECK", 2)
    monkeypatch.delattr(BoostedTrees, "log_odds")
    # Only validation rows have nulls, and fold 2 has no validation rows.
    df = spark.range(1200, numPartitions=2).selectExpr(
        "id",
        "int(id % 3) AS fold",
        "IF(id % 4 = 0 AND id % 3 < 2, 'valid', 'fit') AS split_role",
        "IF(id % 20 = 0 AND id % 3 < 2, NULL, sin(id)) AS x",
        "int(sin(id) > 0.4) AS target",
    )
    settings = BoostingSettings(rounds=5, max_depth=2)
    model = Booster(["x"], settings, EarlyStopping(), per_fold=True).fit(df)
    curve_df = model.loss_curve(df.filter("split_role = 'valid'")).orderBy(
        "fold", "round_no"
    )
    expected = [row.log_loss for row in curve_df.collect()]
    np.testing.assert_allclose(
        model.history[0] + model.history[1], expected, rtol=1e-12
    )
    assert model.history[2] == [0.0] * 5
