"""Test that lookahead reduces the number of scans without changing the fitted trees."""

import numpy as np

from claimfold.learners.boosting import Booster, BoostingSettings, estimator


def test_lookahead_reduces_scans_for_deep_trees_in_large_tasks(
    spark, monkeypatch, caplog
):
    df = spark.range(2000, numPartitions=2).selectExpr(
        "id",
        "id % 8 AS x",
        "int(pmod(hash(id), 100) < 10 + 80 * int(x IN (0, 1, 6))) AS target",
    )
    settings = BoostingSettings(
        4, 0.01, max_depth=None, max_leaves=4, row_share=0.8, resample_every=4
    )
    caplog.set_level("INFO", estimator.logger.name)
    monkeypatch.setattr(estimator, "_MAX_REHEARSING_TASK_ROWS", 0)
    lookahead_model = Booster(["x"], settings).fit(df)
    monkeypatch.setattr(estimator, "_MAX_DEEP_REHEARSING_TASK_ROWS", 0)
    baseline_model = Booster(["x"], settings).fit(df)
    lookahead_scans, baseline_scans = (
        r.args[1] for r in caplog.records if r.name == estimator.logger.name
    )
    assert lookahead_scans < baseline_scans
    scores = [
        model.transform(df).toArrow()["probability"]
        for model in (lookahead_model, baseline_model)
    ]
    np.testing.assert_allclose(*scores, rtol=1e-12)
