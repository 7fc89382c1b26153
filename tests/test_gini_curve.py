"""Tests that per-round Gini from sorted runs matches Gini from row-level staged predictions."""

import pytest

from claimfold.learners.boosting.model import BoostedTrees
from claimfold.learners.boosting.trees import Branch, Split
from claimfold.operators.metrics import GINI


def test_gini_curve_matches_gini_of_staged_predictions(spark):
    df = spark.range(600, numPartitions=2).selectExpr(
        "int(id % 2 - 1) AS fold",
        "id % 11 AS x",
        "int(id % 2 = 0 AND id % 11 > id % 17) AS target",
    )
    trees = [
        Branch(Split(0, threshold, False), 1.0, -0.5, 0.25) for threshold in (3.0, 8.0)
    ]
    model = BoostedTrees(["x"], {-1: trees, 0: trees[:1]}, per_fold=True)
    staged_ginis = GINI.evaluate(
        model.staged_predictions(df), ["fold", "round_no"]
    ).collect()
    curve = model.gini_curve(df)
    assert curve == pytest.approx(
        {(fold, round_no): gini for fold, round_no, gini in staged_ginis}
    )
    assert curve[0, 1] is None
