"""Tests that bins fitted from level blocks match bins fitted from value counts."""

import numpy as np
import pytest

from claimfold.learners.binning import FEATURE_VECTOR, count_values, fit_bins
from claimfold.learners.boosting import Booster, BoostingSettings, levels
from claimfold.operators.splits import expand_fold_roles, filter_by_role
from claimfold.schema import FIT

COLUMN_EXPRS = (
    "sin(id)",
    "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 0.25D WHEN 2 THEN double('nan') ELSE cos(id) END",
    "CASE id % 4 WHEN 0 THEN -0D WHEN 1 THEN 0D WHEN 2 THEN double('inf') ELSE double('-inf') END",
    "double(id % 10)",
    "double(id % 11)",
    "double(NULL)",
)


@pytest.mark.parametrize(("range_values", "out_of_folds"), [(2**21, 2), (400, None)])
def test_level_bins_match_bins_from_value_counts(
    spark, monkeypatch, range_values, out_of_folds
):
    monkeypatch.setattr(levels, "_RANGE_VALUES", range_values)
    monkeypatch.setattr(levels, "_SKETCH_STEP", 8)
    vector_expr = f"array({', '.join(COLUMN_EXPRS)}) AS {FEATURE_VECTOR}"
    df = spark.range(6000, numPartitions=3).selectExpr(
        "id % 3 - 1 fold", "0 target", vector_expr
    )
    blocks = levels.build_level_blocks(df, len(COLUMN_EXPRS), out_of_folds)
    actual = levels.fit_level_bins(blocks, len(COLUMN_EXPRS), 6000, [10, 255])
    train_df = (
        filter_by_role(expand_fold_roles(df, out_of_folds), FIT) if out_of_folds else df
    )
    np.testing.assert_equal(actual, fit_bins(count_values(train_df), [10, 255]))


def test_booster_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(500, numPartitions=2).selectExpr(
        "id", "id % 7 x", "int(id % 7 > 4) target"
    )
    Booster(["x"], BoostingSettings(rounds=1)).fit(df.mapInArrow(count_rows, df.schema))
    assert rows_read.value == 500
