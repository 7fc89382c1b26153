"""Test the stacker against a reference implementation, and cross-validation with any estimator."""

from pathlib import Path

import numpy as np
import pytest
from claimfold.learners.level_rates import CategoryRateBaseline
from claimfold.operators.splits import assign_folds_by_key
from claimfold.queries import stacking
from claimfold.queries.stacking_sql import STACK_META_FEATURES
from claimfold.sources.outputs import OutputFolder
from tests import by_hand
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def inputs(awkward_dir):
    meta_features = (
        run_sql(STACK_META_FEATURES, awkward_dir)
        .to_pandas()
        .dropna(subset=stacking.INPUT_COLUMNS)
    )
    return dict(list(meta_features.sort_values("id").groupby("dataset")))


@pytest.fixture(scope="module")
def rows(spark):
    label_expr = "int(pmod(hash(id), 100) < 5 + 10 * (id % 7) * (id % 2)) AS target"
    return spark.range(1200).selectExpr("id", "id % 7 AS a", "id % 2 AS b", label_expr)


def fit_reference_stacker(train) -> np.ndarray:
    return by_hand.fit_logistic_regression(
        train[stacking.INPUT_COLUMNS].values, train.target.values
    )


def predict_reference_blend(pdf, weights) -> np.ndarray:
    return 1 / (
        1 + np.exp(-weights[0] - pdf[stacking.INPUT_COLUMNS].values @ weights[1:])
    )


def test_stacker_fit(spark, awkward_dir, inputs):
    terms = stacking.stacker_fit(spark, awkward_dir).toPandas().set_index("term")
    train = inputs["train"]
    weights = fit_reference_stacker(inputs["train"])
    p = predict_reference_blend(train, weights)
    np.testing.assert_allclose(
        terms.coefficient[["intercept", *stacking.MODELS]], weights, 1e-9
    )
    np.testing.assert_allclose(
        terms.log_loss, -np.log(np.where(train.target, p, 1 - p)).mean()
    )
    assert terms.n_rows.tolist() == [len(train)] * 4


def test_stacker_cv_auc(spark, awkward_dir, inputs):
    train = inputs["train"]
    scores = stacking.stacker_cv_auc(spark, awkward_dir).toPandas()
    ids_by_class = train.groupby("target").id
    folds = 3 * ids_by_class.cumcount() // ids_by_class.transform("size")
    assert sorted(scores.fold) == [0, 1, 2]
    for row in scores.itertuples():
        valid = train[folds == row.fold]
        expected = by_hand.auc(
            valid.target,
            predict_reference_blend(
                valid, fit_reference_stacker(train[folds != row.fold])
            ),
        )
        assert (row.n_rows, row.n_claims) == (len(valid), valid.target.sum())
        assert (row.auc, row.mean_auc) == pytest.approx(
            (expected, scores.auc.mean()), rel=1e-9
        )


def test_stack_saved_predictions(spark, awkward_dir, inputs, tmp_path):
    result = stacking.stack_saved_predictions(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    expected = predict_reference_blend(
        inputs["test"], fit_reference_stacker(inputs["train"])
    )
    np.testing.assert_allclose(result.sort_by("id")["probability"], expected, rtol=1e-9)
    outputs = OutputFolder(spark, str(tmp_path))
    schema = "id long, probability double"
    submission_df = spark.read.csv(outputs.current("submission"), schema, header=True)
    assert_same_rows(submission_df.toArrow(), result, tolerance=0)
    report = spark.read.json(outputs.current("reports/coverage")).first()
    assert report.n_lacking_input == 10_000 - len(expected)


class FailAfterNFits(CategoryRateBaseline):
    """Estimator that raises ``KeyboardInterrupt`` after ``fits_left`` fits."""

    fits_left = 0

    def _fit(self, dataset):
        if self.fits_left == 0:
            raise KeyboardInterrupt
        self.fits_left -= 1
        return super()._fit(dataset)
