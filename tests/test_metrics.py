"""Test ranking metrics and early stopping against known values and brute-force references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimfold.learners.boosting import EarlyStopping
from claimfold.operators import metrics
from claimfold.operators.early_stopping import find_stopping_rounds
from claimfold.queries.metrics import auc_approx
from claimfold.queries.metrics_sql import POOLED_GINI
from tests import by_hand
from tests.comparison import run_sql

pytestmark = pytest.mark.usefixtures("many_slices")

# Each case holds labels, scores and the expected (raw Gini, Gini, AUC).
WORKED_CASES = {
    "no ties": (
        [0, 0, 1, 0, 1, 1],
        [0.1, 0.2, 0.3, 0.4, 0.5, 0.6],
        (-7 / 36, 7 / 9, 8 / 9),
    ),
    "perfect": ([0, 0, 1, 1], [0.1, 0.2, 0.3, 0.4], (-0.25, 1, 1)),
    "reversed": ([1, 1, 0, 0], [0.1, 0.2, 0.3, 0.4], (0.25, -1, 0)),
    "one tie": ([0, 1, 0, 1], [0.1, 0.5, 0.5, 0.9], (-0.1875, 0.75, 0.875)),
    "signed zeros tie": ([0, 1], [0.0, -0.0], (0, 0, 0.5)),
    "failed scores": ([0, 1, 0], [0.1, 0.2, None], (-0.25, 1, 1)),
    "no claims": ([0, 0], [0.1, 0.2], (None, None, None)),
    "only claims": ([1, 1], [0.1, 0.2], (None, None, None)),
}


def test_ranking_scores_match_known_values(spark):
    rows = [
        (name, *row) for name, (y, p, _) in WORKED_CASES.items() for row in zip(y, p)
    ]
    df = spark.createDataFrame(rows, "name string, target int, probability double")
    scores = metrics.ranking_scores(df, ["name"]).collect()
    assert {row.name: (row.raw_gini, row.gini, row.auc) for row in scores} == {
        name: pytest.approx(expected) for name, (_, _, expected) in WORKED_CASES.items()
    }


def test_gini_matches_brute_force_under_monotonic_transform(spark):
    rng = np.random.default_rng(1)
    scores = rng.random(3000).round(2)
    labels = (rng.random(3000) < scores / 4).astype("int32")
    for transformed in (scores, np.exp(40 * scores)):
        df = spark.createDataFrame(
            pd.DataFrame({"target": labels, "probability": transformed})
        )
        gini = metrics.ranking_scores(df).first().gini
        assert gini == pytest.approx(by_hand.gini(labels, scores), abs=1e-12)


def test_pair_counts_do_not_overflow(spark):
    n = 10**12
    counts_df = spark.createDataFrame(
        [(0.1, 4 * n, n), (0.2, 4 * n, 3 * n)],
        "score double, n_rows bigint, n_claims bigint",
    )
    scores = metrics.ranking_scores_from_counts(counts_df).first()
    assert (scores.n_pairs, scores.n_misordered, scores.n_tied) == (
        16 * n * n,
        n * n,
        6 * n * n,
    )
    assert scores.auc == 0.75


@pytest.mark.parametrize("score", ["u", "u * 1e-9", "0.5 + u * 1e-9", "round(u, 1)"])
def test_approximate_auc_is_within_error_bound_for_clustered_scores(spark, score):
    df = spark.range(4000).selectExpr("id", "pmod(hash(id), 10007) / 10006 AS u")
    df = df.selectExpr(
        "int(pmod(hash(id, 1), 100) < 40 * u) target", f"{score} probability"
    )
    exact = by_hand.auc(*df.toPandas().to_numpy().T)
    assert metrics.approximate_auc(df).first().auc == pytest.approx(exact, abs=0.002)


def test_auc_approx(spark, awkward_dir):
    estimates = (
        auc_approx(spark, awkward_dir).toPandas().set_index("model_name").sort_index()
    )
    exact = (
        run_sql(POOLED_GINI, awkward_dir)
        .to_pandas()
        .set_index("model_name")
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        estimates[["n_rows", "n_claims"]], exact[["n_rows", "n_claims"]]
    )
    np.testing.assert_allclose(estimates.auc, (exact.gini + 1) / 2, atol=0.002)
    np.testing.assert_allclose(estimates.gini, 2 * estimates.auc - 1)


def test_find_stopping_rounds_matches_training_early_stopping(spark):
    rng = np.random.default_rng(2)
    curves = [
        [0.50, 0.40, 0.41, 0.42, 0.40, 0.43, 0.44, 0.30],
        list(range(5000, 0, -1)),
    ]
    curves += [rng.integers(-3, 3, rng.integers(1, 40)).cumsum() for _ in range(60)]
    rows = [
        (n, r, float(s))
        for n, curve in enumerate(curves)
        for r, s in enumerate(curve, 1)
    ]
    df = spark.createDataFrame(rows, "curve int, round_no int, score double")
    results = {
        row.curve: row
        for row in find_stopping_rounds(df, ["curve"], 5, F.lit(False)).collect()
    }
    assert (results[0].best_round, results[0].stop_round) == (2, 7)
    for curve_id, curve in enumerate(curves):
        best, stop = EarlyStopping(patience=5).judge(curve)
        assert results[curve_id][1:] == (
            best,
            curve[best - 1],
            stop or len(curve),
            stop is not None,
        )
