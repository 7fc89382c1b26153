"""Tests that functionally dependent features are skipped in scans without changing predictions."""

import numpy as np
import pytest

from claimfold.learners.binning import FeatureBins, feature_vector
from claimfold.learners.boosting import Booster, BoostingSettings, estimator
from claimfold.learners.boosting.derived import find_source_features
from claimfold.learners.boosting.histograms import (
    BinRouter,
    SplitCandidates,
    BinLayout,
    SourceFeature,
)
from claimfold.learners.boosting.levels import fit_level_bins, build_level_blocks
from claimfold.learners.boosting.trees import Router

FEATURES = ["level", "flag", "rate", "nearly", "by_half"]


@pytest.fixture(scope="module")
def rows(spark):
    """Build features with exact and partial functional dependencies on ``level``.

    ``nearly`` violates its dependency in one row; ``by_half`` has a different mapping in each
    partition.
    """
    return spark.range(4000, numPartitions=2).selectExpr(
        "id",
        "0 AS fold",
        "id % 60 AS level",
        "int(level = 7) AS flag",
        "nullif(level * 17 % 41, 3) AS rate",
        "int(level = 9 OR id = 3001) AS nearly",
        "(level + id div 2000) % 2 AS by_half",
        "int(pmod(hash(id), 100) < nvl(rate, 70) + 40 * flag) AS target",
    )


def test_feature_is_derived_only_if_dependency_holds_for_all_rows(rows):
    blocks = build_level_blocks(
        rows.select("fold", feature_vector(FEATURES)), len(FEATURES)
    )
    sources = find_source_features(
        blocks, fit_level_bins(blocks, len(FEATURES), 4000, [255])
    )[0, 255]
    assert {feature: source.feature for feature, source in sources.items()} == {
        1: 0,
        2: 0,
    }


def test_deriving_features_preserves_predictions(rows, monkeypatch):
    booster = Booster(FEATURES, BoostingSettings(rounds=3, max_depth=3))
    predictions = []
    for min_rows in 10**9, 0:
        monkeypatch.setattr(estimator, "_MIN_ROWS_TO_DERIVE", min_rows)
        predictions.append(
            booster.fit(rows).transform(rows).toArrow().sort_by("id")["probability"]
        )
    np.testing.assert_allclose(*predictions, rtol=1e-9)


def test_bin_routing_matches_value_routing_for_derived_features():
    bins = [FeatureBins(np.arange(200.0), False), FeatureBins(np.arange(99.0), True)]
    bin_lookup = np.random.default_rng(0).integers(0, 100, 200).astype(np.uint8)
    matrix = np.column_stack(
        [np.arange(200), np.where(bin_lookup < 99, bin_lookup, np.nan)]
    )
    layout = BinLayout(bins, {1: SourceFeature(0, bin_lookup)})
    assert layout.pack(matrix).shape == (200, 1)
    bin_router = BinRouter(layout, layout.unpack(layout.pack(matrix))[0])
    for split in SplitCandidates(bins).splits:
        assert (
            bin_router.goes_left(split) == Router.of_matrix(matrix).goes_left(split)
        ).all()
