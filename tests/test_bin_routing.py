"""Tests for packing feature bins into shared codes and routing rows by those codes."""

import numpy as np

from claimfold.learners.binning import FeatureBins
from claimfold.learners.boosting.histograms import BinRouter, SplitCandidates, BinLayout
from claimfold.learners.boosting.trees import Router


def test_non_adjacent_features_share_packed_code():
    layout = BinLayout(
        [FeatureBins(np.arange(float(n)), False) for n in (2, 200, 2, 200, 2)]
    )
    assert layout.pack(np.zeros((1, 5))).shape == (1, 3)


def test_bin_routing_matches_value_routing_for_all_splits():
    bin_specs = (
        (1, False),
        (255, True),
        (3, True),
        (0, True),
        (16, False),
        (2, False),
        (2, False),
    )
    bins = [
        FeatureBins(np.arange(float(n)), has_missing) for n, has_missing in bin_specs
    ]
    bin_indices = np.random.default_rng(0).integers(
        0, [feature_bins.size for feature_bins in bins], (2000, len(bins))
    )
    matrix = np.where(bin_indices < [n for n, _ in bin_specs], bin_indices, np.nan)
    layout = BinLayout(bins)
    bin_router = BinRouter(layout, layout.unpack(layout.pack(matrix))[0])
    value_router = Router.of_matrix(matrix)
    for split in SplitCandidates(bins).splits:
        np.testing.assert_array_equal(
            bin_router.goes_left(split), value_router.goes_left(split)
        )
