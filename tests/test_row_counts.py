"""Test that scans skip per-node row counts that are cached or not needed."""

import numpy as np
import pytest

from claimfold.learners.binning import FeatureBins
from claimfold.learners.boosting import BoostingSettings
from claimfold.learners.boosting.blocks import Block, BlockView, ModelKey, RowCountCache
from claimfold.learners.boosting.histograms import BinLayout
from claimfold.learners.boosting.trees import Split

ROOT = 1, ()
CHILD = 1, ((Split(0, 1.0, False), True),)


def test_node_row_counts_are_cached_until_bag_changes():
    cache = RowCountCache()
    cache.complete([ROOT], np.array([[[0.5], [0.25], [9]]]))
    assert cache.plan([ROOT, CHILD, ROOT]) == ([CHILD, ROOT], 1)
    histograms = cache.complete(
        [ROOT, CHILD, ROOT], np.array([[[1], [2], [4]], [[3], [5], [0.0]]])
    )
    assert histograms[:, :, 0].tolist() == [[3, 5, 9], [1, 2, 4], [3, 5, 9]]
    cache.complete([(3, ())], np.zeros((1, 3, 1)))
    assert cache.plan([ROOT]) == ([ROOT], 1)


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (BoostingSettings(min_leaf_hessian=6), [0, 0]),
        (BoostingSettings(min_leaf_hessian=6, min_leaf_rows=2), [1, 2]),
        (BoostingSettings(min_leaf_hessian=6, second_order=False), [1, 2]),
        (BoostingSettings(), [1, 2]),
    ],
)
def test_rows_are_counted_only_when_needed_for_split_selection(settings, expected):
    layout = BinLayout([FeatureBins(np.arange(2.0), False)])
    codes, _ = layout.unpack(layout.pack(np.array([[0.0], [1.0], [1.0]])))
    block = Block(0, np.arange(3), np.array([True, False, False]), {255: codes}, {})
    (histogram,) = BlockView(block, ModelKey(0, settings), layout, []).histograms(
        [ROOT]
    )
    assert histogram.tolist() == [[-0.5, 1], [0.25, 0.5], expected]
