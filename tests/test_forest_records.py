"""Tests that records shuffled for forest training are balanced across partitions."""

import numpy as np
from hypothesis import settings
from claimfold.operators import parcels


def test_skewed_loads_are_balanced_across_partitions():
    loads = [1, 9, 2, 8, 3, 7, 4, 6]
    partition_keys = parcels.assign_balanced_keys(loads, 4)
    assert len(set(partition_keys)) == len(loads)
    assert np.bincount(np.array(partition_keys) % 4, loads).tolist() == [10] * 4
