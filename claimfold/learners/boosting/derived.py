"""Detect derived features, whose bin is determined by another feature's bin in every training row.

Examples include indicators, flags and categorical encodings. They do not need to be stored or
aggregated, since their histograms can be computed from the source feature's histogram.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from claimfold.learners.binning import FeatureBins
from claimfold.learners.boosting.histograms import SourceFeature
from claimfold.learners.boosting.levels import LevelBlock, map_reduce_blocks
from claimfold.operators.parcels import KeyedPayloads

# Screening this many rows rules out most feature pairs; only the rest are checked on all rows.
_SCREENING_ROWS = 256
# A source must have more bins than a binary flag, and its bin indices must fit in one byte.
_SOURCE_BIN_COUNT_RANGE = range(3, 257)
_UNSEEN = -1

# Maps (feature, source) to a lookup table from source bin to feature bin.
BinMappings = dict[tuple[int, int], np.ndarray]


def find_source_features(
    blocks: DataFrame, bins: Mapping[tuple, Sequence[FeatureBins]]
) -> dict[tuple, dict[int, SourceFeature]]:
    """Return the source of each derived feature, keyed by fold and maximum bin count."""
    bin_keys = list(bins)
    broadcast_bins = blocks.sparkSession.sparkContext.broadcast(bins)

    def map_block(block: LevelBlock) -> KeyedPayloads:
        members = dict(block.members())
        for key_index, (fold, max_bins) in enumerate(bin_keys):
            if fold in members:
                fold_bins = broadcast_bins.value[fold, max_bins]
                yield key_index, _find_bin_mappings(
                    np.array(block.binned(members[fold], fold_bins)), fold_bins
                )

    def reduce_mappings(
        key_index: int, block_mappings: list[BinMappings]
    ) -> dict[int, SourceFeature]:
        return _select_sources(
            reduce(_intersect_bin_mappings, block_mappings),
            broadcast_bins.value[bin_keys[key_index]],
        )

    return {
        bin_keys[key_index]: sources
        for key_index, sources in map_reduce_blocks(
            blocks, map_block, reduce_mappings
        ).items()
    }


def _find_bin_mappings(
    bin_indices: np.ndarray, bins: Sequence[FeatureBins]
) -> BinMappings:
    """Return the mappings that hold for every row, given bin indices of shape (features, rows)."""
    mappings = {}
    row_indices = np.arange(bin_indices.shape[1])
    bin_counts = np.array([feature_bins.size for feature_bins in bins])
    sample = bin_indices[:, :_SCREENING_ROWS]
    for source in np.flatnonzero(np.isin(bin_counts, _SOURCE_BIN_COUNT_RANGE)).tolist():
        source_bins = bin_indices[source].astype(np.intp)
        row_by_bin = np.full(bin_counts[source], _UNSEEN)
        row_by_bin[source_bins] = row_indices
        candidate_mappings = bin_indices.take(row_by_bin, axis=1)
        passes_screening = (
            candidate_mappings.take(source_bins[:_SCREENING_ROWS], axis=1) == sample
        ).all(axis=1)
        for feature in np.flatnonzero(
            passes_screening & (bin_counts <= bin_counts[source])
        ).tolist():
            if (
                feature != source
                and (
                    candidate_mappings[feature].take(source_bins)
                    == bin_indices[feature]
                ).all()
            ):
                mapping = candidate_mappings[feature].astype(np.int16)
                mappings[feature, source] = np.where(
                    row_by_bin == _UNSEEN, _UNSEEN, mapping
                )
    return mappings


def _intersect_bin_mappings(some: BinMappings, others: BinMappings) -> BinMappings:
    """Merge the mappings common to both inputs that agree on every source bin seen in both."""
    merged = {}
    for pair in some.keys() & others.keys():
        low = np.minimum(some[pair], others[pair])
        high = np.maximum(some[pair], others[pair])
        if ((low == high) | (low == _UNSEEN)).all():
            merged[pair] = high
    return merged


def _select_sources(
    mappings: BinMappings, bins: Sequence[FeatureBins]
) -> dict[int, SourceFeature]:
    """Select sources in descending order of bin count, ensuring no source is itself derived."""
    sources, stored_features = {}, set()
    for feature, source in sorted(
        mappings, key=lambda pair: (-bins[pair[1]].size, pair[::-1])
    ):
        if not (feature in sources or feature in stored_features or source in sources):
            sources[feature] = SourceFeature(
                source, mappings[feature, source].clip(0).astype(np.uint8)
            )
            stored_features.add(source)
    return sources
