"""Dictionary-encoded row blocks and feature binning over their distinct values.

Transferring a feature vector to Python costs more than any later processing of it. Vectors are
therefore transferred once, and counting, binning and packing all read these lossless blocks.
"""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from pickle import dumps, loads
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimfold.learners.binning import (
    FEATURE_VECTOR,
    FeatureBins,
    group_rows_by_fold,
    to_matrix,
)
from claimfold.operators import parcels
from claimfold.schema import FOLD
from claimfold.storage import materialize

_BLOCK_CELLS = 2**22
# Approximate number of (value, count) pairs of one feature that are sorted in a single task.
_RANGE_VALUES = 2**21
# Each block samples every Nth distinct value when range boundaries are computed.
_SKETCH_STEP = 2**10


class Levels(NamedTuple):
    """A dictionary-encoded feature: ascending distinct values (NaN last) and each row's index."""

    values: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, column: np.ndarray) -> "Levels":
        """Dictionary-encode a column by hashing, so only its distinct values need sorting."""
        encoded = pa.array(column).dictionary_encode()
        values, indices = np.unique(
            encoded.dictionary.to_numpy() + 0.0, return_inverse=True
        )
        return cls(
            values,
            indices.astype(np.min_scalar_type(len(values))).take(encoded.indices),
        )


class LevelBlock(NamedTuple):
    """A block of dictionary-encoded rows.

    If ``out_of_folds`` is set to a fold count, each row is used for every fold except its own.
    """

    features: list[Levels]
    others: pa.RecordBatch
    out_of_folds: int | None

    def members(self) -> list[tuple[int, np.ndarray]]:
        """Return ``(fold, row indices)`` for each fold that uses rows from this block."""
        if not self.out_of_folds:
            return group_rows_by_fold(self.others[FOLD])
        fold_ids = self.others[FOLD].to_numpy()
        groups = (
            (fold, np.flatnonzero(fold_ids != fold))
            for fold in range(self.out_of_folds)
        )
        return [(fold, rows) for fold, rows in groups if len(rows)]

    def column(self, rows: np.ndarray, feature: int) -> np.ndarray:
        """Decode a feature's values at the given row indices."""
        values, indices = self.features[feature]
        return values.take(indices.take(rows))

    def binned(self, rows: np.ndarray, bins: Sequence[FeatureBins]) -> list[np.ndarray]:
        """Return the bin indices of the given rows for each feature."""
        return [
            spec.assign(values)
            .astype(np.min_scalar_type(spec.size - 1))
            .take(indices.take(rows))
            for spec, (values, indices) in zip(bins, self.features)
        ]

    def counted(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield a composite key, distinct values and their row counts per fold and feature."""
        for fold, rows in self.members():
            for feature, (values, indices) in enumerate(self.features):
                counts = np.bincount(indices.take(rows)).astype(np.int32)
                seen = np.flatnonzero(counts)
                yield fold * len(self.features) + feature, values.take(
                    seen
                ), counts.take(seen)

    def __reduce__(self) -> tuple:
        content = dumps(tuple(self), protocol=5)
        return _decompress_block, (
            pa.compress(content, "zstd", asbytes=True),
            len(content),
        )


def build_level_blocks(
    rows: DataFrame, n_features: int, out_of_folds: int | None = None
) -> DataFrame:
    """Encode rows with a fold and a feature vector, and materialize one payload per block."""

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> parcels.KeyedPayloads:
        for batch in parcels.rebatch(
            batches, math.ceil(_BLOCK_CELLS / (n_features + 1))
        ):
            features = list(map(Levels.of, to_matrix(batch[FEATURE_VECTOR]).T))
            yield 0, LevelBlock(
                features, batch.drop_columns(FEATURE_VECTOR), out_of_folds
            )

    return materialize(parcels.map_partitions(rows, encode_blocks))


def map_reduce_blocks(blocks: DataFrame, mapper: Callable, reducer: Callable) -> dict:
    """Group the output of ``mapper(block)`` by key and return ``reducer(key, values)`` per key."""
    mapped = parcels.flat_map(blocks, lambda _, block: mapper(block))
    return parcels.collect(
        parcels.merge(mapped, lambda key, values: [(key, reducer(key, values))])
    )


def fit_level_bins(
    blocks: DataFrame, n_features: int, n_rows: int, bin_limits: Collection[int]
) -> dict[tuple[int, int], list[FeatureBins]]:
    """Return the same bins as ``fit_bins``, for folds of at most ``n_rows`` rows.

    Each feature's values are partitioned into ranges of bounded size. Each range is ranked in a
    single task, which returns only the candidate lower bin edges.
    """
    boundaries = _compute_range_boundaries(blocks) if n_rows > _RANGE_VALUES else {}
    range_counts = _count_rows_per_range(blocks, boundaries) if boundaries else {}
    n_ranges = 1 + max(map(len, boundaries.values()), default=0)

    def partition_by_range(block: LevelBlock) -> parcels.KeyedPayloads:
        for key, values, counts in block.counted():
            ends = values.searchsorted(boundaries.get(key, ()))
            for range_idx, chunk in enumerate(
                zip(np.split(values, ends), np.split(counts, ends))
            ):
                yield key * n_ranges + range_idx, chunk

    def rank_range(range_key: int, chunks: list) -> tuple:
        key, range_idx = divmod(range_key, n_ranges)
        values, counts = map(np.concatenate, zip(*chunks))
        is_missing = np.isnan(values)
        values, indices = np.unique(values[~is_missing], return_inverse=True)
        counts = np.bincount(indices, counts[~is_missing])
        sizes = range_counts.get(key, [counts.sum()])
        ranks = sum(sizes[:range_idx]) + counts.cumsum() - counts / 2
        is_candidate = np.arange(len(values)) <= max(bin_limits)
        for limit in bin_limits:
            is_candidate[_bin_starts(ranks, limit, sum(sizes))] = True
        return (
            values[is_candidate],
            ranks[is_candidate],
            [counts.sum()],
            [is_missing.any()],
        )

    bins = {}
    ranked = map_reduce_blocks(blocks, partition_by_range, rank_range)
    for key, range_keys in groupby(
        sorted(ranked), lambda range_key: range_key // n_ranges
    ):
        values, ranks, sizes, missing = map(
            np.concatenate, zip(*map(ranked.get, range_keys))
        )
        for limit in bin_limits:
            edges = (
                values[_bin_starts(ranks, limit, sizes.sum())]
                if len(values) > limit
                else values
            )
            feature_bins = FeatureBins(edges, bool(missing.any()))
            bins.setdefault((key // n_features, limit), []).append(feature_bins)
    return bins


def _bin_starts(ranks: np.ndarray, limit: int, n_rows: float) -> np.ndarray:
    return np.flatnonzero(np.diff(np.floor(ranks * limit / n_rows), prepend=-1))


def _compute_range_boundaries(blocks: DataFrame) -> dict[int, np.ndarray]:
    """Return range boundaries for each fold and feature that needs more than one range."""
    step = _SKETCH_STEP
    per_range = _RANGE_VALUES // _SKETCH_STEP

    def sample_values(block: LevelBlock) -> parcels.KeyedPayloads:
        return (
            (key, values[::step])
            for key, values, _ in block.counted()
            if len(values) > step
        )

    def select_bounds(_: int, samples: list) -> np.ndarray:
        return np.unique(np.sort(np.concatenate(samples))[per_range::per_range])

    return {
        key: bounds
        for key, bounds in map_reduce_blocks(
            blocks, sample_values, select_bounds
        ).items()
        if len(bounds)
    }


def _count_rows_per_range(
    blocks: DataFrame, boundaries: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Count the rows in each range, excluding missing values."""

    def count_rows(block: LevelBlock) -> parcels.KeyedPayloads:
        for key, values, counts in block.counted():
            if key in boundaries:
                chunks = np.split(
                    counts * ~np.isnan(values), values.searchsorted(boundaries[key])
                )
                yield key, np.array([chunk.sum() for chunk in chunks])

    return map_reduce_blocks(
        blocks, count_rows, lambda _, partial_counts: sum(partial_counts)
    )


def _decompress_block(content: bytes, n_bytes: int) -> LevelBlock:
    return LevelBlock(*loads(pa.decompress(content, n_bytes, "zstd")))
