"""Exact Gini coefficients for many scores over the same rows, without a Spark row per value.

Tasks sort and run-length encode each block's values per score. The runs are range-partitioned into
slices at sampled bounds and shuffled. Pairs are counted within each slice, then across slices from
their totals. The bounds only balance the load and do not affect the result.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimfold.operators import parcels

# Maps a partition's batches to (score index, labels, score values) tuples for blocks of rows.
Scorer = Callable[
    [Iterable[pa.RecordBatch]], Iterable[tuple[int, np.ndarray, np.ndarray]]
]

_SLICE_ROWS = 2**21
_SAMPLES_PER_SLICE = 256
_SLICES_PER_TASK = 8


def compute_ginis(rows: DataFrame, scorer: Scorer) -> dict[int, float | None]:
    """Return each score's Gini, with ties counting half, or None if either class is missing.

    Rows whose label is neither 0 nor 1 are ignored, and NaN ranks above all other values.
    """
    n_rows, bounds = rows.count(), {}
    n_slices = max(1, math.ceil(n_rows / _SLICE_ROWS))
    if n_slices > 1:
        sample = rows.sample(min(1.0, n_slices * _SAMPLES_PER_SLICE / n_rows), seed=0)
        bounds = _compute_slice_bounds(sample, scorer, n_slices)

    def build_runs(batches: Iterable[pa.RecordBatch]) -> parcels.KeyedPayloads:
        for score_no, labels, values in scorer(batches):
            slices_by_class = (
                _count_values_by_slice(values[labels == y], bounds.get(score_no, []))
                for y in (1, 0)
            )
            for slice_no, run_pair in enumerate(zip(*slices_by_class)):
                yield score_no * n_slices + slice_no, run_pair

    def count_slice_pairs(slice_key: int, run_pairs: list) -> parcels.KeyedPayloads:
        yield slice_key // n_slices, (slice_key, *_count_pairs(*zip(*run_pairs)))

    n_tasks = len(bounds) * n_slices // _SLICES_PER_TASK
    slices = parcels.merge(
        parcels.map_partitions(rows, build_runs), count_slice_pairs, n_tasks
    )
    return parcels.collect(parcels.merge(slices, _gini_from_slices))


def _compute_slice_bounds(
    sample: DataFrame, scorer: Scorer, n_slices: int
) -> dict[int, np.ndarray]:
    def compute_quantiles(score_no: int, chunks: list) -> parcels.KeyedPayloads:
        values = np.sort(np.concatenate(chunks))
        yield score_no, np.unique(
            values[np.arange(1, n_slices) * len(values) // n_slices]
        )

    sampled_scores = parcels.map_partitions(
        sample, lambda batches: ((n, v) for n, _, v in scorer(batches))
    )
    return parcels.collect(parcels.merge(sampled_scores, compute_quantiles))


def _count_values_by_slice(
    values: np.ndarray, bounds: np.ndarray
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Return each slice's distinct values in ascending order, and their counts."""
    distinct, counts = np.unique(values, return_counts=True)
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    split_indices = distinct.searchsorted(bounds)
    return zip(np.split(distinct, split_indices), np.split(counts, split_indices))


def _count_pairs(
    positive_runs: Iterable[tuple], negative_runs: Iterable[tuple]
) -> tuple[int, int, int]:
    """Return the positive count, negative count and pair penalty (2 * misordered + tied)."""
    positives, counts = map(np.concatenate, zip(*positive_runs))
    order = positives.argsort()
    positives = positives[order]
    cumulative_counts = np.append(0, counts[order].cumsum(dtype=np.int64))
    n_negatives = pair_penalty = 0
    for values, counts in negative_runs:
        n_negatives += int(counts.sum())
        for side in "left", "right":
            pair_penalty += int(
                cumulative_counts.take(positives.searchsorted(values, side)) @ counts
            )
    return int(cumulative_counts[-1]), n_negatives, pair_penalty


def _gini_from_slices(score_no: int, slices: list) -> parcels.KeyedPayloads:
    n_positives = n_negatives = pair_penalty = 0
    for _, slice_positives, slice_negatives, slice_penalty in sorted(slices):
        pair_penalty += slice_penalty + 2 * n_positives * slice_negatives
        n_positives = n_positives + slice_positives
        n_negatives = n_negatives + slice_negatives
    n_pairs = n_positives * n_negatives
    yield score_no, float(n_pairs - pair_penalty) / float(n_pairs) if n_pairs else None
