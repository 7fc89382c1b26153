"""Minimizers: content-defined anchors for the sliding byte windows of a text.

A window's anchor is the minimum hash of its fixed-length substrings (Schleimer et al., 2003).
Identical windows have the same anchor, and adjacent windows usually do, so a text reduces to a
small number of runs of windows.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from claimfold.llm.arrays import GOLDEN_RATIO_64, mix64, find_run_boundaries

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64)
# Chunk size, small enough for the hashes to fit in the CPU cache.
_WINDOWS_AT_ONCE = 2**14


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor, with their text index, byte offset and window count.

    If the anchor recurs within a run, that run may itself contain duplicate windows.
    """

    text_no: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> AnchorRuns:
    """Group the windows of the texts delimited by ``offsets`` into runs sharing an anchor."""
    run_starts, anchors, recurrences = (
        [np.zeros(0, dtype)] for dtype in (np.int64, np.uint64, np.int64)
    )
    n_windows = len(data) - window + 1
    for chunk_start in range(0, n_windows, _WINDOWS_AT_ONCE):
        # Overlap chunks by one window to detect a run continuing from the previous chunk.
        overlap_start = max(chunk_start - 1, 0)
        hashes = _BYTE_HASHES.take(
            data[overlap_start : chunk_start + _WINDOWS_AT_ONCE + window - 1]
        )
        hashes = _sliding_reduce(hashes, anchor_bytes, _combine_hashes)
        minimizers = _sliding_reduce(hashes, window - anchor_bytes + 1, np.minimum)
        local_starts = find_run_boundaries(minimizers)[chunk_start - overlap_start : -1]
        run_starts.append(overlap_start + local_starts)
        anchors.append(minimizers[local_starts])
        # An anchor recurs if it slides out of one window but is still the minimum of the next.
        outgoing = np.flatnonzero(hashes[: len(minimizers) - 1] == minimizers[:-1])
        recurrences.append(
            overlap_start + outgoing[minimizers[outgoing + 1] == minimizers[outgoing]]
        )
    run_starts, anchors, recurrences = map(
        np.concatenate, (run_starts, anchors, recurrences)
    )

    # Split runs where each text's windows start and end, and drop those crossing a text boundary.
    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([run_starts, offsets, ends]), kind="stable")
    bounds = bounds[find_run_boundaries(bounds)[:-1]]
    text_ids = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    valid_runs = np.flatnonzero(bounds[:-1] < ends[text_ids])
    start = bounds[valid_runs]
    end = bounds[valid_runs + 1]
    text_ids = text_ids[valid_runs]
    return AnchorRuns(
        text_ids,
        start - offsets[text_ids],
        end - start,
        anchors[np.searchsorted(run_starts, start, side="right") - 1].view(np.int64),
        np.searchsorted(recurrences, end - 1) > np.searchsorted(recurrences, start),
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left >> 29
    combined ^= left
    combined *= GOLDEN_RATIO_64
    combined += right
    return combined
