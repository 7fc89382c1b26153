"""Word shingle sets for a batch of texts, stored as sorted arrays of 64-bit hashes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimfold.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_view,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_run_boundaries,
)

_WHITE_SPACE = b" \t\n\v\f\r"


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct shingle hashes, concatenated and delimited by ``offsets``."""

    values: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
    """Hash each shingle of ``width`` words. Shorter, non-blank texts yield a single shingle.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    word_hashes, word_offsets = _hash_words(*byte_view(pc.ascii_lower(texts)))
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = word_offsets[:-1] + width * np.arange(len(n_words))
    padded = np.zeros(len(word_hashes) + width * len(n_words), np.uint64)
    padded[concat_ranges(starts, n_words)] = word_hashes
    hashes = padded
    for shift in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + np.roll(padded, -shift)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    hashes = mix64(hashes[concat_ranges(starts, n_shingles)])

    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    bounds = find_run_boundaries(lengths_to_run_ids(n_shingles), hashes)
    return ShingleSets(hashes[bounds[:-1]], np.searchsorted(bounds, offsets))


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes and the offsets that delimit each text's words."""
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(_WHITE_SPACE)] = False
    # Insert a space before each text and after the last so every word is bounded by whitespace.
    data = np.insert(data, offsets, ord(" "))
    word_bounds = find_run_boundaries(is_word_byte.take(data))[1:-1]
    starts, ends = word_bounds[::2], word_bounds[1::2]

    n_chunks = (ends - starts + 7) // 8
    chunk_offsets = lengths_to_offsets(n_chunks)
    chunk_starts = (starts - 8 * chunk_offsets[:-1]).repeat(n_chunks) + 8 * np.arange(
        chunk_offsets[-1]
    )
    remaining_bytes = (ends.repeat(n_chunks) - chunk_starts).astype(np.uint64)
    chunks = sliding_uint64(data)[chunk_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    prefix_sums = np.append(
        np.uint64(0), mix64(mix64(chunks) + remaining_bytes * GOLDEN_RATIO_64).cumsum()
    )
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return np.diff(prefix_sums[chunk_offsets]), word_offsets
