"""Suffix array and longest common prefix (LCP) array construction for a single shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, 2009), and LCPs use the permuted LCP array of
Kärkkäinen, Manzini and Puglisi (2009). Each text ends in an implicit sentinel that sorts first.
"""

import math

import numpy as np

from claimfold.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
    run_sums,
)

_EMPTY = -1
_WORDS_PER_COMPARISON_BATCH = 2**16


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of an array of small unsigned integers."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & np.append(False, ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms).astype(np.int32)
    sa = _induced_sort(
        text, is_s_type, lms_starts[text[lms_starts].argsort(kind="stable")]
    )
    if len(lms_starts) < 2:
        return sa

    sorted_lms = sa[is_lms[sa]]
    ranks = _rank_lms_substrings(text, lms_starts, sorted_lms)
    if int(ranks.max()) + 1 < len(ranks):
        sorted_lms = lms_starts[build_suffix_array(ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def compute_permuted_lcp(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in suffix array ``sa``, in text order.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous text
    position. Only the remaining (irreducible) pairs are compared, eight bytes at a time.
    """
    size = len(text)
    previous = np.empty(size, np.int64)
    previous[sa] = np.append(size, sa[:-1])
    is_reducible = (np.diff(previous) == 1) & (
        text[:-1] == text.take(previous[:-1], mode="clip")
    )
    active = np.flatnonzero(np.append(True, ~is_reducible))

    words = sliding_uint64(text)
    match_ends = np.zeros(size, np.int64)
    n_matched = 0
    while len(active):
        n_words = max(
            1, min(_WORDS_PER_COMPARISON_BATCH // len(active), n_matched // 8)
        )
        offsets = n_matched + 8 * np.arange(n_words)
        left, right = (
            words[(pos[:, None] + offsets).clip(max=size)]
            for pos in (active, previous[active])
        )
        first_mismatch = (left != right).argmax(axis=1)
        diff_bits = (left ^ right)[np.arange(len(active)), first_mismatch]
        n_equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        n_matched += 8 * n_words
        lcp = np.where(diff_bits, offsets[first_mismatch] + n_equal_bytes, n_matched)
        max_lcp = size - np.maximum(active, previous[active])
        match_ends[active] = active + np.minimum(lcp, max_lcp)
        active = active[(diff_bits == 0) & (n_matched < max_lcp)]
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols has one type."""
    bounds = find_run_boundaries(text)
    symbols = text[bounds[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), np.diff(bounds))


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    pos_to_lms_idx = np.empty(len(text), np.int32)
    pos_to_lms_idx[lms_starts] = np.arange(len(lms_starts))
    lms_indices = pos_to_lms_idx[sorted_lms]
    # The last substring includes the sentinel, so give it a length that matches no other.
    lengths = np.append(np.diff(lms_starts) + 1, 0)[lms_indices]
    same_len = np.flatnonzero(lengths[:-1] == lengths[1:])
    left, right = (
        text[concat_ranges(sorted_lms[same_len + i], lengths[same_len])] for i in (0, 1)
    )
    is_new_rank = np.ones(len(lms_starts) - 1, bool)
    is_new_rank[same_len] = (
        run_sums(left != right, lengths_to_offsets(lengths[same_len])) > 0
    )
    ranks = np.empty(len(lms_starts), np.min_scalar_type(np.count_nonzero(is_new_rank)))
    ranks[lms_indices] = lengths_to_offsets(is_new_rank)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from sorted LMS suffixes, then S-type from L-type."""
    starts = lengths_to_offsets(np.bincount(text)).astype(np.int32)
    n_l_type = np.bincount(text[~is_s_type], minlength=len(starts) - 1)
    l_type_slots = concat_ranges(starts[:-1], n_l_type)

    # Suffix 0 has no predecessor and is skipped by the scan, so 0 also marks unused slots.
    partial_sa = np.zeros(len(text), np.int32)
    partial_sa[l_type_slots] = _EMPTY
    partial_sa[
        concat_ranges(
            starts[:-1] + n_l_type,
            np.bincount(text[sorted_lms], minlength=len(n_l_type)),
        )
    ] = sorted_lms
    heads = starts[:-1].copy()
    partial_sa[heads[text[-1]]] = len(text) - 1
    heads[text[-1]] += 1
    _scan(partial_sa, text, np.append(False, ~is_s_type[:-1]), heads)

    sa = np.full(len(text), _EMPTY, np.int32)
    sa[l_type_slots] = partial_sa[l_type_slots]
    _scan(sa[::-1], text, np.append(False, is_s_type[:-1]), len(text) - starts[1:])
    return sa


def _scan(
    slots: np.ndarray, text: np.ndarray, is_inducing: np.ndarray, heads: np.ndarray
) -> None:
    """Scan the slots once, appending the predecessor of each inducing suffix to its bucket.

    All slots before the next empty one are final, so they are processed as one vectorized block.
    """
    cursor, block_size = 0, math.isqrt(len(slots))
    indices = np.arange(len(slots), dtype=np.int32)
    while cursor < len(slots):
        block = slots[cursor : cursor + block_size]
        min_idx = block.argmin()
        if block[min_idx] == _EMPTY:
            block = block[:min_idx]
        cursor = cursor + len(block)
        block_size = max(2 * len(block), block_size * 3 // 4)
        induced = block.compress(is_inducing.take(block)) - 1
        symbols = text.take(induced)
        bucket_order = symbols.argsort(kind="stable")
        symbols = symbols.take(bucket_order)
        targets = (
            heads.take(symbols)
            + indices[: len(symbols)]
            - symbols.searchsorted(symbols)
        )
        slots[targets] = induced.take(bucket_order)
        heads[symbols] = targets + 1
