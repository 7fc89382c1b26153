"""Test suffix arrays against naive sorting, and substring deduplication against brute force."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimfold.llm import minimizers
from claimfold.llm.arrays import byte_view
from claimfold.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from claimfold.llm.suffix_dedup import remove_repeated_strings
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    check_passthrough_and_collect,
    generate_text,
    add_conflicting_columns,
)

PARTS = st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff", b"abaab" * 5])
REPETITIVE_BYTES = st.lists(PARTS, max_size=60).map(b"".join)


@settings(deadline=None, database=None, max_examples=300)
@given(st.one_of(REPETITIVE_BYTES, st.binary()).filter(len))
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(expected, expected[1:])
    ]
    assert compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == [
        0,
        *expected_lcp,
    ]


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=4), st.integers(1, 12))
def test_identical_windows_share_anchor_and_repeats_are_flagged(texts, anchor_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(minimizers, "_WINDOWS_AT_ONCE", 7)
        runs = minimizers.find_anchor_runs(
            *byte_view(pa.array(texts)), 12, anchor_bytes
        )
    anchors, positions = {}, []
    for text_index, start, n_windows, anchor, anchor_repeats in zip(*runs):
        windows = [
            texts[text_index][offset : offset + 12]
            for offset in range(start, start + n_windows)
        ]
        positions += [
            (text_index, offset) for offset in range(start, start + n_windows)
        ]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert anchor_repeats or len(set(windows)) == len(windows)
    assert positions == [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 11)
    ]


def assert_equal_to_brute_force(rows, texts, window_size):
    expected = brute_force.deduplicate_substrings(texts, window_size)
    for row in rows:
        n_bytes = len((row.text or "").encode())
        kept_bytes, spans = expected.get(row.doc_id, ((row.text or "").encode(), []))
        assert (row.kept_bytes, row.removed_spans) == (kept_bytes, spans), row.doc_id
        assert (row.n_bytes, row.n_removed) == (n_bytes, n_bytes - len(kept_bytes))


def test_handles_duplicates_shared_passages_periodic_text_and_edge_cases(documents):
    passage = generate_text("passage", 40, "cc")
    long_text = generate_text("long", 40_000)
    texts = {
        **dict(enumerate(EDGE_CASE_TEXTS, 100)),
        -5: f"{generate_text(1, 30)} {passage} {generate_text(2, 30)}",
        1: passage,
        2: f"{passage[:60]}#{passage[61:]} {passage}",
        3: "a" * 101,
        4: "a" * 99,
        5: "xy" * 70_000,
        6: long_text + long_text[50_000:190_000],
        7: long_text[60_000:70_000],
        # Both halves are shorter than one window, and windows do not span documents.
        8: long_text[:60],
        9: long_text[60:120],
    }
    docs = documents([*texts.items(), (-5, texts[-5]), (1, passage), (None, passage)])
    rows = check_passthrough_and_collect(
        remove_repeated_strings(add_conflicting_columns(docs, "n_removed"))
    )
    assert len(rows) == len(texts) + 3
    assert_equal_to_brute_force(rows, texts, 100)


def test_sharding_hot_substrings_does_not_change_result(documents, many_slices):
    base = generate_text("base", 30)
    partial_window = "nearly a whole window!!"
    texts = {
        i: [
            base,
            apply_random_edits(base, 2, i),
            f"{generate_text(i, 4)}{i}{partial_window}{i}{generate_text(-i, 4)}",
        ][i % 3]
        for i in range(240)
    }
    rows = remove_repeated_strings(
        documents(texts), window=24, shard_bytes=300
    ).collect()
    assert len(rows) == 240
    assert_equal_to_brute_force(rows, texts, 24)


def test_handles_empty_input(documents):
    assert remove_repeated_strings(documents({})).collect() == []
