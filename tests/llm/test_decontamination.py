"""Test SimHash and candidate search against brute force, and detection of injected benchmark items."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimfold.llm import simhash
from claimfold.llm.decontamination import (
    ContaminationSettings,
    find_candidate_positions,
    detect_contamination,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    check_passthrough_and_collect,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture
def benchmark(spark):
    return lambda items: spark.createDataFrame(
        list(items), "item_id long, text string"
    ).coalesce(1)


def test_fingerprint_matches_bitwise_majority_vote(spark):
    features = np.random.default_rng(0).integers(-(2**63), 2**63, 80)
    windows = [
        (features.tolist(), start, size)
        for start in (0, 17)
        for size in range(1, 64, 2)
    ]
    df = spark.createDataFrame(
        windows, "features array<long>, start int, size int"
    ).coalesce(1)
    for start, size, fingerprint in simhash.with_fingerprint(
        df, ["start", "size"]
    ).collect():
        votes = np.unpackbits(features[start : start + size].view(np.uint8)).reshape(
            size, 64
        )
        assert (
            fingerprint == np.packbits(2 * votes.sum(axis=0) > size).view(np.int64)[0]
        )


def test_adder_network_codegen_stays_below_jit_size_limit(spark, capsys):
    features = spark.range(9).selectExpr(
        "id", "transform(sequence(0, id), x -> x) AS features"
    )
    windows = features.selectExpr(
        "*", "1 AS size", "explode(sequence(0, int(id))) AS start"
    )
    simhash.with_fingerprint(windows, ["id", "size", "start"]).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_block_keys_match_all_fingerprints_within_hamming_radius(spark, radius):
    rng, pairs = random.Random(radius), []
    for _ in range(500):
        fingerprint = rng.getrandbits(64)
        neighbour = fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        pairs.append((fingerprint - 2**63, neighbour - 2**63))
    key_cols = (simhash.block_keys(F.col(name), F.lit(17)) for name in "ab")
    flip_masks = set(simhash.block_flip_masks(radius))
    df = spark.createDataFrame(pairs, "a long, b long").coalesce(1)
    for left_keys, right_keys in df.select(*key_cols).collect():
        assert any(
            left ^ right in flip_masks for left, right in zip(left_keys, right_keys)
        )


def test_detects_exact_matches_at_any_length_and_offset(documents, benchmark):
    items = {
        n_words: generate_text(f"item {n_words}", n_words, "bb")
        for n_words in [*range(5, 80), 300]
    }
    texts = {
        100 * n_words
        + offset: f"{generate_text(offset, offset)} {item} {generate_text(n_words, offset % 3)}"
        for n_words, item in items.items()
        for offset in range(12)
    }
    clean_texts = {-i: generate_text(f"clean {i}", 200, "bb") for i in range(1, 100)}
    # A low row limit forces the index to be split into several blocks.
    settings = ContaminationSettings(max_index_rows=60_000)
    rows = detect_contamination(
        documents(texts | clean_texts), benchmark(items.items()), settings
    ).collect()
    assert len(rows) == len(texts) + len(clean_texts)
    for row in rows:
        expected = (False, [], 0) if row.doc_id < 0 else (True, [row.doc_id // 100], 1)
        assert (row.contaminated, row.item_ids, row.similarity) == expected


def test_single_matching_window_yields_candidate_at_any_offset(spark, documents):
    # The first 64 words of a 75-word item form exactly one window.
    words = generate_text("item", 75).replace(".", "").split()
    items = spark.createDataFrame(
        [(1, words)], "item long, words array<string>"
    ).coalesce(1)
    docs = documents(
        {offset: " ".join(["pad"] * offset + words[:64]) for offset in range(13)}
    )
    candidates = find_candidate_positions(
        docs.withColumn("variant", F.lit(0)), items, ContaminationSettings(radius=0)
    )
    offsets = {
        row.doc_id for row in candidates.collect() if (1, 75, row.doc_id) in row.places
    }
    assert offsets == set(range(13))


def test_detects_all_near_duplicates_meeting_threshold(documents, benchmark):
    # The benchmark items and their edited copies are synthetic.
    items = {
        size: " ".join(f"w{size}x{i}" for i in range(size)) for size in (24, 30, 47, 75)
    }
    texts, expected = {}, {}
    for size, item in items.items():
        shingles = brute_force.build_shingle_set(item)
        for doc_id in range(1000 * size, 1000 * size + 150):
            texts[doc_id] = (
                f"{'pad ' * (doc_id % 13)}{apply_random_edits(item, 1 + doc_id % 3, doc_id)} the end"
            )
            containment = len(
                shingles & brute_force.build_shingle_set(texts[doc_id])
            ) / len(shingles)
            if containment >= 0.75:
                expected[doc_id] = [size], pytest.approx(containment)
    rows = (
        detect_contamination(documents(texts), benchmark(items.items()))
        .filter("contaminated")
        .collect()
    )
    assert 0 < len(expected) < len(texts)
    assert {row.doc_id: (row.item_ids, row.similarity) for row in rows} == expected


def test_handles_edits_casing_shared_prefixes_and_edge_cases(documents, benchmark):
    words = generate_text("item", 54).replace(".", "").split()
    shared_prefix = generate_text("instructions", 40)
    items = [
        (1, " ".join(words)),
        (1, " ".join(words)),
        (2, None),
        (3, "too short"),
        (None, generate_text(9, 9)),
    ]
    items += [
        (item_id, f"{shared_prefix} {generate_text(item_id, 10)}")
        for item_id in range(10, 30)
    ]
    texts = {
        **dict(enumerate(EDGE_CASE_TEXTS, 100)),
        1: ",\n".join(words).upper(),
        2: " ".join([*words[:8], "changed", *words[9:]]),
        3: " ".join([*words[:8], "inserted", *words[8:]]),
        4: " ".join(words[:27] + generate_text(4, 27).split()),
        5: " ".join(reversed(words)),
        6: f"{shared_prefix} {generate_text('another question', 10)} too short",
        7: f"{generate_text(7, 100_000, 'cc')} {items[0][1]} {items[5][1]}",
        8: generate_text(9, 9),
    }
    docs = documents([*texts.items(), (1, texts[1]), (None, texts[1])])
    rows = check_passthrough_and_collect(
        detect_contamination(
            add_conflicting_columns(docs, "similarity"), benchmark(items)
        )
    )
    assert len(rows) == len(texts) + 2
    matches = [
        (row.doc_id, row.item_ids, row.similarity) for row in rows if row.contaminated
    ]
    assert sorted(matches) == [
        (1, [1], 1),
        (1, [1], 1),
        (2, [1], 45 / 50),
        (3, [1], 46 / 50),
        (7, [1, 10], 1),
        (8, [None], 1),
    ]


def test_handles_empty_inputs(documents, benchmark):
    assert (
        detect_contamination(
            documents({}), benchmark([(1, generate_text(1, 20))])
        ).collect()
        == []
    )
    assert (
        not detect_contamination(documents({1: generate_text(1, 20)}), benchmark([]))
        .first()
        .contaminated
    )
