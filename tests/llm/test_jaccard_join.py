"""Test the Jaccard join, shingling, bitmap bounds and connected components against brute force."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimfold.llm.components import LINK_SCHEMA, UnionFind, connected_components
from claimfold.llm.jaccard_join import group_near_duplicates
from claimfold.llm.shingles import build_shingle_sets
from claimfold.llm.staging import Staging, salted_join
from claimfold.llm.tiles import GroupMember, Tile, intersection_size
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    check_passthrough_and_collect,
    generate_text,
    add_conflicting_columns,
)

WORDS = st.sampled_from(
    ["a", "A", "é", "É", "\0", "eight888", "a-rather-long-word", " ", "\n", "\xa0"]
)
SETS = st.sets(st.integers(0, 300), min_size=1)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(WORDS, max_size=30).map("".join), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    values, offsets = build_shingle_sets(pa.array(texts), width)
    hashed = [set(hashes.tolist()) for hashes in np.split(values, offsets[1:-1])]
    unhashed = [brute_force.build_shingle_set(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, unhashed))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@settings(deadline=None, database=None)
@given(SETS, SETS)
def test_bitmaps_give_upper_bound_on_overlap(left, right):
    members = [
        GroupMember(0, len(shingles), np.array(sorted(shingles), np.uint64))
        for shingles in (left, right)
    ]
    assert intersection_size(members[0].shared, members[1].shared) == len(left & right)
    assert Tile(members[:1], Fraction(3, 4)).overlap_bounds(members[1])[0] >= len(
        left & right
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9))))
def test_union_find_uses_smallest_member_as_root(edges):
    union_find = UnionFind()
    for edge in edges:
        union_find.union(*edge)
    expected = brute_force.find_connected_components(range(-9, 10), edges)
    assert {node: union_find.find(node) for node in expected} == expected


def test_connected_components_on_path_and_star_graphs(spark, many_slices):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((node, 2000) for node in range(1000, 2000)),
        (7, 7),
        (5000, 4000),
    ]
    with Staging(spark) as staging:
        actual = connected_components(
            spark.createDataFrame(sorted(edges), LINK_SCHEMA), staging
        )
        actual = actual.collect()
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, many_slices, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, id, 0) AS key")
    with Staging(spark) as staging:
        key_counts = staging.table(
            skewed_df.groupBy("key").agg(F.count("*").alias("load"))
        )
        joined_df = salted_join(skewed_df, key_counts, ["key"], F.hash("id"))
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().toPandas()
    assert (
        partition_sizes["count"].sum() == 30_000
        and partition_sizes["count"].max() < 7500
    )


def assert_equal_to_brute_force(rows, expected):
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == expected


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 5), (0.4, 2)])
def test_groups_clustered_and_transitive_duplicates_across_tiles(
    documents, threshold, width
):
    rng, texts = random.Random(width), []
    for base in (generate_text(i, 40 + 30 * i) for i in range(4)):
        for _ in range(60):
            texts.append(
                apply_random_edits(
                    base, rng.randrange(24 // width) * (6 - width), rng.random()
                )
            )
        for _ in range(25):
            texts.append(apply_random_edits(texts[-1], 1, rng.random()))
    texts += [
        f"{generate_text('shared', 60)} {generate_text(i % 30, i // 3)}"
        for i in range(90)
    ]
    texts = dict(zip(rng.sample(range(10**6), 630), texts + [texts[0]] * 200))
    result = group_near_duplicates(
        documents(texts), threshold, width, tile_shingles=700
    )
    expected = brute_force.find_near_duplicates(texts, Fraction(str(threshold)), width)
    assert_equal_to_brute_force(result.collect(), expected)


def test_handles_threshold_boundary_long_texts_and_edge_cases(documents):
    long_text = generate_text("long", 100_000)
    texts = {
        **dict(enumerate(EDGE_CASE_TEXTS * 2, 100)),
        -1: "a b c d e f g",
        2: "A  B\tC\nD E F G h",
        3: "i j k l m n",
        4: "i j k l m n o",
        5: "two words",
        6: "TWO WORDS",
        7: "É",
        8: "é",
        9: long_text,
        10: apply_random_edits(long_text, 500, 0),
    }
    docs = documents([*texts.items(), (6, texts[6]), (None, "two words")])
    rows = check_passthrough_and_collect(
        group_near_duplicates(add_conflicting_columns(docs, "component_id"))
    )
    expected = brute_force.find_near_duplicates(texts)
    assert len(rows) == len(texts) + 2
    assert [expected[doc_id][1] for doc_id in (2, 4, 6, 8, 10)] == [-1, 4, 5, 8, 9]
    assert_equal_to_brute_force(rows, expected | {None: (1, None)})


def test_skips_tiles_without_indexed_members(documents, many_slices):
    texts = {i: apply_random_edits(generate_text(i % 4, 150), 1, i) for i in range(16)}
    rows = group_near_duplicates(documents(texts), tile_shingles=1).collect()
    assert_equal_to_brute_force(rows, brute_force.find_near_duplicates(texts))


def test_handles_empty_input(documents):
    assert group_near_duplicates(documents({})).collect() == []
