"""Group near-duplicate documents using an exact self-join on the Jaccard similarity of shingles.

1. For each shingle in the prefixes of several sets, select a leader: the set with the fewest
   rarer shingles, which in a cluster of edited copies is the one closest to the original. Assign
   each set to the group of each of its shingles' leaders, so any two similar sets share a group.
2. In a first tiled pass, compare each leader with its group. This takes linear time and connects
   nearly all members of a duplicate cluster, regardless of its size.
3. In a second pass, compare members outside their group's largest component with the whole group.
   Skipped pairs are already connected, so the components match those of an all-pairs comparison.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfold.llm.components import connected_components
from claimfold.llm.documents import (
    DOC_ID,
    DOC_KEY,
    ROW_TEXT,
    TEXT,
    pack_rows,
    text_or_empty,
    unpack_with_results,
)
from claimfold.llm.shingle_prefixes import build_shingle_profiles
from claimfold.llm.staging import LOAD, Staging, salted_join
from claimfold.llm.tiles import SET_KEY, find_component_links
from claimfold.storage import materialize


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    tile_shingles: int = 2**15,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the connected component.

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words; a shorter
    document forms a single shingle. Words are split on ASCII whitespace with A to Z lowercased,
    and shingles are compared by 64-bit hash. Two documents match if their Jaccard similarity is
    at least ``threshold``. Text that is null or has no words matches nothing. Texts that share an
    id share a component, and rows with a null id get a null component.

    Args:
        tile_shingles: Approximate number of shingles per side of a tile. Does not affect results.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    packed_docs = pack_rows(docs)
    texts = packed_docs.select(*DOC_KEY, text_or_empty(ROW_TEXT).alias(TEXT))
    with Staging(docs.sparkSession) as staging:
        profiles = staging.table(
            build_shingle_profiles(texts, shingle_words, exact_threshold)
        )
        roots = _components(profiles, exact_threshold, tile_shingles, staging)
        sizes = profiles.select(*DOC_KEY, "size").join(
            roots, F.col(DOC_ID) == F.col("node"), "left"
        )
        assignments = sizes.select(
            F.struct(*DOC_KEY).alias("key"), "size", "root"
        ).distinct()
        assignments = materialize(assignments)
    results = F.struct(
        F.col("size").alias("n_shingles"),
        F.coalesce("root", DOC_ID).alias("component_id"),
    )
    return unpack_with_results(
        packed_docs.join(assignments, F.struct(*DOC_KEY) == F.col("key"), "left"),
        results,
    )


def _components(
    profiles: DataFrame, threshold: Fraction, tile_shingles: int, staging: Staging
) -> DataFrame:
    """Return ``(node, root)`` for every document transitively connected to one with a lower id."""
    candidates = profiles.filter(F.col(DOC_ID).isNotNull() & (F.size("prefix") > 0))
    # Deduplicate identical sets so that only one representative of each is compared.
    representatives = candidates.groupBy("digest").agg(
        F.min(DOC_ID).alias("first"), F.count("*").alias(LOAD)
    )
    representatives = staging.table(representatives)
    duplicates = salted_join(
        candidates.select(*SET_KEY), representatives, ["digest"], F.hash(DOC_ID)
    )
    shingle_sets = candidates.join(
        representatives.select(F.col("first").alias(DOC_ID), "digest"), SET_KEY
    )
    shingle_sets = staging.table(shingle_sets.dropDuplicates(SET_KEY))
    members = staging.table(_assign_groups(shingle_sets, threshold, staging))

    def find_edges(build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
        tagged_sides = [
            side.select(
                "group",
                *SET_KEY,
                "size",
                "component",
                F.lit(is_probe).alias("is_visitor"),
            )
            for side, is_probe in ((build_side, False), (probe_side, True))
        ]
        return find_component_links(
            DataFrame.union(*tagged_sides),
            shingle_sets,
            threshold,
            tile_shingles,
            staging,
        )

    singletons = members.withColumn("component", F.col(DOC_ID))
    leader_edges = find_edges(
        singletons.filter("digest != group"), singletons.filter("digest = group")
    )
    roots = connected_components(
        leader_edges.union(duplicates.select(DOC_ID, "first")), staging
    )

    mixed_members = staging.table(_find_mixed_groups(members, roots, staging))
    if mixed_members.isEmpty():
        return roots
    remaining_edges = find_edges(
        mixed_members, mixed_members.filter("component != largest")
    )
    return connected_components(roots.union(remaining_edges), staging)


def _assign_groups(
    shingle_sets: DataFrame, threshold: Fraction, staging: Staging
) -> DataFrame:
    """Return one row per set and ``group`` it belongs to, identified by the leader's digest."""
    postings = shingle_sets.select(
        *SET_KEY, "size", "n_unique", F.posexplode("prefix").alias("no", "shingle")
    )
    n_rarer = F.col("n_unique") + F.col("no")
    # The overlap of two similar sets is at least 2t / (1 + t) of the smaller (Xiao et al., 2008),
    # so their first common shingle must fall within an even shorter prefix of the smaller set.
    prefix_ratio = (1 - threshold) / (1 + threshold)
    in_short_prefix = (
        n_rarer * prefix_ratio.denominator <= F.col("size") * prefix_ratio.numerator
    )
    leader_rank = F.shiftleft(n_rarer, 32) + F.shiftrightunsigned("digest", 32)
    shingles = postings.groupBy("shingle").agg(
        F.min_by("digest", leader_rank).alias("group"),
        F.count("*").alias(LOAD),
        F.bool_or(in_short_prefix).alias("is_early"),
    )
    leaders = staging.table(
        shingles.filter(f"is_early AND {LOAD} > 1").drop("is_early")
    )
    joined = salted_join(postings, leaders, ["shingle"], F.hash("digest"))
    return joined.select("group", *SET_KEY, "size").distinct()


def _find_mixed_groups(
    members: DataFrame, roots: DataFrame, staging: Staging
) -> DataFrame:
    """Return members of multi-component groups, with ``component`` and the group's ``largest``."""
    assignments = members.join(roots, F.col(DOC_ID) == F.col("node"), "left")
    assignments = assignments.select(
        *members.columns, F.coalesce("root", DOC_ID).alias("component")
    )
    groups = (
        assignments.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.sum("count").alias(LOAD),
            F.count("*").alias("n_components"),
        )
    )
    mixed_groups = staging.table(groups.filter("n_components > 1"))
    return salted_join(assignments, mixed_groups, ["group"], F.hash("digest")).drop(
        LOAD, "n_components"
    )
