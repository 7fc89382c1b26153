"""Tiled similarity join of shingle sets, with size bands and a bitmap filter (Sandes et al., 2020).

Sets of very different sizes cannot be similar, so each group of sets is partitioned into size
bands. Each band is split into slices of bounded shingle count, and a tile compares one build-side
(``resident``) slice with one probe-side (``visitor``) slice. Within a tile, every set is hashed to
a bitmap. Each bit that differs between two bitmaps implies a shingle found in only one of the sets,
which gives an upper bound on their overlap. The exact intersection of the sorted arrays is computed
only for pairs that pass this filter and are not already in the same component.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfold.llm.components import LINK_SCHEMA, UnionFind
from claimfold.llm.documents import DOC_ID
from claimfold.llm.staging import LOAD, Staging, salted_join

SET_KEY = [DOC_ID, "digest"]

_TILE_KEY = ["group", "band", "resident_slice", "visitor_slice"]
_MAX_SLICE_SETS = 64
_BITS_PER_SHINGLE = 4
_MIN_BAND_RATIO = 1.1
_MAX_CACHED_LINKS = 2**18


class GroupMember(NamedTuple):
    """A set's current component id, its size, and the shingles it shares with other sets."""

    component: int
    size: int
    shared: np.ndarray


def find_component_links(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    tile_shingles: int,
    staging: Staging,
) -> DataFrame:
    """Compare the probe-side and build-side sets of each group and return links between components.

    ``members`` has the columns ``group``, ``size``, ``component``, ``is_visitor`` and the set key.
    The links give the same connectivity as all similar pairs, but never outnumber the components.
    """
    size = F.col("size")
    min_size = F.expr(
        f"(size * {threshold.numerator} - 1) div {threshold.denominator} + 1"
    )
    max_size = F.expr(f"size * {threshold.denominator} div {threshold.numerator}")

    def to_band(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(max(1 / threshold, _MIN_BAND_RATIO)))

    bands = F.when(
        F.col("is_visitor"), F.sequence(to_band(min_size), to_band(max_size))
    )
    assignments = members.withColumn(
        "band", F.explode(bands.otherwise(F.array(to_band(size))))
    )

    def count_slices(is_on_side: Column) -> Column:
        padded_size = F.greatest(size, F.lit(tile_shingles // _MAX_SLICE_SETS))
        total_size = F.sum(
            F.when(is_on_side, F.least(padded_size, F.lit(tile_shingles)))
        )
        return F.ceil(total_size / tile_shingles).cast("int")

    sides = {"resident": ~F.col("is_visitor"), "visitor": F.col("is_visitor")}
    band_stats = assignments.groupBy("group", "band").agg(
        F.count("*").alias(LOAD),
        *(count_slices(cond).alias(f"n_{side}") for side, cond in sides.items()),
    )
    assignments = salted_join(
        assignments,
        staging.table(band_stats.dropna()),
        ["group", "band"],
        F.hash(DOC_ID),
    )
    for side, is_on_side in sides.items():
        hashed_slice = F.array(F.pmod(F.hash("digest"), F.col(f"n_{side}")))
        slice_ids = F.when(is_on_side, hashed_slice).otherwise(
            F.sequence(F.lit(0), F.col(f"n_{side}") - 1)
        )
        assignments = assignments.withColumn(f"{side}_slice", F.explode(slice_ids))

    return (
        assignments.join(sets.select(*SET_KEY, "shared"), SET_KEY)
        .select(*_TILE_KEY, "is_visitor", *GroupMember._fields)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "is_visitor")
        .mapInArrow(lambda batches: _compare_tiles(batches, threshold), LINK_SCHEMA)
    )


class Tile:
    """The build-side sets of one tile and their bitmaps."""

    def __init__(self, members: Sequence[GroupMember], threshold: Fraction) -> None:
        self._residents = members
        self._threshold = threshold
        self._sizes = np.array([member.size for member in members])
        self._n_shared = np.array([len(member.shared) for member in members])
        self._components = np.array([member.component for member in members])
        self._n_bits = 64 * math.ceil(_BITS_PER_SHINGLE * self._sizes.max() / 64)
        self._bitmaps = np.stack([self._bitmap(member.shared) for member in members])

    def overlap_bounds(self, probe: GroupMember) -> np.ndarray:
        """Return an upper bound on the overlap between ``probe`` and each build-side set."""
        n_differing = np.bitwise_count(self._bitmaps ^ self._bitmap(probe.shared))
        return (
            self._n_shared + len(probe.shared) - n_differing.sum(axis=1, dtype=int)
        ) // 2

    def link(self, probe: GroupMember, union_find: UnionFind) -> None:
        """Connect ``probe`` to every build-side set that meets the Jaccard threshold."""
        is_candidate = self._is_enough(
            self.overlap_bounds(probe), self._sizes + probe.size
        )
        is_candidate &= self._components != union_find.find(probe.component)
        while is_candidate[idx := is_candidate.argmax()]:
            is_candidate[idx] = False
            candidate = self._residents[idx]
            if union_find.find(candidate.component) != union_find.find(probe.component):
                overlap = intersection_size(candidate.shared, probe.shared)
                if not self._is_enough(overlap, candidate.size + probe.size):
                    continue
                union_find.union(candidate.component, probe.component)
            self._components[idx] = union_find.find(probe.component)
            is_candidate &= self._components != self._components[idx]

    def _is_enough(self, overlap: np.ndarray | int, total_size: np.ndarray | int):
        union_size = total_size - overlap
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )

    def _bitmap(self, shingles: np.ndarray) -> np.ndarray:
        bits = np.zeros(self._n_bits, bool)
        bits[shingles % self._n_bits] = True
        return np.packbits(bits).view(np.uint64)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted arrays of distinct values."""
    return int(
        np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Stream through sorted tiles and yield links, holding only one tile's build side in memory."""
    union_find = UnionFind()
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, tile_rows in groupby(rows, lambda row: row[: len(_TILE_KEY)]):
        tile = None
        for is_probe, side_rows in groupby(tile_rows, lambda row: row[len(_TILE_KEY)]):
            members = (
                GroupMember(*row[-3:-1], np.frombuffer(row[-1], np.uint64))
                for row in side_rows
            )
            if not is_probe:
                tile = Tile(list(members), threshold)
            elif tile:
                for probe in members:
                    tile.link(probe, union_find)
        if len(union_find) >= _MAX_CACHED_LINKS:
            yield union_find.links()
            union_find = UnionFind()
    yield union_find.links()
