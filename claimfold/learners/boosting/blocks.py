"""Cached blocks of binned training rows, and the scans that aggregate histograms from them.

Training scans the same rows hundreds of times with a different function each time. Storing them
in an RDD avoids query planning and row-to-array conversion on every scan. Tasks are stateless,
so a lost block can be recomputed from its lineage.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from operator import add
from pickle import dumps, loads
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfold.functions.columns import lookup_by_key
from claimfold.functions.randomness import uniform
from claimfold.learners.binning import from_binary, group_rows_by_fold, to_binary
from claimfold.learners.boosting.histograms import (
    BinRouter,
    HistogramAccumulator,
    BinLayout,
)
from claimfold.learners.boosting.settings import BoostingSettings
from claimfold.learners.boosting.trees import Path, Tree, to_probability
from claimfold.operators.parcels import rebatch, deserialize
from claimfold.schema import FOLD, LABEL
from claimfold.session import prepare_worker
from claimfold.storage import materialize

ROW_HASH = "_row_hash"
# A row hash has one bit fewer than a bag multiplier, so their product fits in a signed int64.
BAG_BITS = 32

_CODED_SCHEMA = f"{FOLD} int, {ROW_HASH} bigint, {LABEL} int, codes binary"
_BLOCK_ROWS = 2**17
_MIN_PARTITION_ROWS = 4_000
_MAX_PARTITION_ROWS = 4_000_000
# Maximum number of partial sums per model merged by one reducer or by the driver.
_FAN_IN = 32
# Refresh the cached margins once scans have applied this many trees per fold on top of them.
_TREES_PER_REFRESH = 256
# Fixed overhead dominates refresh cost in short tasks, so long tasks refresh a few times as often.
_SHORT_TASK_ROWS = 60_000
_MAX_REFRESH_SPEEDUP = 5
_REFRESHES_PER_CHECKPOINT = 16
_REMEMBERED_NODES = 256


class ModelKey(NamedTuple):
    """Identifies one of the models that are trained together."""

    fold: int
    settings: BoostingSettings


# A bag multiplier and the path from the root to a tree node.
Node = tuple[int, Path]


def row_hash(key: str) -> Column:
    """Return the hash of the row key that determines bag membership."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - BAG_BITS + 1).alias(ROW_HASH)


def is_in_bag[T: (np.ndarray, Column)](row_hashes: T, bag: int, fraction: float) -> T:
    """Return the in-bag mask, using multiplicative hashing with ``bag`` as the odd multiplier."""
    threshold = math.ceil(fraction * 2**BAG_BITS)
    if isinstance(row_hashes, np.ndarray):
        # uint32 multiplication wraps around, which computes the modulo without a division.
        return row_hashes.astype(np.uint32, copy=False) * np.uint32(bag) < threshold
    return row_hashes * bag % 2**BAG_BITS < threshold


@dataclass(frozen=True, eq=False)
class Block:
    """A batch of one fold's rows, with bin codes per bin limit and margins (log odds) per model."""

    fold: int
    row_hashes: np.ndarray
    labels: np.ndarray
    codes: Mapping[int | None, np.ndarray]
    margins: Mapping[ModelKey, np.ndarray]


class RowSelection(NamedTuple):
    """Selected rows grouped by node: their indices, per-node counts, bin codes and router."""

    rows: np.ndarray
    sizes: list[int]
    codes: np.ndarray
    router: BinRouter


class NodeRowIndex:
    """Looks up a block's rows by bag and node, caching the results for reuse across models."""

    def __init__(
        self, block: Block, layout: BinLayout, max_bins: int | None, row_share: float
    ) -> None:
        self._row_hashes = block.row_hashes
        self._row_share = row_share
        self._layout = layout
        self._codes = block.codes[max_bins]
        self.router = BinRouter(layout, self._codes)
        self._masks: dict[Node, np.ndarray] = {}
        self._last: tuple[Sequence[Node], RowSelection | None] = (), None

    def pick(self, nodes: Sequence[Node]) -> RowSelection:
        """Select the rows that belong to the given nodes."""
        if nodes != self._last[0]:
            rows_by_node = [np.flatnonzero(self._mask(*node)) for node in nodes]
            rows = np.concatenate(rows_by_node)
            sizes = list(map(len, rows_by_node))
            codes = self._codes
            if sizes != [len(codes)]:
                codes = codes.T.take(rows, axis=1).T
            self._last = nodes, RowSelection(
                rows, sizes, codes, BinRouter(self._layout, codes)
            )
        return self._last[1]

    def _mask(self, bag: int, path: Path) -> np.ndarray:
        """Return a boolean mask of the in-bag rows that reach the node."""
        if (bag, path) not in self._masks:
            if path:
                split, is_left = path[-1]
                parent_mask = self._mask(bag, path[:-1])
                goes_left = self.router.goes_left(split)
                mask = parent_mask & goes_left if is_left else parent_mask > goes_left
            else:
                mask = is_in_bag(self._row_hashes, bag, self._row_share)
            self._masks[bag, path] = mask
        return self._masks[bag, path]


class BlockView:
    """A per-model view of a block that applies the trees not yet in its cached margins."""

    def __init__(
        self,
        block: Block,
        key: ModelKey,
        layout: BinLayout,
        trees: Sequence[Tree],
        index_factory: Callable[..., NodeRowIndex] = NodeRowIndex,
    ) -> None:
        self._block = block
        self._settings = key.settings
        self.layout = layout
        self._rows = index_factory(
            block, layout, key.settings.max_bins, key.settings.row_share
        )
        self._trees = trees
        self._cached_margins = np.broadcast_to(
            block.margins.get(key, 0.0), len(block.labels)
        )

    @property
    def margins(self) -> np.ndarray:
        """The current log odds of all rows."""
        return self._rows.router.margins(self._trees, self._cached_margins)

    def derivatives(self, selection: RowSelection) -> np.ndarray:
        """Return each selected row's weighted log loss gradient (real) and hessian (imaginary)."""
        margins = selection.router.margins(
            self._trees, self._cached_margins.take(selection.rows)
        )
        labels = self._block.labels.take(selection.rows)
        probabilities = to_probability(margins)
        grad_hess = np.empty(len(labels), complex)
        np.subtract(probabilities, labels, out=grad_hess.real)
        np.multiply(probabilities, 1 - probabilities, out=grad_hess.imag)
        if self._settings.claim_weight != 1:
            grad_hess[np.flatnonzero(labels)] *= self._settings.claim_weight
        return grad_hess

    def histograms(self, nodes: Sequence[Node]) -> np.ndarray:
        """Return this block's partial histogram for each node."""
        return self.layout.by_bin(self.added(None, nodes, len(nodes)))

    def added(
        self, acc: HistogramAccumulator | None, nodes: Sequence[Node], n_counted: int
    ) -> HistogramAccumulator:
        """Add this block's rows to ``acc``, creating it if None; see :meth:`BinLayout.empty_sums`."""
        if acc is None:
            acc = self.layout.empty_sums(
                len(nodes), n_counted * self._settings.needs_row_counts
            )
        selection = self._rows.pick(nodes)
        acc.add(selection.codes, selection.sizes, self.derivatives(selection))
        return acc


class RowCountCache:
    """LRU cache of a model's per-node row counts, which, unlike gradients, new trees don't change."""

    def __init__(self) -> None:
        self._known: dict[Node, np.ndarray] = {}

    def plan(self, nodes: Sequence[Node]) -> tuple[list[Node], int]:
        """Return the deduplicated nodes with cache misses first, and the number of misses."""
        uncached = dict.fromkeys(node for node in nodes if node not in self._known)
        return list(uncached | dict.fromkeys(nodes)), len(uncached)

    def complete(self, nodes: Sequence[Node], histograms: np.ndarray) -> np.ndarray:
        """Fill in cached row counts, update the cache and return histograms in ``nodes`` order.

        ``histograms`` must be in the order returned by :meth:`plan`.
        """
        planned_nodes, _ = self.plan(nodes)
        for node, histogram in zip(planned_nodes, histograms):
            histogram[2] = self._known.pop(node, histogram[2])
            self._known[node] = histogram[2].copy()
        active_bags = {bag for bag, _ in nodes}
        for age, node in enumerate(list(reversed(self._known))):
            if age >= _REMEMBERED_NODES or node[0] not in active_bags:
                del self._known[node]
        index_by_node = {node: index for index, node in enumerate(planned_nodes)}
        return histograms[[index_by_node[node] for node in nodes]]


# Bin layouts keyed by fold, then by bin limit.
Layouts = Mapping[int, Mapping[int | None, BinLayout]]


class BlockScanner:
    """Computes histograms for multiple models in a single scan. Use it as a context manager."""

    def __init__(
        self, levels_df: DataFrame, fold_sizes: Mapping[int, int], layouts: Layouts
    ) -> None:
        sc = levels_df.sparkSession.sparkContext
        layouts_bc = self._layouts = sc.broadcast(layouts)
        n_rows = sum(fold_sizes.values())
        n_partitions = compute_partition_count(sc, n_rows)
        self.rows_per_task = n_rows // n_partitions
        blocks_df = (
            levels_df.mapInArrow(
                lambda batches: _encode_batches(batches, layouts_bc.value),
                _CODED_SCHEMA,
            )
            .repartitionById(n_partitions, _assign_partition(fold_sizes, n_partitions))
            .sortWithinPartitions(FOLD, ROW_HASH)
            .mapInArrow(
                lambda batches: _to_blocks(batches, layouts_bc.value), "block binary"
            )
        )
        self._blocks = persist_blocks(
            materialize(blocks_df).rdd.map(lambda row: loads(row.block))
        )
        self._trees_in_margins: dict[ModelKey, int] = defaultdict(int)
        self._trees_reapplied = 0.0
        self._n_refreshes = 0
        self._counts: dict[ModelKey, RowCountCache] = defaultdict(RowCountCache)

    def __enter__(self) -> "BlockScanner":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._blocks.unpersist()
        self._layouts.unpersist()

    def scan(
        self,
        requests: Mapping[ModelKey, Sequence[Node]],
        trees: Mapping[ModelKey, Sequence[Tree]],
    ) -> dict[ModelKey, np.ndarray]:
        """Aggregate each model's node histograms over its fold, given its current trees."""
        stale_rdd = self._refresh_if_due({key: trees[key] for key in requests})
        layouts_bc = self._layouts
        model_plans = [
            (key, self._counts[key].plan(nodes), self._lacking(key, trees[key]))
            for key, nodes in requests.items()
        ]

        def aggregate_partition(partition_id: int, blocks: Iterable[Block]) -> Iterable:
            prepare_worker()
            accumulators, finalizers = {}, {}
            for block in blocks:
                make_view = _make_view_factory(block, layouts_bc.value)
                for model_id, (key, plan, pending_trees) in enumerate(model_plans):
                    if key.fold == block.fold:
                        view = make_view(key, pending_trees)
                        accumulators[model_id] = view.added(
                            accumulators.get(model_id), *plan
                        )
                        finalizers[model_id] = view.layout.by_bin
            return [
                ((model_id, partition_id), finalizers[model_id](acc))
                for model_id, acc in accumulators.items()
            ]

        totals = tree_sum_by_model(
            self._blocks.mapPartitionsWithIndex(aggregate_partition)
        )
        if stale_rdd is not None:
            stale_rdd.unpersist()
        return {
            key: self._counts[key].complete(nodes, totals[model_id])
            for model_id, (key, nodes) in enumerate(requests.items())
        }

    def _lacking(self, key: ModelKey, trees: Sequence[Tree]) -> Sequence[Tree]:
        return trees[self._trees_in_margins[key] :]

    def _refresh_if_due(self, trees: Mapping[ModelKey, Sequence[Tree]]) -> RDD | None:
        """Lazily refresh the cached margins if due, returning the stale RDD, or None if not due."""
        pending_trees = {
            key: self._lacking(key, model_trees) for key, model_trees in trees.items()
        }
        self._trees_reapplied += sum(map(len, pending_trees.values())) / len(
            {key.fold for key in trees}
        )
        speedup = min(1 + self.rows_per_task / _SHORT_TASK_ROWS, _MAX_REFRESH_SPEEDUP)
        if self._trees_reapplied * speedup < _TREES_PER_REFRESH:
            return None
        layouts_bc = self._layouts

        def update_margins(block: Block) -> Block:
            make_view = _make_view_factory(block, layouts_bc.value)
            margins = {
                key: make_view(key, model_trees).margins
                for key, model_trees in pending_trees.items()
                if key.fold == block.fold
            }
            return replace(block, margins={**block.margins, **margins})

        stale_rdd, self._blocks = self._blocks, persist_blocks(
            self._blocks.map(update_margins)
        )
        self._trees_in_margins.update(
            {key: len(model_trees) for key, model_trees in trees.items()}
        )
        self._trees_reapplied = 0.0
        self._n_refreshes += 1
        if self._n_refreshes % _REFRESHES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()
        return stale_rdd


def _assign_partition(fold_sizes: Mapping[int, int], n_partitions: int) -> Column:
    """Map folds to contiguous ranges of equal-sized partitions, so each task handles few models."""
    bounds = (
        np.cumsum([0, *fold_sizes.values()]) * n_partitions / sum(fold_sizes.values())
    )
    start = lookup_by_key(dict(zip(fold_sizes, bounds)), FOLD)
    width = lookup_by_key(dict(zip(fold_sizes, np.diff(bounds))), FOLD)
    return (start + width * uniform(ROW_HASH, "partition")).cast("int")


def _encode_batches(
    batches: Iterable[pa.RecordBatch], layouts: Layouts
) -> Iterator[pa.RecordBatch]:
    """Encode serialized level blocks as bin codes, emitting each row once per fold that uses it."""
    prepare_worker()
    for block in (block for batch in batches for _, block in deserialize(batch)):
        for fold, rows in block.members():
            packed = [
                layout.pack_bins(block.binned(rows, layout.bins))
                for layout in layouts[fold].values()
            ]
            columns = {
                name: block.others[name].take(rows) for name in (ROW_HASH, LABEL)
            }
            folds = np.full(len(rows), fold, np.int32)
            yield pa.record_batch(
                {FOLD: folds, **columns, "codes": to_binary(np.hstack(packed))}
            )


def _to_blocks(
    batches: Iterable[pa.RecordBatch], layouts: Layouts
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _BLOCK_ROWS):
        row_hashes = batch[ROW_HASH].to_numpy().astype(np.uint32)
        labels = batch[LABEL].to_numpy() == 1
        for fold, rows in group_rows_by_fold(batch[FOLD]):
            packed = from_binary(batch["codes"].take(rows))
            codes = {}
            for max_bins, layout in layouts[fold].items():
                codes[max_bins], packed = layout.unpack(packed)
            block = Block(fold, row_hashes[rows], labels[rows], codes, {})
            yield pa.record_batch({"block": [dumps(block)]})


def _make_view_factory(
    block: Block, layouts: Layouts
) -> Callable[[ModelKey, Sequence[Tree]], BlockView]:
    """Return a factory for block views that share cached :class:`NodeRowIndex` instances."""
    fold_layouts = layouts[block.fold]
    index_factory = cache(NodeRowIndex)
    return lambda key, trees: BlockView(
        block, key, fold_layouts[key.settings.max_bins], trees, index_factory
    )


def compute_partition_count(sc: SparkContext, n_rows: int) -> int:
    """Return a scan's partition count, capping partition size while avoiding tiny tasks."""
    n_cores = sc.defaultParallelism
    target_parallelism = min(n_cores, n_rows // _MIN_PARTITION_ROWS)
    min_partitions = math.ceil(n_rows / _MAX_PARTITION_ROWS)
    if min_partitions > n_cores:
        # Round up to a multiple of the core count: a partial task wave takes as long as a full one.
        return math.ceil(min_partitions / n_cores) * n_cores
    return max(min_partitions, target_parallelism, 2)


def persist_blocks(blocks_rdd: RDD) -> RDD:
    """Persist blocks in memory to avoid decompression on each scan, spilling to disk if needed."""
    return blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def tree_sum_by_model(sums_rdd: RDD) -> dict[int, np.ndarray]:
    """Sum ``((model, partition), array)`` by model, tree-reducing so few arrays reach the driver."""
    while (n_partitions := sums_rdd.getNumPartitions()) > _FAN_IN:
        rekeyed_rdd = sums_rdd.map(lambda kv: ((kv[0][0], kv[0][1] // _FAN_IN), kv[1]))
        sums_rdd = rekeyed_rdd.reduceByKey(
            add, math.ceil(n_partitions / _FAN_IN), lambda key: key[1]
        )
    totals = {}
    for (model_id, _), partial_sum in sums_rdd.collect():
        totals[model_id] = (
            totals[model_id] + partial_sum if model_id in totals else partial_sum
        )
    return totals
