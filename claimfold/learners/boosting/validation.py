"""Incremental validation during boosting, caching each validation row's cumulative log odds."""

from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial
from pickle import loads
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfold.functions.probability import MIN_PROBABILITY
from claimfold.learners.binning import feature_vector
from claimfold.learners.boosting.blocks import (
    ModelKey,
    tree_sum_by_model,
    persist_blocks,
)
from claimfold.learners.boosting.levels import build_level_blocks
from claimfold.learners.boosting.model import BoostedTrees
from claimfold.learners.boosting.trees import Router, Tree, to_probability
from claimfold.operators.metrics import GINI, Metric
from claimfold.schema import FOLD, LABEL
from claimfold.session import prepare_worker
from claimfold.storage import materialize

_MARGIN = "_margin"
_BLOCKS_PER_TASK = 32


class IncrementalValidator:
    """Evaluates each round of one configuration, applying only trees added since the last call."""

    def __init__(self, rows: DataFrame, metric: Metric, label_col: str) -> None:
        self._rows = rows.withColumn(_MARGIN, F.lit(0.0))
        self._metric = metric
        self._label = label_col
        self._checked: BoostedTrees | None = None

    def scores(self, new_trees: BoostedTrees) -> dict[tuple[int, int], float | None]:
        """Return scores keyed by fold and the 1-based index of each new tree."""
        if self._checked is not None:
            active_df = self._rows.filter(F.col(FOLD).isin(list(new_trees.trees)))
            margin = self._checked.log_odds(active_df, F.col(_MARGIN))
            self._rows = materialize(active_df.withColumn(_MARGIN, margin))
        self._checked = new_trees
        if self._metric == GINI:
            return new_trees.gini_curve(self._rows, self._label, _MARGIN)
        predictions_df = new_trees.staged_predictions(self._rows, self._label, _MARGIN)
        scores_df = self._metric.evaluate(predictions_df, [FOLD, "round_no"])
        return {
            (fold, round_no): score for fold, round_no, score in scores_df.collect()
        }


class _BlockValidationState(NamedTuple):
    """A serialized ``LevelBlock`` with each model's log odds, row count and latest loss sums."""

    parcel: bytes
    margins: Mapping[ModelKey, np.ndarray]
    sums: Mapping[int, np.ndarray]


class LossValidation:
    """Computes per-round log loss for all models, reading the validation rows only once."""

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        sentinel: int | None,
        label_col: str,
    ) -> None:
        # Sort by fold so that rows in a block are scored by the same trees.
        vectors_df = rows.sortWithinPartitions(FOLD).select(
            FOLD,
            F.col(label_col).cast("int").alias(LABEL),
            feature_vector(features, sentinel),
        )
        blocks = build_level_blocks(vectors_df, len(features))
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        repartitioned = materialize(
            blocks.repartition(max(n_cores, blocks.count() // _BLOCKS_PER_TASK))
        )
        self._blocks = repartitioned.rdd.map(
            lambda row: _BlockValidationState(row.parcel, {}, {})
        )

    def scores(
        self, new_trees: Mapping[ModelKey, Sequence[Tree]]
    ) -> dict[ModelKey, list[float]]:
        """Return the log loss after each new tree, for models that have validation rows."""
        trees_bc = self._blocks.context.broadcast(new_trees)

        def sum_losses(
            partition_id: int, blocks: Iterator[_BlockValidationState]
        ) -> list[tuple]:
            sums = {}
            for model_idx, block_sums in (
                item for block in blocks for item in block.sums.items()
            ):
                sums[model_idx] = sums.get(model_idx, 0) + block_sums
            return [
                ((model_idx, partition_id), total) for model_idx, total in sums.items()
            ]

        previous = self._blocks
        self._blocks = persist_blocks(
            previous.map(lambda block: _validate_block(block, trees_bc.value))
        )
        totals = tree_sum_by_model(self._blocks.mapPartitionsWithIndex(sum_losses))
        keys = list(new_trees)
        previous.unpersist()
        return {
            keys[model_idx]: (sums[1:] / sums[0]).tolist()
            for model_idx, sums in totals.items()
        }

    def close(self) -> None:
        """Unpersist the cached validation blocks."""
        self._blocks.unpersist()


def _validate_block(
    state: _BlockValidationState, new_trees: Mapping[ModelKey, Sequence[Tree]]
) -> _BlockValidationState:
    prepare_worker()
    block, margins, sums = loads(state.parcel), {}, {}
    for fold, rows in block.members():
        router = Router(len(rows), cache(partial(block.column, rows)))
        is_claim = block.others[LABEL].to_numpy()[rows] == 1
        for model_idx, (key, trees) in enumerate(new_trees.items()):
            if key.fold != fold:
                continue
            losses = []
            for round_margins in router.running_margins(
                trees, state.margins.get(key, 0.0)
            ):
                probabilities = to_probability(round_margins)
                p_true = np.where(is_claim, probabilities, 1 - probabilities)
                losses.append(-np.log(p_true.clip(MIN_PROBABILITY)).sum())
                margins[key] = round_margins
            sums[model_idx] = np.array([len(rows), *losses])
    return _BlockValidationState(state.parcel, margins, sums)
