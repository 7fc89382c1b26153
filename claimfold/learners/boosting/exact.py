"""Exact split finding for features with too many distinct values for a histogram.

Gradients are aggregated by node, feature and value, then cumulatively summed in value order, all
in Spark. Only the best split of each node is collected to the driver.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfold.functions.columns import double_literal
from claimfold.functions.probability import class_weight, sigmoid
from claimfold.learners.binning import FEATURE_VECTOR
from claimfold.learners.boosting.blocks import ROW_HASH, ModelKey, is_in_bag
from claimfold.learners.boosting.growth import TreeBuilder, DraftNode
from claimfold.learners.boosting.histograms import BestSplit
from claimfold.learners.boosting.settings import GAIN_DECIMALS, BoostingSettings, Totals
from claimfold.learners.boosting.trees import Branch, Path, Split, Tree
from claimfold.operators.running import running_sums
from claimfold.schema import FOLD, LABEL
from claimfold.storage import materialize

MAX_HISTOGRAM_VALUES_SETTING = "spark.claimfold.maxHistogramValues"
DEFAULT_MAX_HISTOGRAM_VALUES = 50_000

_SUM_COLUMNS = ("g", "h", "n")
_ROUNDS_PER_CHECKPOINT = 8


def fits_in_histogram(value_counts: DataFrame) -> bool:
    """Return whether the number of distinct (feature, value) pairs is within the histogram limit."""
    limit = value_counts.sparkSession.conf.get(
        MAX_HISTOGRAM_VALUES_SETTING, str(DEFAULT_MAX_HISTOGRAM_VALUES)
    )
    return value_counts.select("feature", "value").distinct().count() <= int(limit)


class ExactTrainer:
    """Grows trees with exact splits, equivalent to a histogram with one bin per distinct value."""

    def __init__(
        self, rows: DataFrame, base_margins: Mapping[ModelKey, float], n_features: int
    ) -> None:
        self._n_features = n_features
        self._trees: dict[ModelKey, list[Tree]] = {key: [] for key in base_margins}
        rows = materialize(rows)
        self._rows = {
            key: rows.filter(F.col(FOLD) == key.fold).withColumn(
                "margin", F.lit(base_margin)
            )
            for key, base_margin in base_margins.items()
        }

    def grow(
        self, n_trees: Mapping[ModelKey, int]
    ) -> Mapping[ModelKey, Sequence[Tree]]:
        """Grow each requested model to the given number of trees and return its trees."""
        for key, count in n_trees.items():
            for round_no in range(len(self._trees[key]), count):
                builder = TreeBuilder(key, round_no, self._n_features)
                tree = _grow_tree(self._rows[key], builder, key.settings)
                self._trees[key].append(tree)
                margin = F.expr(f"margin + {_leaf_value_sql(tree)}")
                self._rows[key] = self._rows[key].withColumn("margin", margin)
                if (round_no + 1) % _ROUNDS_PER_CHECKPOINT == 0:
                    self._rows[key] = materialize(self._rows[key])
        return {key: self._trees[key] for key in n_trees}


def _grow_tree(
    rows: DataFrame, builder: TreeBuilder, settings: BoostingSettings
) -> Tree:
    probability = sigmoid(F.col("margin"))
    weight = class_weight(settings.claim_weight)
    rows = rows.filter(
        is_in_bag(F.col(ROW_HASH), builder.bag, settings.row_share)
    ).select(
        FEATURE_VECTOR,
        (weight * (probability - F.col(LABEL))).alias("g"),
        (weight * probability * (1 - probability)).alias("h"),
        F.lit(1.0).alias("n"),
    )
    builder.root.totals = Totals(
        *(total or 0.0 for total in rows.agg(*map(F.sum, _SUM_COLUMNS)).first())
    )
    features = np.flatnonzero(builder.sees_feature).tolist()
    while nodes := builder.open_nodes():
        best_splits = _find_best_splits(rows, nodes, features, settings)
        for index, node in enumerate(nodes):
            builder.record(node, node.totals, best_splits.get(index))
    return builder.tree()


def _find_best_splits(
    rows: DataFrame,
    nodes: Sequence[DraftNode],
    features: list[int],
    settings: BoostingSettings,
) -> dict[int, BestSplit]:
    """Return the best valid split for each node, keyed by its index in ``nodes``."""
    when_clauses = " ".join(
        f"WHEN {_path_condition_sql(node.path)} THEN {i}"
        for i, node in enumerate(nodes)
    )
    value_sums_df = (
        rows.selectExpr(f"CASE {when_clauses} END AS node", "*")
        .filter("node IS NOT NULL")
        .selectExpr(
            "node",
            *_SUM_COLUMNS,
            f"posexplode_outer({FEATURE_VECTOR}) AS (feature, value)",
        )
        .filter(
            F.col("feature").isin(features)
            & F.expr("value IS NOT NULL AND NOT isnan(value)")
        )
        .groupBy("node", "feature", "value")
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
    )
    node_sum_exprs = [
        f"array({', '.join(map(double_literal, sums))})[node] AS {name}_whole"
        for name, sums in zip(_SUM_COLUMNS, zip(*(node.totals for node in nodes)))
    ]
    left_sum_exprs = [
        f"{s}_so_far + IF(missing_left, {s}_whole - {s}_total, 0) AS {s}_left"
        for s in _SUM_COLUMNS
    ]
    score_exprs = [_score(side, settings) for side in ("left", "right", "whole")]
    fields = "feature, value, missing_left, gain, array(g_left, h_left, n_left) AS sums"
    best_splits_df = (
        running_sums(value_sums_df, ["node", "feature"], ["value"], _SUM_COLUMNS)
        .selectExpr("*", *node_sum_exprs, "explode(array(false, true)) AS missing_left")
        .filter("NOT missing_left OR n_whole > n_total")
        .selectExpr("*", *left_sum_exprs)
        .selectExpr(
            "*",
            *[f"{name}_whole - {name}_left AS {name}_right" for name in _SUM_COLUMNS],
        )
        .filter(F.least("n_left", "n_right") >= settings.min_leaf_rows)
        .filter(F.least("h_left", "h_right") >= settings.min_leaf_hessian)
        .selectExpr("*", "{} + {} - {} AS gain".format(*score_exprs))
        .groupBy("node")
        .agg(F.expr(f"min(struct(-round(gain, {GAIN_DECIMALS}), {fields}))"))
    )
    return {
        node: BestSplit(
            Split(
                best.feature, float(np.nextafter(best.value, np.inf)), best.missing_left
            ),
            best.gain,
            Totals(*best.sums),
        )
        for node, best in best_splits_df.collect()
    }


def _score(side: str, settings: BoostingSettings) -> str:
    curvature = f"h_{side}" if settings.second_order else f"n_{side}"
    thresholded_grad = f"greatest(abs(g_{side}) - {double_literal(settings.l1)}, 0)"
    return f"coalesce(try_divide(pow({thresholded_grad}, 2), {curvature} + {double_literal(settings.l2)}), 0)"


def _left_condition_sql(split: Split) -> str:
    value = f"nanvl({FEATURE_VECTOR}[{split.feature}], NULL)"
    return (
        f"coalesce({value} < {double_literal(split.threshold)}, {split.missing_left})"
    )


def _path_condition_sql(path: Path) -> str:
    return " AND ".join(
        [
            "true",
            *(f"{_left_condition_sql(split)} = {is_left}" for split, is_left in path),
        ]
    )


def _leaf_value_sql(tree: Tree) -> str:
    if isinstance(tree, Branch):
        return f"IF({_left_condition_sql(tree.split)}, {_leaf_value_sql(tree.left)}, {_leaf_value_sql(tree.right)})"
    return double_literal(tree)
