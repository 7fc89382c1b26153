"""Fitted boosted trees: scoring, loss curves, and serialization to a node table."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfold.functions.columns import require_columns
from claimfold.functions.probability import MIN_PROBABILITY, sigmoid
from claimfold.learners.binning import (
    ARROW_BATCHES_PER_BLOCK,
    FEATURE_VECTOR,
    feature_vector,
    group_rows_by_fold,
    to_matrix,
    to_vectors,
)
from claimfold.learners.boosting.trees import (
    Branch,
    Router,
    Split,
    Tree,
    to_probability,
)
from claimfold.operators.many_ginis import compute_ginis
from claimfold.schema import FOLD, LABEL, PROBABILITY
from claimfold.session import ship_package
from claimfold.stages import Model

NODE_SCHEMA = pa.schema(
    {
        FOLD: pa.int32(),
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "missing_left": pa.bool_(),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "gain": pa.float64(),
        "leaf_value": pa.float64(),
    }
)
NO_CHILD = -1

# Model size depends on hyperparameters, not data volume. This guards against loading a wrong table.
MAX_NODES = 5_000_000


@dataclass(eq=False)
class BoostedTrees(Model):
    """One boosted model per fold. A row's log odds are the sum of its leaf values across trees.

    ``transform`` adds a ``probability`` column. With ``per_fold``, each row is scored by the model
    for its ``fold``; otherwise predictions are averaged over all models. Nulls and ``sentinel``
    are treated as missing. ``history`` holds each fold's validation score per training round.
    """

    features: Sequence[str]
    trees: Mapping[int, Sequence[Tree]]
    sentinel: int | None = None
    per_fold: bool = False
    history: Mapping[int, Sequence[float]] = field(default_factory=dict)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(PROBABILITY, self.probability(dataset))

    def probability(self, df: DataFrame) -> Column:
        """Return the probability column that ``transform`` adds; null for folds with no model."""
        if not self.per_fold:
            total = F.aggregate(
                self.fold_probabilities(df), F.lit(0.0), lambda acc, x: acc + x
            )
            return F.try_divide(total, F.lit(len(self.trees)))
        return sigmoid(self.log_odds(df, F.lit(0.0)))

    def log_odds(self, df: DataFrame, base_margin: Column) -> Column:
        """Return ``base_margin`` plus each row's leaf values from the model for its ``fold``."""
        trees_bc = self._shared_trees(df)

        @F.arrow_udf("double")
        def score(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for group in batched(batches, ARROW_BATCHES_PER_BLOCK):
                folds, base_margins, vectors = map(pa.concat_arrays, zip(*group))
                matrix = to_matrix(vectors)
                margins = np.full(len(folds), np.nan)
                for fold, rows in group_rows_by_fold(folds):
                    if fold in trees_bc.value:
                        router = Router.of_matrix(matrix[rows])
                        margins[rows] = router.margins(
                            trees_bc.value[fold], base_margins.to_numpy()[rows]
                        )
                yield pa.array(margins, from_pandas=True)

        return score(FOLD, base_margin, feature_vector(self.features, self.sentinel))

    def fold_probabilities(self, df: DataFrame) -> Column:
        """Return an array with the probability from every fold's model, in fold order."""
        trees_bc = self._shared_trees(df)

        @F.arrow_udf("array<double>")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in map(
                pa.concat_arrays, batched(batches, ARROW_BATCHES_PER_BLOCK)
            ):
                router = Router.of_matrix(to_matrix(vectors))
                margins = np.empty((len(vectors), len(trees_bc.value)))
                for fold_idx, fold in enumerate(sorted(trees_bc.value)):
                    margins[:, fold_idx] = router.margins(trees_bc.value[fold])
                yield to_vectors(to_probability(margins))

        return score(feature_vector(self.features, self.sentinel))

    def staged_predictions(
        self, df: DataFrame, label_col: str = LABEL, margin_col: str | None = None
    ) -> DataFrame:
        """Return ``(fold, round_no, target, probability)`` for each row and round.

        ``margin_col`` names a column of initial log odds that the tree outputs are added to.
        """
        predict_stages = self._stages(df, label_col)

        def predict_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for fold, round_no, labels, probabilities in predict_stages(batches):
                key_columns = [
                    np.full(len(labels), key, np.int32) for key in (fold, round_no)
                ]
                yield pa.record_batch(
                    [*key_columns, labels, probabilities], column_names
                )

        column_names = [FOLD, "round_no", LABEL, PROBABILITY]
        schema = f"{FOLD} int, round_no int, {LABEL} int, {PROBABILITY} double"
        return self._labelled_vectors(df, label_col, margin_col).mapInArrow(
            predict_batches, schema
        )

    def loss_curve(
        self, df: DataFrame, label_col: str = LABEL, margin_col: str | None = None
    ) -> DataFrame:
        """Return the ``log_loss`` per ``fold`` and ``round_no``. Only partial sums are shuffled."""
        predict_stages = self._stages(df, label_col)

        def sum_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = defaultdict(lambda: np.zeros(2))
            for fold, round_no, labels, probabilities in predict_stages(batches):
                p_true = np.where(labels == 1, probabilities, 1 - probabilities)
                sums[fold, round_no] += (
                    len(p_true),
                    -np.log(p_true.clip(MIN_PROBABILITY)).sum(),
                )
            if sums:
                columns = [
                    *np.array(list(sums), np.int32).T,
                    *np.array(list(sums.values())).T,
                ]
                yield pa.record_batch(columns, [FOLD, "round_no", "n_rows", "loss"])

        return (
            self._labelled_vectors(df, label_col, margin_col)
            .mapInArrow(
                sum_losses, f"{FOLD} int, round_no int, n_rows double, loss double"
            )
            .groupBy(FOLD, "round_no")
            .agg((F.sum("loss") / F.sum("n_rows")).alias("log_loss"))
        )

    def gini_curve(
        self, df: DataFrame, label_col: str = LABEL, margin_col: str | None = None
    ) -> dict[tuple[int, int], float | None]:
        """Return the exact Gini per fold and round. Tasks emit only sorted runs of scores."""
        predict_stages = self._stages(df, label_col)
        n_rounds = max(map(len, self.trees.values()), default=0) + 1

        def emit_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            for fold, round_no, labels, probabilities in predict_stages(batches):
                yield fold * n_rounds + round_no, labels, probabilities

        ginis = compute_ginis(
            self._labelled_vectors(df, label_col, margin_col), emit_scores
        )
        return {divmod(key, n_rounds): gini for key, gini in ginis.items()}

    def history_table(self, spark: SparkSession) -> DataFrame:
        """Return the validation ``score`` and ``is_best`` flag per ``fold`` and ``round_no``."""
        records = [
            (fold, round_no, score, round_no == len(self.trees[fold]))
            for fold, scores in self.history.items()
            for round_no, score in enumerate(scores, 1)
        ]
        schema = f"{FOLD} int, round_no int, score double, is_best boolean"
        return spark.createDataFrame(records, schema)

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. Tree numbers start at 1, and leaves have child ids of -1."""
        records = [
            dict(zip(NODE_SCHEMA.names, (fold, tree_no, *node)))
            for fold, trees in self.trees.items()
            for tree_no, tree in enumerate(trees, 1)
            for node in self._flattened(tree)
        ]
        return spark.createDataFrame(pa.Table.from_pylist(records, NODE_SCHEMA))

    @classmethod
    def from_nodes(
        cls, nodes: DataFrame, sentinel: int | None = None, per_fold: bool = False
    ) -> "BoostedTrees":
        """Rebuild the models from a table with the schema returned by :meth:`nodes`."""
        records = (
            nodes.select(*NODE_SCHEMA.names).limit(MAX_NODES + 1).toArrow().to_pylist()
        )
        if len(records) > MAX_NODES:
            raise ValueError(f"The models have more than {MAX_NODES} nodes.")
        features = sorted(
            {node["feature"] for node in records if node["left_node"] != NO_CHILD}
        )
        feature_indices = {name: idx for idx, name in enumerate(features)}
        nodes_by_tree = defaultdict(dict)
        for node in records:
            nodes_by_tree[node[FOLD], node["tree_no"]][node["node_no"]] = node
        trees = defaultdict(list)
        for fold, tree_no in sorted(nodes_by_tree):
            trees[fold].append(
                _build_subtree(nodes_by_tree[fold, tree_no], feature_indices)
            )
        return cls(features, dict(trees), sentinel, per_fold)

    def stored_fields(self, spark: SparkSession) -> dict[str, Any]:
        settings = {"sentinel": self.sentinel, "per_fold": self.per_fold}
        return {"nodes": self.nodes(spark), "history": self.history, **settings}

    @classmethod
    def from_stored_fields(cls, history: Mapping, **fields: Any) -> "BoostedTrees":
        return replace(cls.from_nodes(**fields), history=history)

    def _shared_trees(self, df: DataFrame) -> Broadcast:
        require_columns(
            df, [*self.features, *[FOLD] * self.per_fold], "the boosted trees"
        )
        ship_package(df.sparkSession)
        return df.sparkSession.sparkContext.broadcast(self.trees)

    def _labelled_vectors(
        self, df: DataFrame, label_col: str, margin_col: str | None
    ) -> DataFrame:
        vector = feature_vector(self.features, self.sentinel)
        margin = (F.col(margin_col) if margin_col else F.lit(0.0)).alias("_start")
        return df.select(
            *[FOLD] * self.per_fold, F.col(label_col).cast("int"), margin, vector
        )

    def _stages(self, df: DataFrame, label_col: str) -> Callable:
        """Return a partition function yielding (fold, round, labels, probabilities) per round."""
        trees_bc = self._shared_trees(df)
        per_fold = self.per_fold

        def predict_stages(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in map(
                pa.concat_batches, batched(batches, ARROW_BATCHES_PER_BLOCK)
            ):
                matrix = to_matrix(batch[FEATURE_VECTOR])
                labels = batch[label_col].to_numpy()
                all_rows = dict.fromkeys(trees_bc.value, slice(None))
                fold_rows = (
                    dict(group_rows_by_fold(batch[FOLD])) if per_fold else all_rows
                )
                for fold in fold_rows.keys() & trees_bc.value.keys():
                    router = Router.of_matrix(matrix[fold_rows[fold]])
                    model = trees_bc.value[fold]
                    staged = router.running_margins(
                        model, batch["_start"].to_numpy()[fold_rows[fold]]
                    )
                    for round_no, margins in enumerate(staged, 1):
                        yield fold, round_no, labels[fold_rows[fold]], to_probability(
                            margins
                        )

        return predict_stages

    def _flattened(self, tree: Tree) -> Iterator[tuple]:
        queue = [tree]
        for node_no, node in enumerate(queue):
            if isinstance(node, Branch):
                feature, threshold, missing_left = node.split
                split_fields = self.features[feature], threshold, missing_left
                yield node_no, *split_fields, len(queue), len(queue) + 1, node.gain, 0.0
                queue += node.left, node.right
            else:
                yield node_no, "", 0.0, False, NO_CHILD, NO_CHILD, 0.0, node


def _build_subtree(
    nodes: Mapping[int, dict], feature_indices: Mapping[str, int], node_no: int = 0
) -> Tree:
    node = nodes[node_no]
    if node["left_node"] == NO_CHILD:
        return node["leaf_value"]
    split = Split(
        feature_indices[node["feature"]], node["threshold"], node["missing_left"]
    )
    children = (
        _build_subtree(nodes, feature_indices, node[side])
        for side in ("left_node", "right_node")
    )
    return Branch(split, node["gain"], *children)
