"""Scoring and inspection of saved boosted models, and importance-based feature selection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimfold.functions.columns import melt
from claimfold.learners.boosting import BoostedTrees
from claimfold.operators.selection import gain_ranking, rate_features
from claimfold.plans.selection_job import write_narrowed
from claimfold.schema import FEATURES, FOLD, KEY, PROBABILITY, MISSING_SENTINEL
from claimfold.sources import tables
from claimfold.sources.outputs import STACKING_DECIMALS, OutputFolder
from claimfold.storage import materialize

IMPORTANCE_THRESHOLD = 0.001
_LOSS_DECIMALS = 9


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set with each fold's saved model and write the mean probability.

    The minimum and maximum probabilities show the spread across models. Nulls and sentinels are
    both treated as missing.
    """
    test = tables.repartition_if_small(tables.read_scoring_policies(spark, data_dir))
    model = BoostedTrees.from_nodes(
        tables.tree_nodes(spark, data_dir), MISSING_SENTINEL
    )
    fold_predictions = test.select(KEY, model.fold_probabilities(test).alias("by_fold"))
    summary = fold_predictions.selectExpr(
        KEY,
        f"try_divide(aggregate(by_fold, 0D, (a, b) -> a + b), size(by_fold)) AS {PROBABILITY}",
        "array_min(by_fold) AS min_probability",
        "array_max(by_fold) AS max_probability",
    )
    outputs = OutputFolder(spark, output_dir)
    scores = outputs.write_table("predictions", summary)
    outputs.write_predictions("submission", scores, decimals=STACKING_DECIMALS)
    return scores


def saved_model_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's log loss after every tree and flag the best iteration."""
    nodes = tables.tree_nodes(spark, data_dir)
    train = tables.repartition_if_small(tables.read_labelled_policies(spark, data_dir))
    curve = BoostedTrees.from_nodes(nodes, MISSING_SENTINEL).loss_curve(train)

    fold_window = Window.partitionBy(FOLD)
    trees = nodes.select(FOLD, "tree_no").distinct()
    trees = trees.withColumn(
        "round_no", F.row_number().over(fold_window.orderBy("tree_no"))
    )
    loss_rank = F.row_number().over(
        fold_window.orderBy(F.round("log_loss", _LOSS_DECIMALS), "tree_no")
    )
    return curve.join(trees, [FOLD, "round_no"]).select(
        FOLD, "tree_no", "log_loss", (loss_rank == 1).alias("is_best")
    )


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their total split gain in the saved models."""
    return gain_ranking(tables.tree_nodes(spark, data_dir))


def select_by_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train and test without low-importance features and count the non-null values written.

    A feature is dropped if its name has an exact match in ``feature_ratings`` and none of its
    importance scores exceeds the threshold.
    """
    importances = tables.read_table(spark, data_dir, "feature_ratings")
    selection = materialize(rate_features(importances, FEATURES, IMPORTANCE_THRESHOLD))
    outputs = OutputFolder(spark, output_dir)
    written_tables = write_narrowed(
        outputs, *tables.read_policy_tables(spark, data_dir), selection
    )
    for df, count_col in zip(written_tables, ("n_train_values", "n_test_values")):
        selected_cols = set(df.columns)
        count_exprs = [
            f"count({name if name in selected_cols else 'NULL'}) AS {name}"
            for name in FEATURES
        ]
        feature_counts = melt(
            df.selectExpr(*count_exprs), FEATURES, value=count_col, value_type="bigint"
        )
        selection = selection.join(feature_counts, "feature")
    return selection
