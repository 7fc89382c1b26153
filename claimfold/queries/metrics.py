"""Evaluation metrics for saved predictions and logged training runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimfold.operators import metrics
from claimfold.operators.early_stopping import find_stopping_rounds
from claimfold.operators.predictions import MODEL_NAME, join_labels
from claimfold.operators.splits import INNER_SPLIT, OUTER_SPLIT
from claimfold.plans.presets import EARLY_STOPPING_PATIENCE
from claimfold.schema import FOLD, LABEL, PROBABILITY
from claimfold.sources import tables


def pooled_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact raw and normalised Gini, pooled across folds.

    Like all metrics here, it uses deduplicated, non-null predictions for labelled policies.
    """
    scores = metrics.ranking_scores(
        _load_holdout_predictions(spark, data_dir), [MODEL_NAME]
    )
    return scores.select(MODEL_NAME, "n_rows", "n_claims", "raw_gini", "gini")


def pairwise_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC per model and fold from the counts of discordant and tied pairs."""
    scores = metrics.ranking_scores(
        _load_holdout_predictions(spark, data_dir), [MODEL_NAME, FOLD]
    )
    count_exprs = [
        f"bigint({name}) AS {name}" for name in ("n_pairs", "n_misordered", "n_tied")
    ]
    return scores.selectExpr(MODEL_NAME, FOLD, *count_exprs, "auc", "gini")


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.002 without sorting its predictions."""
    return metrics.approximate_auc(
        _load_holdout_predictions(spark, data_dir), [MODEL_NAME]
    )


def holdout_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, mean prediction and observed claim rate per model and fold."""
    return metrics.calibration(
        _load_holdout_predictions(spark, data_dir), [MODEL_NAME, FOLD]
    ).selectExpr(
        MODEL_NAME,
        FOLD,
        "n_rows",
        "log_loss",
        "expected_claims / n_rows AS mean_probability",
        "n_claims / n_rows AS claim_rate",
    )


def cumulative_claims_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's policies by predicted risk and compute cumulative claim counts.

    Ranks are ascending with ties broken by id. ``claim_share`` traces the Lorenz curve that
    underlies the Gini.
    """
    return metrics.claims_curve(
        _load_holdout_predictions(spark, data_dir), [MODEL_NAME]
    )


def nested_split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini of each nested validation model, with means per outer split and overall."""
    predictions = tables.read_nested_predictions(spark, data_dir)
    labelled_df = join_labels(
        predictions, tables.read_labelled_policies(spark, data_dir)
    )
    # The windows run over aggregated scores, so their input is only one row per model.
    return metrics.ranking_scores(labelled_df, [OUTER_SPLIT, INNER_SPLIT]).select(
        OUTER_SPLIT,
        INNER_SPLIT,
        "n_rows",
        "n_claims",
        "gini",
        F.avg("gini").over(Window.partitionBy(OUTER_SPLIT)).alias("outer_mean_gini"),
        F.avg("gini").over(Window.partitionBy()).alias("mean_gini"),
    )


def custom_metric_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by negated Gini and by class separation between claims and non-claims.

    Both are passed as user-defined metrics and averaged over the folds that contain both
    classes.
    """
    custom_metrics = [
        metrics.Metric("neg_gini", higher_is_better=False, measure=_negated_gini),
        metrics.Metric("separation", higher_is_better=True, measure=_class_separation),
    ]
    return metrics.rank_models(
        _load_holdout_predictions(spark, data_dir), custom_metrics, MODEL_NAME
    )


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best round and the early stopping round of each logged validation curve.

    Gini is maximised and all other metrics are minimised. Rounds after the stopping round are
    ignored even if they score better.
    """
    curves = tables.read_table(spark, data_dir, "round_metrics")
    is_gini = F.col("metric_name") == metrics.GINI.name
    return find_stopping_rounds(
        curves, ["run_id", "split_no", "metric_name"], EARLY_STOPPING_PATIENCE, is_gini
    )


def _load_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = tables.read_holdout_predictions(spark, data_dir)
    return join_labels(predictions, tables.read_labelled_policies(spark, data_dir))


def _negated_gini(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return metrics.ranking_scores(rows, by).withColumn("neg_gini", 0 - F.col("gini"))


def _class_separation(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    negative_mean, positive_mean = (
        F.avg(F.when(F.col(LABEL) == y, F.col(PROBABILITY))) for y in (0, 1)
    )
    return rows.groupBy(*by).agg((positive_mean - negative_mean).alias("separation"))
