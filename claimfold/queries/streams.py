"""Streaming jobs that replay the stored feed and predictions. Each returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from claimfold.learners.boosting import BoostedTrees
from claimfold.plans.presets import DEPTHWISE_SMOOTHING, N_STACKING_FOLDS
from claimfold.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    KEY,
    LABEL,
    PROBABILITY,
    MISSING_SENTINEL,
)
from claimfold.sources import tables
from claimfold.sources.outputs import OutputFolder
from claimfold.streaming.monitors import DailyCalibration, FoldAverages, UnseenLevels
from claimfold.streaming.policy_feed import (
    LabelledPolicies,
    LiveTargetEncoding,
    PolicyScores,
)
from claimfold.streaming.replay import replay


def labelled_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's newly labelled and corrected policies into the labelled table.

    A policy's latest labelled delivery overwrites all its values, regardless of arrival order.
    Deliveries without a label are ignored.
    """
    feed = _read_policy_feed(spark, data_dir)
    path = OutputFolder(spark, output_dir).folder("merged")
    policies = LabelledPolicies(spark, path)
    policies.start_from(tables.read_labelled_policies(spark, data_dir), feed)
    replay(feed, policies.following, path)
    return policies.read().select(KEY, "outcome", "delivery_id", LABEL, *FEATURES)


def stream_score_policies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming policy versions with the saved models, keeping the latest per policy."""
    model = BoostedTrees.from_nodes(
        tables.tree_nodes(spark, data_dir), MISSING_SENTINEL
    )
    path = OutputFolder(spark, output_dir).folder("scores")
    scores = PolicyScores(spark, path, model.transform)
    replay(_read_policy_feed(spark, data_dir), scores.following, path)
    return scores.read().select(KEY, "delivery_id", PROBABILITY)


def stream_target_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each category level's smoothed claim rate as labels and corrections arrive.

    Only the latest labelled delivery per policy is counted. Missing values are not encoded.
    """
    path = OutputFolder(spark, output_dir).folder("encoding")
    encoding = LiveTargetEncoding(
        spark, path, CATEGORICAL_FEATURES, DEPTHWISE_SMOOTHING
    )
    replay(_read_policy_feed(spark, data_dir), encoding.following, path)
    return encoding.read().selectExpr(
        "feature",
        "level AS level_code",
        "n_fit AS n_rows",
        "claims_fit AS n_claims",
        "encoded",
    )


def stream_unseen_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count daily deliveries with a category level not seen in the labelled policies.

    Every version of a policy is counted on the day it was sent. Duplicate deliveries count once.
    """
    path = OutputFolder(spark, output_dir).folder("unseen_levels")
    monitor = UnseenLevels(
        spark,
        path,
        tables.read_labelled_policies(spark, data_dir),
        CATEGORICAL_FEATURES,
    )
    replay(_read_policy_feed(spark, data_dir), monitor.following, path)
    return monitor.read().withColumnRenamed("level", "level_code")


def stream_fold_average(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each policy's fold-averaged prediction as per-fold predictions arrive."""
    path = OutputFolder(spark, output_dir).folder("fold_average")
    averages = FoldAverages(spark, path, N_STACKING_FOLDS)
    scores = tables.read_table(spark, data_dir, "test_scores")
    replay(
        scores,
        lambda stream: averages.following(tables.extract_claim_probability(stream)),
        path,
    )
    return averages.read()


def stream_daily_log_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each model's daily log loss and calibration as its holdout predictions arrive.

    Late-arriving predictions count towards the day they were made. Duplicates count once.
    """
    path = OutputFolder(spark, output_dir).folder("daily_log_loss")
    monitor = DailyCalibration(
        spark, path, tables.read_labelled_policies(spark, data_dir)
    )
    replay(
        tables.read_table(spark, data_dir, "holdout_scores"), monitor.following, path
    )
    return monitor.read()


def _read_policy_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "policy_feed")
