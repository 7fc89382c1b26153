"""Screening of candidate features, interactions and encodings for predictive power."""

from pyspark.sql import DataFrame, SparkSession

from claimfold.functions.missing import fill_missing, sentinel_to_null
from claimfold.operators import screens
from claimfold.operators.splits import assign_folds_by_key
from claimfold.operators.target_encoding import Smoothing
from claimfold.plans.presets import (
    DEPTHWISE,
    DEPTHWISE_SMOOTHING,
    N_FOLDS,
    PRODUCT_FACTORS,
)
from claimfold.schema import CATEGORICAL_FEATURES, FEATURES
from claimfold.sources.tables import read_labelled_policies, repartition_if_small

SMOOTHINGS = (
    Smoothing(1, 1),
    Smoothing(100, 10),
    Smoothing(200, 10),
    Smoothing(500, 1),
)
CROSS_CANDIDATES = ("ps_reg_01", *CATEGORICAL_FEATURES)


def category_gini_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-fold Gini of each categorical feature's smoothed target encoding.

    Returns one row per feature and fold. Folds are assigned by id modulo five.
    """
    train = sentinel_to_null(
        _load_policies_with_folds(spark, data_dir), CATEGORICAL_FEATURES
    )
    return screens.compute_category_ginis(
        train, CATEGORICAL_FEATURES, N_FOLDS, DEPTHWISE_SMOOTHING
    )


def cross_gini_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-fold Gini of each pairwise categorical feature cross.

    ``ps_reg_01`` is treated as categorical. A cross is worth adding if it outperforms both of its
    input features.
    """
    train = sentinel_to_null(
        repartition_if_small(_load_policies_with_folds(spark, data_dir)),
        CROSS_CANDIDATES,
    )
    return screens.compute_cross_ginis(
        train, CROSS_CANDIDATES, N_FOLDS, DEPTHWISE_SMOOTHING
    )


def product_gini_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini of each pairwise product and of its two factors.

    Values are unscaled and nulls are filled with the sentinel. A negative Gini means the product
    decreases as risk increases.
    """
    train = fill_missing(
        repartition_if_small(read_labelled_policies(spark, data_dir)), PRODUCT_FACTORS
    )
    return screens.compute_product_ginis(train, PRODUCT_FACTORS)


def smoothing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four smoothing settings for each categorical feature by out-of-fold log loss."""
    train = sentinel_to_null(
        _load_policies_with_folds(spark, data_dir), CATEGORICAL_FEATURES
    )
    return screens.compute_smoothing_losses(
        train, CATEGORICAL_FEATURES, N_FOLDS, SMOOTHINGS
    )


def encoding_leakage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the target leakage from fitting target encodings before splitting into folds.

    The in-sample and out-of-fold Ginis are both averaged over five folds. The gap is largest for
    features with many rare levels.
    """
    return screens.compute_leakage_gaps(
        _load_policies_with_folds(spark, data_dir), CATEGORICAL_FEATURES, N_FOLDS
    )


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best single split and the default direction for missing values.

    Every distinct value is tried as a threshold. Returns nulls for a feature if no split leaves
    enough rows on both sides to meet the minimum leaf Hessian.
    """
    train = sentinel_to_null(read_labelled_policies(spark, data_dir), FEATURES)
    return screens.find_best_splits(
        train, FEATURES, DEPTHWISE.l2, DEPTHWISE.min_leaf_hessian
    )


def _load_policies_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_folds_by_key(read_labelled_policies(spark, data_dir), N_FOLDS)
