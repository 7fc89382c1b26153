"""Categorical encoding queries: label, one-hot and target encoding."""

from pyspark.sql import DataFrame, SparkSession

from claimfold.functions.columns import union_train_test
from claimfold.functions.missing import fill_missing, sentinel_to_null
from claimfold.functions.randomness import with_noise
from claimfold.operators.indicators import OneHotEncoder
from claimfold.operators.label_codes import LabelCoder
from claimfold.operators.splits import assign_folds_by_key
from claimfold.operators.statistics import level_coverage
from claimfold.operators.target_encoding import TargetEncoder
from claimfold.plans.features import CROSS_NAMES, crossed
from claimfold.plans.presets import (
    DEPTHWISE_SMOOTHING,
    N_FOLDS,
    VEHICLE_CATEGORIES,
    VEHICLE_MODEL,
)
from claimfold.schema import (
    CATEGORICAL_FEATURES,
    DATASET,
    FEATURES,
    FOLD,
    KEY,
    MISSING_SENTINEL,
)
from claimfold.sources.outputs import OutputFolder
from claimfold.sources.tables import read_labelled_policies, read_policy_tables

NOISE_LEVEL = 0.01


def cross_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a label encoding of the feature crosses on both tables and save it.

    Returns one row per cross and level, with its code and its policy count in each table. Missing
    values are represented as ``nan``.
    """
    levels = level_coverage(*_load_crossed_tables(spark, data_dir), CROSS_NAMES)
    model = LabelCoder(CROSS_NAMES).fit_levels(levels)
    encoding = OutputFolder(spark, output_dir).write_model("cross_codes", model)
    return encoding.table.selectExpr(
        "feature", "level AS level_text", "level_code", "n_train", "n_test"
    )


def cross_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's feature crosses as strings."""
    return union_train_test(*_load_crossed_tables(spark, data_dir)).select(
        DATASET, KEY, *CROSS_NAMES
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each policy's feature crosses."""
    crosses_df = cross_categories(spark, data_dir)
    return LabelCoder(CROSS_NAMES).fit(crosses_df).transform(crosses_df)


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a one-hot encoding of features with 3 to 6 levels, and encode scoring policies.

    Returns one row per policy and encoded feature, with indicators in ascending level order.
    Missing counts as a level when fitting; null or unseen scoring values encode to all zeros.
    """
    train, test = read_policy_tables(spark, data_dir)
    model = OneHotEncoder(FEATURES).fit(fill_missing(train, FEATURES))
    encoding = OutputFolder(spark, output_dir).write_model("one_hot", model)
    entries = ", ".join(
        f"'{name}', array({', '.join(encoding.indicators_of(name))})"
        for name in encoding.levels
    )
    map_expr = f"CAST(map({entries}) AS MAP<STRING, ARRAY<INT>>)"
    return encoding.transform(test).selectExpr(
        KEY, f"explode({map_expr}) (feature, indicators)"
    )


def mean_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode scoring policies' vehicle categories without smoothing; null if unseen."""
    train, test = read_policy_tables(spark, data_dir)
    encoding = TargetEncoder(
        VEHICLE_CATEGORIES, suffix="_bayes", fill_with_prior=False
    ).fit(train)
    return encoding.transform(test).select(KEY, *encoding.output_columns)


def smoothed_target_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a smoothed target encoding of all categoricals, and encode scoring policies.

    Rare levels shrink towards the prior; missing and unseen levels fall back to it.
    """
    train, test = read_policy_tables(spark, data_dir)
    model = _build_smoothed_encoder(*CATEGORICAL_FEATURES).fit(train)
    encoding = OutputFolder(spark, output_dir).write_model("target_encoding", model)
    return encoding.transform(test).select(KEY, *encoding.output_columns)


def fold_encoding_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed out-of-fold target encoding for every fold and level.

    Folds are assigned by id modulo 5. Levels absent from the other folds fall back to the
    out-of-fold prior.
    """
    df = assign_folds_by_key(read_labelled_policies(spark, data_dir), N_FOLDS)
    encoding = _build_smoothed_encoder(*CATEGORICAL_FEATURES).fit_out_of_fold(
        df, N_FOLDS
    )
    return encoding.table.withColumnRenamed("level", "level_code")


def oof_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply smoothed out-of-fold target encoding to the labelled policies.

    Folds are assigned by id modulo 5. Missing values fall back to the out-of-fold prior.
    """
    df = assign_folds_by_key(read_labelled_policies(spark, data_dir), N_FOLDS)
    encoding = _build_smoothed_encoder(*CATEGORICAL_FEATURES).fit_out_of_fold(
        df, N_FOLDS
    )
    return encoding.transform(df).select(KEY, FOLD, *encoding.output_columns)


def noisy_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the vehicle model, with and without multiplicative noise.

    The noise reduces target leakage from rare levels. It is Gaussian with a relative scale of 1%,
    and deterministic for each id.
    """
    train = read_labelled_policies(spark, data_dir)
    encoding = _build_smoothed_encoder(VEHICLE_MODEL).fit(train)
    encoded = (
        encoding.transform(train)
        .select(KEY, *encoding.output_columns)
        .toDF(KEY, "encoded")
    )
    return encoded.withColumn("noisy", with_noise("encoded", NOISE_LEVEL, KEY))


def _build_smoothed_encoder(*columns: str) -> TargetEncoder:
    return TargetEncoder(columns, DEPTHWISE_SMOOTHING, sentinel=MISSING_SENTINEL)


def _load_crossed_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        crossed(sentinel_to_null(df, FEATURES))
        for df in read_policy_tables(spark, data_dir)
    ]
