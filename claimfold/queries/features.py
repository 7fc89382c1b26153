"""Feature tables for the claim prediction jobs, and other derived views of the policies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfold.functions import interactions
from claimfold.functions.columns import (
    as_array,
    cast_columns,
    select_columns,
    union_train_test,
)
from claimfold.functions.missing import fill_missing
from claimfold.functions.probability import class_weight
from claimfold.operators import duplicates, splits
from claimfold.operators.statistics import table_shapes
from claimfold.plans import features as recipes
from claimfold.plans import presets
from claimfold.schema import (
    CATEGORICAL_FEATURES,
    DATASET,
    FIT,
    FOLD,
    HOLDOUT,
    KEY,
    LABEL,
    ROLE,
    VALID,
)
from claimfold.sources.outputs import OutputFolder
from claimfold.sources.tables import read_labelled_policies, read_policy_tables


def forest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forest job's features for both datasets, with the products in one array.

    Returns one row per policy. The ``_bayes`` columns are target encodings fitted on all labelled
    policies, so they include each labelled policy's own label.
    """
    train, test = read_policy_tables(spark, data_dir)
    table = recipes.build_forest_features(union_train_test(train, test), train)
    return table.packed(DATASET, KEY, LABEL)


def leafwise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leaf-wise job's features for a 64/16/20 split by id modulo 25.

    Returns one row per policy, with its ``split_role``. Of the 25 buckets, five are holdout and
    four are validation; labels from these splits do not affect any feature.
    """
    bucket = F.pmod(KEY, F.lit(25))
    role = F.when(bucket < 5, HOLDOUT).when(bucket < 9, VALID).otherwise(FIT)
    table = recipes.build_leafwise_features(
        *read_policy_tables(spark, data_dir), _make_single_splitter(role)
    )
    return table.packed(ROLE, KEY, LABEL)


def depthwise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the depth-wise job's features, holding out ids divisible by five.

    Returns one row per policy, with its ``split_role`` and 50 features. Holdout labels do not
    affect any feature.
    """
    role = F.when(F.col(KEY) % presets.N_FOLDS == 0, HOLDOUT).otherwise(FIT)
    table = recipes.build_depthwise_features(
        *read_policy_tables(spark, data_dir), _make_single_splitter(role)
    )
    return table.packed(ROLE, KEY, LABEL)


def stacked_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stacking job's features, excluding labelled policies that have a duplicate.

    Flags and one-hot indicators are packed into arrays. Nulls are filled with the sentinel in
    labelled policies only, and scoring policies are never dropped.
    """
    train, test = read_policy_tables(spark, data_dir)
    return recipes.build_stacked_features(train, test).packed(DATASET, KEY, LABEL)


def pairwise_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise ratios of the forest job's product factors; division by zero gives null.

    Returns one row per policy, with all ratios in pair order. Regional ratings are scaled first.
    """
    df = recipes.scale_regional_ratings(
        union_train_test(*read_policy_tables(spark, data_dir))
    )
    ratios = interactions.pairwise_ratios(presets.PRODUCT_FACTORS)
    return df.select(DATASET, KEY, F.array(*ratios.values()).alias("ratios"))


def typed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert regional ratings to integer tenths and cast categorical features to strings."""
    df = recipes.scale_regional_ratings(
        union_train_test(*read_policy_tables(spark, data_dir))
    )
    rounded_df = df.withColumns(
        {name: F.rint(name) for name in presets.REGIONAL_RATINGS}
    )
    types = {
        **dict.fromkeys(presets.REGIONAL_RATINGS, "bigint"),
        **dict.fromkeys(CATEGORICAL_FEATURES, "string"),
    }
    return cast_columns(rounded_df, types).select(DATASET, KEY, *types)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each labelled policy's selected features into an array and add its class weight.

    Nulls are filled with the sentinel for learners that do not support missing values.
    """
    selected_cols = presets.SELECTED_FEATURES
    df = select_columns(
        read_labelled_policies(spark, data_dir), [KEY, LABEL, *selected_cols]
    )
    weight = class_weight(presets.DEPTHWISE.claim_weight).alias("weight")
    return fill_missing(df, selected_cols).select(
        KEY, LABEL, weight, as_array(selected_cols).alias("features")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labelled policies whose features match those of another id.

    Calculated features contribute only to the missing-value count, and null equals the sentinel.
    Each row includes its duplicate group's minimum id, size and claim count.
    """
    return duplicates.duplicate_groups(
        read_labelled_policies(spark, data_dir), recipes.duplicate_key()
    )


def drop_all_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled table with all duplicate groups removed, and report its size.

    Duplicates may have conflicting labels and would leak across folds, so every copy is dropped.
    The remaining rows are unchanged.
    """
    train = read_labelled_policies(spark, data_dir)
    outputs = OutputFolder(spark, output_dir)
    deduplicated_df = duplicates.drop_all_duplicates(train, recipes.duplicate_key())
    cleaned_df = outputs.write_table("policy_train", deduplicated_df)
    shape_before, shape_after = (
        table_shapes(df, [], len(df.columns)).withColumn("stage", F.lit(stage))
        for stage, df in (("before", train), ("after", cleaned_df))
    )
    outputs.write_report("cleaning", shape_before.unionByName(shape_after))
    return cleaned_df


def _make_single_splitter(role: Column) -> recipes.Splitter:
    split_cols = {FOLD: F.lit(0), ROLE: role}
    return lambda train, test: splits.append_scoring_rows(
        train.withColumns(split_cols), test, n_folds=1
    )
