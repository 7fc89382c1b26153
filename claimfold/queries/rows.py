"""Individual preprocessing steps for policies: projections, missing values, flags and lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfold.functions import columns, interactions, missing
from claimfold.operators import duplicates, joins, statistics
from claimfold.operators.indicators import CentreFlagger
from claimfold.operators.predictions import fold_average
from claimfold.plans import features as recipes
from claimfold.plans import presets
from claimfold.schema import (
    CALCULATED_PREFIX,
    CATEGORICAL_FEATURES,
    CATEGORICAL_TOKEN,
    DATASET,
    FEATURES,
    BINARY_TOKEN,
    KEY,
    LABEL,
    PROBABILITY,
    CONTINUOUS_FEATURES,
)
from claimfold.sources import outputs, tables
from claimfold.sources.tables import read_labelled_policies, read_policy_tables

HEAD_ROWS = 5


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the preset features for depth-wise boosting, in their listed order."""
    train = read_labelled_policies(spark, data_dir)
    return columns.select_columns(train, [KEY, *presets.SELECTED_FEATURES])


def split_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, label and feature array of each labelled policy."""
    train = read_labelled_policies(spark, data_dir)
    feature_array = columns.as_array(columns.get_feature_columns(train)).alias(
        "features"
    )
    return train.select(KEY, LABEL, feature_array)


def drop_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the calculated features, which are not predictive of claims."""
    return columns.drop_by_prefix(
        read_labelled_policies(spark, data_dir), CALCULATED_PREFIX
    )


def select_by_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key and the columns whose names contain the categorical token."""
    train = read_labelled_policies(spark, data_dir)
    return train.select(
        KEY, *columns.names_containing(train.columns, CATEGORICAL_TOKEN)
    )


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sentinel feature values in the labelled policies with null."""
    return missing.sentinel_to_null(read_labelled_policies(spark, data_dir), FEATURES)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing feature values in the labelled policies with the sentinel."""
    return missing.fill_missing(read_labelled_policies(spark, data_dir), FEATURES)


def map_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each categorical column to string, replacing nulls with a placeholder."""
    train = read_labelled_policies(spark, data_dir).select(KEY, *CATEGORICAL_FEATURES)
    placeholder = F.lit(interactions.MISSING_TEXT)
    return columns.map_columns(
        train, CATEGORICAL_FEATURES, lambda c: F.coalesce(c.cast("string"), placeholder)
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five labelled policies with the lowest ids."""
    return read_labelled_policies(spark, data_dir).orderBy(KEY).limit(HEAD_ROWS)


def scale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the regional ratings of all policies by ten."""
    return recipes.scale_regional_ratings(_load_all_policies(spark, data_dir)).select(
        DATASET, KEY, *presets.REGIONAL_RATINGS
    )


def row_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sentinel values in each policy row."""
    n_sentinels = missing.sentinel_count(FEATURES).alias("n_sentinels")
    return _load_all_policies(spark, data_dir).select(DATASET, KEY, n_sentinels)


def product_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product of the vehicle and regional ratings used by the stacked ensemble."""
    product = interactions.products([presets.STACKED_PRODUCT])
    return (
        _load_all_policies(spark, data_dir)
        .withColumns(product)
        .select(DATASET, KEY, *product)
    )


def pairwise_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one product column for each pair of continuous features."""
    products = interactions.pairwise_products(CONTINUOUS_FEATURES)
    return (
        _load_all_policies(spark, data_dir)
        .withColumns(products)
        .select(DATASET, KEY, *products)
    )


def above_median_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag non-binary feature values above the training set median."""
    return _build_centre_flags(spark, data_dir, "median")


def above_mean_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag non-binary feature values above the training set mean."""
    return _build_centre_flags(spark, data_dir, "mean")


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join scoring policies to claim statistics by vehicle model; unmatched rows get nulls."""
    train, test = read_policy_tables(spark, data_dir)
    joined = joins.lookup_join(
        test, _aggregate_vehicle_claims(train), [presets.VEHICLE_MODEL]
    )
    return joined.select(KEY, presets.VEHICLE_MODEL, "n_rows", "claim_rate")


def lookup_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each scoring policy's claim rate by vehicle model, defaulting to the overall rate."""
    train, test = read_policy_tables(spark, data_dir)
    prior = F.lit(statistics.claim_rate(train))
    join_keys = [presets.VEHICLE_MODEL]
    joined = joins.lookup_with_default(
        test, _aggregate_vehicle_claims(train), join_keys, "claim_rate", prior
    )
    return joined.select(KEY, "claim_rate")


def anti_join_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policy ids and labels, excluding duplicates with conflicting labels."""
    train = read_labelled_policies(spark, data_dir)
    duplicates_df = duplicates.duplicate_groups(train, recipes.duplicate_key())
    return joins.exclude_ids(
        train.select(KEY, LABEL), duplicates_df.filter("labels_conflict")
    )


def align_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each policy's label to its mean out-of-fold and mean nested predictions by id."""
    predictions = {
        "out_of_fold": tables.read_holdout_predictions(spark, data_dir),
        "nested": tables.read_nested_predictions(spark, data_dir),
    }
    means = [
        fold_average(df).selectExpr(KEY, f"{PROBABILITY} {name}")
        for name, df in predictions.items()
    ]
    return joins.align_by_id(
        read_labelled_policies(spark, data_dir).select(KEY, LABEL), *means
    )


def positive_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the positive-class (claim) probability from each saved prediction."""
    return tables.read_fold_predictions(spark, data_dir)


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of all saved predictions for each scored id, as ``(id, target)``."""
    return outputs.format_predictions(
        fold_average(tables.read_fold_predictions(spark, data_dir))
    )


def _load_all_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.union_train_test(*read_policy_tables(spark, data_dir))


def _build_centre_flags(
    spark: SparkSession, data_dir: str, statistic: str
) -> DataFrame:
    flagger = CentreFlagger(
        columns.names_not_containing(FEATURES, BINARY_TOKEN), [statistic]
    )
    model = flagger.fit(read_labelled_policies(spark, data_dir))
    flagged = model.transform(_load_all_policies(spark, data_dir))
    return flagged.select(DATASET, KEY, *model.flags_of(statistic))


def _aggregate_vehicle_claims(train: DataFrame) -> DataFrame:
    agg_exprs = F.count("*").alias("n_rows"), F.avg(LABEL).alias("claim_rate")
    return train.groupBy(presets.VEHICLE_MODEL).agg(*agg_exprs)
