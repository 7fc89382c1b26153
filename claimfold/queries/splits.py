"""Train/validation split strategies for the claim jobs, applied to the labelled policies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfold.operators import splits
from claimfold.operators.running import add_row_numbers
from claimfold.plans import presets
from claimfold.schema import FIT, FOLD, KEY, LABEL, ROLE, VALID
from claimfold.sources.tables import read_labelled_policies

# Tables with more rows than this are split at this row number; all others are split 80/20.
ORDERED_SPLIT_CUTOFF = 500_000


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every labelled policy to one of five random folds of equal size."""
    return splits.kfold(_labels(spark, data_dir), presets.N_FOLDS, presets.KFOLD_SEED)


def stratified_kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every labelled policy to one of three random folds, stratified by label."""
    labels = _labels(spark, data_dir)
    return splits.stratified_kfold(
        labels, presets.N_STACKING_FOLDS, presets.STACKING_SEED
    )


def stratified_shuffle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate three independent, stratified 80/20 splits of exact size."""
    splits_df = splits.stratified_shuffle_split(
        _labels(spark, data_dir),
        presets.N_REPEATS,
        presets.HOLDOUT_SHARE,
        presets.FOREST_SEED,
    )
    return splits_df.select(splits.SPLIT_NO, KEY, LABEL, ROLE)


def nested_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate nine stratified 64/16/20 splits from three outer and three inner splits."""
    seeds = presets.OUTER_SEED, presets.INNER_SEED
    labels = _labels(spark, data_dir)
    splits_df = splits.nested_split(
        labels, presets.N_REPEATS, presets.HOLDOUT_SHARE, *seeds
    )
    return splits_df.select(splits.OUTER_SPLIT, splits.INNER_SPLIT, KEY, LABEL, ROLE)


def ordered_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled policies in id order: training rows first, then validation rows."""
    numbered = add_row_numbers(
        read_labelled_policies(spark, data_dir).select(KEY), [], [KEY]
    )
    cutoff = F.expr(
        f"IF(group_rows > {ORDERED_SPLIT_CUTOFF}, {ORDERED_SPLIT_CUTOFF}, group_rows * 4 div 5)"
    )
    role = F.when(F.col("row_no") <= cutoff, FIT).otherwise(VALID)
    return numbered.select(KEY, "row_no", role.alias(ROLE))


def filter_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training policies for each of the five folds."""
    folds_df = splits.assign_folds_by_key(_labels(spark, data_dir), presets.N_FOLDS)
    return splits.filter_by_role(
        splits.expand_fold_roles(folds_df, presets.N_FOLDS), FIT
    ).select(FOLD, KEY, LABEL)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled_policies(spark, data_dir).select(KEY, LABEL)
