"""Readers for the Parquet tables in a data directory: policies, policy feed and model outputs."""

from pyspark.sql import DataFrame, SparkSession

from claimfold.functions.probability import claim_probability
from claimfold.operators.predictions import MODEL_NAME
from claimfold.schema import FOLD, KEY, PROBABILITY
from claimfold.session import tune_for_wide_rows
from claimfold.storage import join_path

_SMALL_BYTES_PER_CORE = 2 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    tune_for_wide_rows(spark)
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def repartition_if_small(df: DataFrame, key: str = KEY) -> DataFrame:
    """Repartition by ``key`` across all cores if the input is too small for Spark to split.

    Use this before expensive per-row work. Larger inputs are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(n_cores, key)
        if n_bytes < n_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def read_labelled_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled training policies."""
    return read_table(spark, data_dir, "policy_train")


def read_scoring_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the policies to be scored."""
    return read_table(spark, data_dir, "policy_test")


def read_policy_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the labelled and the scoring policies."""
    return read_labelled_policies(spark, data_dir), read_scoring_policies(
        spark, data_dir
    )


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved boosted models, one row per tree node."""
    return read_table(spark, data_dir, "tree_nodes")


def read_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the saved out-of-fold predictions."""
    scores = read_table(spark, data_dir, "holdout_scores")
    return scores.select(KEY, MODEL_NAME, FOLD, PROBABILITY).distinct()


def read_nested_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the saved nested cross-validation predictions."""
    return read_table(spark, data_dir, "nested_scores").distinct()


def read_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the per-fold claim probabilities for the scoring policies."""
    return extract_claim_probability(
        read_table(spark, data_dir, "test_scores")
    ).distinct()


def extract_claim_probability(scores: DataFrame) -> DataFrame:
    """Extract each prediction's claim ``probability`` from ``class_probabilities``."""
    probability = claim_probability(scores, "class_probabilities").alias(PROBABILITY)
    return scores.select(KEY, MODEL_NAME, FOLD, probability)
