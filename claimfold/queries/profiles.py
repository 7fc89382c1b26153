"""Data profiling for the policy tables: missing values, ranges, quantiles and cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfold.functions.columns import union_train_test
from claimfold.functions.missing import fill_missing, sentinel_count, sentinel_to_null
from claimfold.operators import statistics
from claimfold.schema import CATEGORICAL_FEATURES, DATASET, FEATURES, LABEL, TEST, TRAIN
from claimfold.sources.outputs import OutputFolder
from claimfold.sources.tables import read_labelled_policies, read_policy_tables
from claimfold.storage import materialize

N_BINS = 10
RANK_ERROR = 0.001


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature in train and test: missing values, cardinality, range and mean.

    Nulls and sentinels are counted separately and excluded from the other statistics.
    """
    tables = read_policy_tables(spark, data_dir)
    return union_train_test(
        *(statistics.profile_columns(df, FEATURES) for df in tables)
    )


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each feature's non-missing values.

    For an even count, the two middle values are averaged. ``n_above`` is the number of values
    strictly greater than the median.
    """
    medians = statistics.compute_medians(
        statistics.value_counts(_load_with_nulls(spark, data_dir), FEATURES)
    )
    return statistics.reindex_by_feature(medians, FEATURES, ["n_present", "n_above"])


def column_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's median in one scan, with a relative rank error of at most 0.001."""
    train = _load_with_nulls(spark, data_dir)
    estimates = statistics.approximate_quantiles(train, FEATURES, [0.5], RANK_ERROR)
    return estimates.selectExpr("feature", "n_present", "quantiles[0] AS median_value")


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each feature's non-missing values."""
    train = sentinel_to_null(read_labelled_policies(spark, data_dir), FEATURES)
    return statistics.compute_means(train, FEATURES)


def level_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality across train and test to help choose its encoding.

    The sentinel counts as a level and null does not. The standard error is below one percent.
    """
    all_policies = union_train_test(*read_policy_tables(spark, data_dir))
    return statistics.approximate_cardinalities(all_policies, FEATURES)


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact cardinality in train, counting missing as one level."""
    return statistics.compute_cardinalities(
        _load_with_sentinels(spark, data_dir), FEATURES
    )


def category_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute policy count, claim count and claim rate per categorical level, plus the prior.

    The sentinel counts as a level. Null does not, but those rows still contribute to the prior
    (the overall claim rate).
    """
    train = read_labelled_policies(spark, data_dir)
    return (
        statistics.level_counts(train, CATEGORICAL_FEATURES)
        .filter("level IS NOT NULL")
        .withColumnRenamed("level", "level_code")
        .withColumn("claim_rate", F.expr("n_claims / n_rows"))
        .withColumn("prior", F.lit(statistics.claim_rate(train)).cast("double"))
    )


def target_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled policies and their claims, and compute the overall claim rate."""
    return read_labelled_policies(spark, data_dir).agg(
        F.count("*").alias("n_rows"),
        F.sum(LABEL).alias("n_claims"),
        F.avg(LABEL).alias("prior"),
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the train and test tables."""
    return statistics.dataset_shapes(*read_policy_tables(spark, data_dir))


def level_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each categorical level appears in train, test or both.

    A ``test_only`` level is unseen in training, so it has no fitted encoding.
    """
    presence = (
        "CASE WHEN n_test = 0 THEN 'train_only' WHEN n_train = 0 THEN 'test_only' END"
    )
    return (
        statistics.level_coverage(
            *read_policy_tables(spark, data_dir), CATEGORICAL_FEATURES
        )
        .withColumnRenamed("level", "level_code")
        .withColumn("presence", F.expr(f"coalesce({presence}, 'both')"))
    )


def claim_rate_by_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate policies and claims by the number of missing features per policy.

    This shows whether missingness predicts claims and whether its distribution differs between
    train and test. Nulls and sentinels both count as missing.
    """
    return (
        union_train_test(*read_policy_tables(spark, data_dir))
        .groupBy(sentinel_count(FEATURES, count_nulls=True).alias("n_missing"))
        .agg(
            F.count_if(F.col(DATASET) == TRAIN).alias("n_train"),
            F.count_if(F.col(DATASET) == TEST).alias("n_test"),
            F.count_if(F.col(LABEL) == 1).alias("n_claims"),
        )
        .withColumn("claim_rate", F.try_divide("n_claims", "n_train"))
    )


def quantile_bins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bin each feature at its exact deciles, write the binned table and summarise the bins.

    Nulls are filled with the sentinel, which is binned like any other value. Equal values share a
    bin, so a feature may have fewer than ten bins.
    """
    train = _load_with_sentinels(spark, data_dir)
    counts = materialize(statistics.value_counts(train, FEATURES, LABEL))
    edges = statistics.quantile_edges(counts, N_BINS)
    OutputFolder(spark, output_dir).write_table(
        "binned", statistics.assign_bins(train, edges)
    )
    return statistics.bin_summary(counts, edges)


def quantile_bins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's deciles in one scan, with a relative rank error of at most 0.001."""
    probabilities = [i / N_BINS for i in range(1, N_BINS)]
    train = _load_with_sentinels(spark, data_dir)
    return (
        statistics.approximate_quantiles(train, FEATURES, probabilities, RANK_ERROR)
        .selectExpr("*", f"explode(sequence(1, {len(probabilities)})) AS edge_no")
        .selectExpr("feature", "edge_no", "quantiles[edge_no - 1] AS edge_value")
    )


def _load_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentinel_to_null(read_labelled_policies(spark, data_dir), FEATURES)


def _load_with_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_missing(read_labelled_policies(spark, data_dir), FEATURES)
