"""Multi-column statistics: profiles, quantiles, cardinalities and levels.

Columns are melted into ``(feature, value)`` rows, so one aggregation with map-side combining
covers them all and skewed values add no extra cost. Nulls are ignored unless a function
documents otherwise.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from claimfold.functions.columns import (
    double_literal,
    literal,
    melt,
    melt_indexed,
    restore_feature_names,
    quoted,
    union_train_test,
)
from claimfold.operators.running import running_sums
from claimfold.schema import DATASET, LABEL, MISSING_SENTINEL, TEST, TRAIN
from claimfold.storage import materialize

# A sketch of 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def common_level_type(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a SQL type that can hold the levels of all the given categorical columns."""
    dtypes = [df.schema[name].dataType for name in columns]
    return (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in dtypes)
        else "string"
    )


def melt_levels(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into ``(*keep, feature, level)`` rows."""
    return melt(df, columns, keep, "level", common_level_type(df, columns))


def table_shapes(df: DataFrame, by: Sequence[str], n_columns: int) -> DataFrame:
    """Return ``n_rows`` and ``n_columns`` for each group of rows."""
    counts = df.groupBy(*by).agg(F.count("*").alias("n_rows"))
    return counts.withColumn("n_columns", F.lit(n_columns))


def dataset_shapes(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``n_columns`` of both datasets."""
    return union_train_test(
        *(table_shapes(df, [], len(df.columns)) for df in (train, test))
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], label: str | None = None
) -> DataFrame:
    """Return the row count ``n`` per ``feature`` and ``value``, plus ``claims`` if given a label.

    Medians, means, quantiles and vocabularies can be derived from the result without another scan.
    """
    label_columns = [label] if label else []
    counts = (
        melt_indexed(df, columns, label_columns)
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(
            F.count("*").alias("n"),
            *[F.sum(name).alias("claims") for name in label_columns],
        )
    )
    return restore_feature_names(counts, columns)


def profile_columns(
    df: DataFrame, columns: Sequence[str], sentinel: int = MISSING_SENTINEL
) -> DataFrame:
    """Count each column's rows, nulls and sentinels, and summarise its remaining values."""
    non_missing_filter = f"FILTER (WHERE value != {sentinel})"
    summary = (
        _exact_value_counts(df, columns)
        .groupBy("feature")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(n) FILTER (WHERE value IS NULL) AS n_nulls"),
            F.expr(f"sum(n) FILTER (WHERE value = {sentinel}) AS n_sentinels"),
            F.expr(f"count(*) {non_missing_filter} AS n_levels"),
            F.expr(f"min(value) {non_missing_filter} AS min_value"),
            F.expr(f"max(value) {non_missing_filter} AS max_value"),
            F.expr(
                f"sum(value * n) {non_missing_filter} / sum(n) {non_missing_filter} AS mean_value"
            ),
        )
    )
    return reindex_by_feature(
        summary, columns, ["n_rows", "n_nulls", "n_sentinels", "n_levels"]
    )


def compute_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``mean_value``."""
    means = (
        melt_indexed(df, columns)
        .groupBy("feature")
        .agg(F.expr("avg(value) mean_value"))
    )
    return reindex_by_feature(restore_feature_names(means, columns), columns)


def compute_medians(counts: DataFrame) -> DataFrame:
    """From :func:`value_counts`, return ``n_present``, exact ``median_value`` and ``n_above``."""
    return (
        _add_cumulative_counts(counts)
        .filter("n_so_far >= (n_total + 1) div 2 AND n_so_far - n <= n_total div 2")
        .groupBy("feature")
        .agg(
            F.expr("max(n_total) AS n_present"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("min(n_so_far) AS up_to_low"),
            F.expr("max(n_so_far) AS up_to_high"),
        )
        .withColumn("median_value", F.expr("IF(low = high, low, low / 2 + high / 2)"))
        .selectExpr(
            "feature",
            "n_present",
            "median_value",
            "n_present - IF(high > median_value, up_to_low, up_to_high) AS n_above",
        )
    )


def quantile_edges(counts: DataFrame, n_bins: int) -> dict[str, list[float]]:
    """From :func:`value_counts`, return each feature's distinct exact bin edges, ascending.

    For n values, edge k is the value at rank ``ceil(k * n / n_bins)``, with ``k < n_bins``.
    """
    previous_edges = f"(n_so_far - n) * {n_bins} div n_total"
    cumulative_edges = f"least(n_so_far * {n_bins} div n_total, {n_bins - 1})"
    edges = _add_cumulative_counts(counts).filter(
        f"{cumulative_edges} > {previous_edges}"
    )
    return dict(
        edges.groupBy("feature").agg(F.sort_array(F.collect_list("value"))).collect()
    )


def assign_bins(df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each feature value with its bin index: the number of edges strictly below it."""
    return df.withColumns(
        {
            name: F.expr(
                " + ".join(
                    f"int({quoted(name)} > {double_literal(e)})" for e in feature_edges
                )
            )
            for name, feature_edges in edges.items()
        }
    )


def bin_summary(counts: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """From labelled :func:`value_counts`, return each non-empty bin's range, rows and claims."""
    entries = [
        f"{literal(f)}, array({', '.join(map(literal, feature_edges))})"
        for f, feature_edges in edges.items()
    ]
    edges_expr = (
        f"CAST(map({', '.join(entries)}) AS MAP<STRING, ARRAY<DOUBLE>>)[feature]"
    )
    bin_no = F.expr(f"size(filter({edges_expr}, edge -> edge < value)) AS bin_no")
    return counts.groupBy("feature", bin_no).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("n").alias("n_rows"),
        F.sum("claims").alias("n_claims"),
    )


def compute_log_histogram(
    df: DataFrame, by: Sequence[str], buckets_per_log_unit: int
) -> DataFrame:
    """Compute each group's log-bucketed histogram of ``value`` (Masson, Rim and Lee, 2019).

    Returns each bucket's count ``n``, its ``low`` and ``high`` values, the ascending cumulative
    count ``n_so_far`` and the group's ``n_total``. Nulls form a zero-count bucket. The log scale
    bounds the number of buckets, and unlike a quantile sketch the result is independent of row order.
    """
    bucket_expr = f"floor(ln(abs(value)) * {buckets_per_log_unit})"
    group_window = Window.partitionBy(*by)
    return (
        df.groupBy(*by, F.signum("value"), F.expr(bucket_expr))
        .agg(
            F.count("value").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .select(
            *by,
            "n",
            "low",
            "high",
            F.sum("n").over(group_window.orderBy("low")).alias("n_so_far"),
            F.sum("n").over(group_window).alias("n_total"),
        )
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return each column's ``n_present`` and its ``quantiles`` at the ascending ``probabilities``.

    Each quantile is an observed value whose rank is off by at most ``rank_error * n``. One scan
    builds a log histogram, which also bounds the error. Only columns whose buckets are too dense
    to meet the tolerance are rescanned with Spark's quantile sketch, which is several times slower.
    """
    ranks = ", ".join(
        f"greatest(ceil({double_literal(p)} * n_total), 1)" for p in probabilities
    )
    low_distance = "rank - (n_so_far - n + 1)"
    high_distance = "n_so_far - rank"
    nearest_bound = f"IF({low_distance} <= {high_distance}, low, high)"
    estimates_df = (
        compute_log_histogram(
            melt_indexed(df, columns), ["feature"], round(8 / rank_error)
        )
        .selectExpr("*", f"explode(array({ranks})) AS rank")
        .filter(f"least({low_distance}, {high_distance}) >= 0")
        .groupBy("feature")
        .agg(
            F.expr("max(n_total) AS n_present"),
            F.expr(f"sort_array(collect_list({nearest_bound})) AS quantiles"),
            F.expr(
                f"max(IF(low = high, 0, least({low_distance}, {high_distance})) / n_total) AS error"
            ),
        )
    )
    estimates_df, within_tolerance = (
        materialize(restore_feature_names(estimates_df, columns)),
        F.col("error") <= rank_error,
    )
    summary = estimates_df.filter(within_tolerance).drop("error")
    if fallback_columns := [
        row.feature for row in estimates_df.filter(~within_tolerance).collect()
    ]:
        # Merging sketches can double their error, hence the factor of two.
        sketch_quantiles = F.percentile_approx(
            "value", list(probabilities), round(2 / rank_error)
        )
        fallback_df = (
            melt(df, fallback_columns)
            .groupBy("feature")
            .agg(F.count("value"), sketch_quantiles)
        )
        summary = summary.union(fallback_df)
    return reindex_by_feature(summary, columns, ["n_present"])


def compute_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact number of distinct values as ``n_levels``."""
    grouped = _exact_value_counts(df, columns).groupBy("feature")
    return reindex_by_feature(
        grouped.agg(F.count("value").alias("n_levels")), columns, ["n_levels"]
    )


def approximate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``n_values`` and a HyperLogLog estimate of its ``n_levels``."""

    def summary_sql(name: str) -> str:
        column = quoted(name)
        # Only integers go into the sketch directly; other types are hashed first.
        hashed = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        sketch_input = (
            f"bigint({column})" if common_level_type(df, [name]) == "bigint" else hashed
        )
        estimate = (
            f"hll_sketch_estimate(hll_sketch_agg({sketch_input}, {_SKETCH_BITS}))"
        )
        return (
            f"struct(count({column}) AS n_values, {estimate} AS n_levels) AS {column}"
        )

    wide_df = df.selectExpr(*map(summary_sql, columns))
    return wide_df.unpivot([], None, "feature", "summary").select(
        "feature", "summary.*"
    )


def level_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Return ``n_rows`` and ``n_claims`` per ``feature`` and ``level``, including null levels."""
    counts = (
        melt_indexed(df, columns, [*by, label], "level", common_level_type(df, columns))
        .groupBy(*by, "feature", "level")
        .agg(F.count("*").alias("n_rows"), F.sum(label).alias("n_claims"))
    )
    return restore_feature_names(counts, columns)


def claim_rate(df: DataFrame, label: str = LABEL) -> float | None:
    """Return the mean label of all rows."""
    return df.agg(F.avg(label)).first()[0]


def level_coverage(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return every ``feature`` and ``level`` in either dataset, with ``n_train`` and ``n_test``."""
    combined_df = union_train_test(train, test)
    counts = (
        melt_indexed(
            combined_df,
            columns,
            [DATASET],
            "level",
            common_level_type(combined_df, columns),
        )
        .filter("level IS NOT NULL")
        .groupBy("feature", "level")
        .agg(
            F.count_if(F.col(DATASET) == TRAIN).alias("n_train"),
            F.count_if(F.col(DATASET) == TEST).alias("n_test"),
        )
    )
    return restore_feature_names(counts, columns)


def reindex_by_feature(
    summary: DataFrame, columns: Sequence[str], count_columns: Sequence[str] = ()
) -> DataFrame:
    """Reindex a summary to exactly one row per feature, filling missing counts with 0.

    ``summary`` must have at most one row per feature.
    """
    features_df = summary.sparkSession.range(1, numPartitions=1).select(
        F.expr(f"explode(array({', '.join(map(literal, columns))})) AS feature")
    )
    return features_df.join(F.broadcast(summary), "feature", "left").fillna(
        0, list(count_columns)
    )


def _exact_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`value_counts`, but includes nulls and counts integers beyond 2**53 exactly."""
    integer_columns = [
        name for name in columns if common_level_type(df, [name]) == "bigint"
    ]
    columns_by_type = {
        "bigint": integer_columns,
        "double": [name for name in columns if name not in integer_columns],
    }
    count_dfs = []
    for value_type, names in columns_by_type.items():
        if names:
            melted_df = melt_indexed(df, names, value_type=value_type)
            counts = restore_feature_names(
                melted_df.groupBy("feature", "value").count(), names
            )
            count_dfs.append(
                counts.selectExpr("feature", "double(value) AS value", "count AS n")
            )
    return reduce(DataFrame.unionByName, count_dfs)


def _add_cumulative_counts(counts: DataFrame) -> DataFrame:
    return running_sums(
        counts.select("feature", "value", "n"), ["feature"], ["value"], ["n"]
    )
