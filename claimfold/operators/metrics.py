"""Evaluation metrics for predicted probabilities: Gini, ROC AUC, log loss and custom metrics.

Every function takes grouping columns, so one job evaluates all models and folds. Tied scores count
half. Ranking metrics are null for a group that is missing either class.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimfold.functions.probability import row_log_loss
from claimfold.operators.running import SLICE, running_sums, assign_range_slices
from claimfold.schema import FOLD, KEY, LABEL, PROBABILITY
from claimfold.storage import materialize

# Pair counts overflow 64-bit integers at a few billion rows.
_PAIR_COUNT_TYPE = "DECIMAL(19, 0)"

# Resolution of the approximate AUC: histogram bins per unit of log odds.
_CELLS_PER_LOGIT = 256


def ranking_scores(
    rows: DataFrame,
    by: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
) -> DataFrame:
    """Compute exact ranking metrics for ``score`` in each group.

    Returns ``n_rows``, ``n_claims``, ``n_pairs`` (claim/non-claim pairs), ``n_misordered``,
    ``n_tied``, ``auc``, ``gini`` (2 AUC - 1) and ``raw_gini`` (unnormalised and computed in
    ascending order, so negative for a good model). Rows with a null score are ignored.
    """
    counts = rows.select(
        *by,
        F.col(score).alias("score"),
        F.lit(1).alias("n_rows"),
        F.col(label).alias("n_claims"),
    )
    return ranking_scores_from_counts(counts.filter("score IS NOT NULL"), by)


def ranking_scores_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`ranking_scores` from pre-aggregated rows of ``score, n_rows, n_claims``.

    Rows are first aggregated by score, which removes skew from ties. Pairs are then counted within
    range slices of the scores, and across slices from their totals.
    """
    score_counts = counts.groupBy(*by, "score").agg(
        F.expr("sum(n_claims) AS claims"), F.expr("sum(n_rows - n_claims) AS others")
    )
    sliced, n_slices = assign_range_slices(materialize(score_counts), ["score", *by])
    sliced = sliced.repartitionById(n_slices, SLICE)
    tied_sql = f"CAST(claims AS {_PAIR_COUNT_TYPE}) * others"
    slice_counts = _merge_pair_counts(sliced, [*by, SLICE], "score", "0", tied_sql)
    group_counts = _merge_pair_counts(slice_counts, by, SLICE, "n_misordered", "n_tied")
    return (
        group_counts.selectExpr(
            *by,
            "coalesce(claims + others, 0) AS n_rows",
            "coalesce(claims, 0) AS n_claims",
            f"CAST(claims AS {_PAIR_COUNT_TYPE}) * others AS n_pairs",
            "n_misordered",
            "n_tied",
        )
        .withColumn(
            "gini",
            F.expr(
                "try_divide(double(n_pairs - 2 * n_misordered - n_tied), double(n_pairs))"
            ),
        )
        .selectExpr(
            "*",
            "(gini + 1) / 2 AS auc",
            "try_divide(gini * (n_claims - n_rows), 2 * n_rows) AS raw_gini",
        )
    )


def _merge_pair_counts(
    partial_counts: DataFrame,
    by: Sequence[str],
    order_by: str,
    misordered_sql: str,
    tied_sql: str,
) -> DataFrame:
    """Merge partial counts; each non-claim is misordered with the claims of all preceding rows."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_pairs_sql = f"CAST(coalesce(claims_below, 0) AS {_PAIR_COUNT_TYPE}) * others"
    return (
        partial_counts.withColumn(
            "claims_below", F.sum("claims").over(preceding_window)
        )
        .groupBy(*by)
        .agg(
            F.expr("sum(claims) AS claims"),
            F.expr("sum(others) AS others"),
            F.expr(f"sum({misordered_sql} + {cross_pairs_sql}) AS n_misordered"),
            F.expr(f"sum({tied_sql}) AS n_tied"),
        )
    )


def approximate_auc(
    rows: DataFrame,
    by: Sequence[str] = (),
    tolerance: float = 0.002,
    score: str = PROBABILITY,
    label: str = LABEL,
) -> DataFrame:
    """Return ``n_rows``, ``n_claims``, ``auc`` within ``tolerance``, and ``gini`` per group.

    Probabilities are counted in fixed-width log-odds bins, so only a histogram is shuffled. The
    error is bounded by the pairs that share a bin without being tied. If that bound exceeds
    ``tolerance`` for any group, the exact AUC is computed instead.
    """
    rows = rows.filter(F.col(score).isNotNull())
    clipped_sql = f"least(greatest({score}, 1e-300), 1 - 1e-16)"
    bin_sql = (
        f"floor(ln({clipped_sql} / (1 - {clipped_sql})) * {_CELLS_PER_LOGIT}) AS cell"
    )
    histogram = rows.groupBy(*by, F.expr(bin_sql)).agg(
        F.expr(f"sum({label}) AS claims"),
        F.expr(f"sum(1 - {label}) AS others"),
        F.expr(f"min({score}) < max({score}) AS is_mixed"),
    )
    cumulative_window = Window.partitionBy(*by).orderBy("cell")
    n_pairs = "double(sum(claims)) * sum(others)"
    estimates = materialize(
        histogram.withColumn("others_so_far", F.sum("others").over(cumulative_window))
        .groupBy(*by)
        .agg(
            F.expr("sum(claims + others) AS n_rows"),
            F.expr("sum(claims) AS n_claims"),
            F.expr(
                f"try_divide(sum(claims * (others_so_far - others / 2)), {n_pairs}) AS auc"
            ),
            F.expr(
                f"try_divide(sum(IF(is_mixed, claims / 2 * others, 0)), {n_pairs}) AS error"
            ),
        )
        .withColumn("gini", F.expr("2 * auc - 1"))
    )
    if not estimates.filter(F.col("error") > tolerance).isEmpty():
        estimates = ranking_scores(rows, by, score, label)
    return estimates.select(*by, "n_rows", "n_claims", "auc", "gini")


def calibration(
    rows: DataFrame,
    by: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
) -> DataFrame:
    """Return ``n_rows``, ``n_claims``, ``expected_claims`` and mean ``log_loss`` per group."""
    return rows.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.sum(label).alias("n_claims"),
        F.sum(score).alias("expected_claims"),
        F.avg(row_log_loss(score, label)).alias("log_loss"),
    )


def claims_curve(
    rows: DataFrame,
    by: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
    key: str = KEY,
) -> DataFrame:
    """Rank rows by ascending score, then key, and return the Gini curve's cumulative counts."""
    class_indicators = rows.selectExpr(
        *by, key, score, f"{label} AS claims", f"1 - {label} AS others"
    )
    return running_sums(
        class_indicators, by, [score, key], ["claims", "others"]
    ).selectExpr(
        *by,
        key,
        f"claims AS {label}",
        "claims_so_far + others_so_far AS rank_no",
        "claims_so_far",
        "others_total - others_so_far AS non_claims_above",
        "try_divide(claims_so_far, claims_total) AS claim_share",
    )


@dataclass(frozen=True)
class Metric:
    """A named evaluation metric and its optimisation direction.

    ``measure(rows, by)`` takes rows with ``target`` and ``probability`` and returns one row per
    group with the grouping columns and a column called ``name``.
    """

    name: str
    higher_is_better: bool
    measure: Callable[[DataFrame, Sequence[str]], DataFrame]

    def evaluate(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the grouping columns and the metric as ``score``."""
        return self.measure(rows, by).select(
            *by, F.col(self.name).cast("double").alias("score")
        )

    def mean_over(self, rows: DataFrame, by: Sequence[str]) -> float | None:
        """Return the unweighted mean of the groups' scores."""
        return self.evaluate(rows, by).agg(F.avg("score")).first()[0]


GINI = Metric("gini", True, ranking_scores)
AUC = Metric("auc", True, ranking_scores)
LOG_LOSS = Metric("log_loss", False, calibration)


def rank_models(
    rows: DataFrame, metrics: Sequence[Metric], model: str, fold: str = FOLD
) -> DataFrame:
    """Rank models by each metric's mean across folds; means equal to nine decimal places tie.

    Folds where a metric is null are excluded from its mean.
    """
    mean_scores = [
        metric.evaluate(rows, [model, fold])
        .filter("score IS NOT NULL")
        .groupBy(model)
        .agg(
            F.count("*").cast("int").alias("n_folds"),
            F.avg("score").alias("mean_score"),
        )
        .select(F.lit(metric.name).alias("metric_name"), "*")
        .withColumn(
            "_cost", F.round("mean_score", 9) * (-1 if metric.higher_is_better else 1)
        )
        for metric in metrics
    ]
    rank_window = Window.partitionBy("metric_name").orderBy("_cost")
    ranked = reduce(DataFrame.unionByName, mean_scores).withColumn(
        "rank_no", F.rank().over(rank_window)
    )
    return ranked.drop("_cost")
