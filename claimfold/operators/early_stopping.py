"""Early stopping applied to recorded validation curves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfold.operators.running import running_minimum


def find_stopping_rounds(
    curves: DataFrame, by: Sequence[str], patience: int, higher_is_better: Column
) -> DataFrame:
    """Find the early stopping round of each ``(round_no, score)`` curve.

    A curve stops at the first round at least ``patience`` rounds after the best so far; only a
    strictly better score replaces the best. Returns ``best_round``, ``best_score``,
    ``stop_round`` and ``stopped_early``. Null scores and duplicate rows are dropped.
    ``higher_is_better`` may depend on the columns in ``by``.
    """
    points = (
        curves.filter("score IS NOT NULL").select(*by, "round_no", "score").distinct()
    )
    cost = F.when(higher_is_better, -F.col("score")).otherwise(F.col("score"))
    candidates = points.select(
        *by, "round_no", F.struct(cost.alias("cost"), "round_no", "score").alias("best")
    )
    stop_condition = f"round_no >= best_so_far.round_no + {patience}L"
    return (
        running_minimum(candidates, by, ["round_no"], "best")
        .groupBy(*by)
        .agg(
            F.expr(
                f"min(struct(round_no, best_so_far)) FILTER (WHERE {stop_condition}) AS first_stop"
            ),
            F.expr("max(struct(round_no, best_so_far)) AS last_point"),
        )
        .withColumn("ending", F.coalesce("first_stop", "last_point"))
        .selectExpr(
            *by,
            "ending.best_so_far.round_no AS best_round",
            "ending.best_so_far.score AS best_score",
            "ending.round_no AS stop_round",
            "first_stop IS NOT NULL AS stopped_early",
        )
    )
