"""Aggregate saved predictions: fold averages, repeated holdouts and stacking inputs.

Inputs must have ``id`` and ``probability`` (null where scoring failed) and no duplicate rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfold.schema import KEY, LABEL, PROBABILITY

MODEL_NAME = "model_name"


def model_column(model: str) -> str:
    """Return the name of a base model's probability column."""
    return f"p_{model}"


def join_labels(predictions: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Inner-join non-null predictions with their policy labels."""
    scored_df = predictions.filter(F.col(PROBABILITY).isNotNull())
    return scored_df.join(labelled_df.select(KEY, LABEL), KEY)


def fold_average(predictions: DataFrame, by: Sequence[str] = (KEY,)) -> DataFrame:
    """Return each group's mean ``probability`` and its non-null prediction count, ``n_models``."""
    return predictions.groupBy(*by).agg(
        F.count(PROBABILITY).cast("int").alias("n_models"),
        F.avg(PROBABILITY).alias(PROBABILITY),
    )


def aggregate_holdouts(
    predictions: DataFrame,
    labelled_df: DataFrame,
    holdout_col: str,
    models_per_holdout: int,
) -> DataFrame:
    """Aggregate overlapping holdouts into one row per labelled policy.

    ``mean_probability`` is null for a policy that was never held out. ``stacking_value`` sums the
    per-holdout means instead, so it is 0 for such a policy and grows with every holdout.
    """
    totals = (
        predictions.filter(F.col(PROBABILITY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count("*").cast("int").alias("n_predictions"),
            F.count_distinct(holdout_col).cast("int").alias("n_holdouts"),
            F.avg(PROBABILITY).alias("mean_probability"),
            (F.sum(PROBABILITY) / models_per_holdout).alias("stacking_value"),
        )
    )
    all_policies_df = labelled_df.select(KEY).join(totals, KEY, "left")
    return all_policies_df.fillna(0, ["n_predictions", "n_holdouts", "stacking_value"])


def build_meta_features(
    predictions: DataFrame, models: Sequence[str], by: Sequence[str] = (KEY,)
) -> DataFrame:
    """Pivot ``models`` into ``p_<model>`` columns with the mean probability per group."""
    model_name = F.col(MODEL_NAME)
    probability = F.col(PROBABILITY)
    columns = [
        F.avg(F.when(model_name == m, probability)).alias(model_column(m))
        for m in models
    ]
    valid_df = predictions.filter(model_name.isin(*models) & probability.isNotNull())
    return valid_df.groupBy(*by).agg(*columns)


def coverage(predictions: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Count each model's scored, failed, absent and unknown ids relative to ``labelled_df``."""
    known_ids = labelled_df.select(KEY, F.lit(True).alias("is_known"))
    return (
        predictions.join(known_ids, KEY, "left")
        .groupBy(MODEL_NAME)
        .agg(
            F.expr(f"count_if(is_known AND {PROBABILITY} IS NOT NULL) AS n_scored"),
            F.expr(f"count_if(is_known AND {PROBABILITY} IS NULL) AS n_failed"),
            F.expr(f"{labelled_df.count()} - count(is_known) AS n_absent"),
            F.expr("count_if(is_known IS NULL) AS n_unknown"),
        )
    )
