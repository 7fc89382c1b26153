"""Queries that combine saved predictions into stacking meta-features and a blended submission."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimfold.functions.columns import union_train_test
from claimfold.learners.logistic import LogisticRegression
from claimfold.learners.stacking import blender_scores
from claimfold.operators.metrics import calibration
from claimfold.operators.predictions import (
    MODEL_NAME,
    aggregate_holdouts,
    build_meta_features,
    model_column,
)
from claimfold.operators.splits import OUTER_SPLIT
from claimfold.plans.presets import BASE_MODELS, N_REPEATS, N_STACKING_FOLDS
from claimfold.schema import FOLD, KEY, LABEL, PROBABILITY
from claimfold.sources import tables
from claimfold.sources.outputs import STACKING_DECIMALS, OutputFolder
from claimfold.storage import materialize

MODELS = list(BASE_MODELS)
INPUT_COLUMNS = [model_column(name) for name in MODELS]


def repeated_holdout_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate overlapping holdout predictions per labelled policy and write the result.

    The output file contains ``stacking_value``, a sum over holdouts. ``mean_probability`` is the
    calibrated alternative.
    """
    predictions = tables.read_nested_predictions(spark, data_dir)
    train = tables.read_labelled_policies(spark, data_dir)
    aggregated = materialize(
        aggregate_holdouts(predictions, train, OUTER_SPLIT, N_REPEATS)
    )
    outputs = OutputFolder(spark, output_dir)
    outputs.write_predictions(
        "stacking", aggregated, "stacking_value", STACKING_DECIMALS
    )
    return aggregated


def stack_meta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build meta-features from out-of-fold (train) and fold-averaged (test) predictions.

    Returns one row per known policy with a prediction from at least one base model. Missing
    predictions are null.
    """
    return union_train_test(
        _load_labelled_inputs(spark, data_dir), _load_scoring_inputs(spark, data_dir)
    )


def stacker_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the logistic regression blender, and report its coefficients and log loss.

    Trains on the labelled policies with predictions from every base model. The result is empty
    unless those policies include both classes.
    """
    train_df = materialize(_load_labelled_inputs(spark, data_dir).dropna())
    fitted_model = LogisticRegression(INPUT_COLUMNS).fit(train_df)
    model = OutputFolder(spark, output_dir).write_model("blender", fitted_model)
    terms = dict(zip(["intercept", *MODELS], model.coefficients.get(0, [])))
    term_map = F.map_from_arrays(F.lit(list(terms)), F.lit(list(terms.values())))
    coefficients = F.explode(term_map.cast("map<string, double>")).alias(
        "term", "coefficient"
    )
    return calibration(model.transform(train_df)).select(
        coefficients, "n_rows", "log_loss"
    )


def stacker_cv_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blender's cross-validated AUC, or no rows if any fold lacks a class."""
    train_df = materialize(_load_labelled_inputs(spark, data_dir).dropna())
    scores = blender_scores(
        LogisticRegression(INPUT_COLUMNS), train_df, N_STACKING_FOLDS
    )
    model_window = Window.partitionBy(MODEL_NAME)
    return (
        scores.withColumn("mean_auc", F.avg("auc").over(model_window))
        .withColumn("n_scored", F.count("auc").over(model_window))
        .filter(F.col("n_scored") == N_STACKING_FOLDS)
        .select(FOLD, "n_rows", "n_claims", "auc", "mean_auc")
    )


def stack_saved_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend saved predictions into a submission and report how many policies lack an input."""
    model = LogisticRegression(INPUT_COLUMNS).fit(
        _load_labelled_inputs(spark, data_dir)
    )
    complete_inputs = _load_scoring_inputs(spark, data_dir).dropna()
    scored = materialize(model.transform(complete_inputs).select(KEY, PROBABILITY))

    outputs = OutputFolder(spark, output_dir)
    n_policies = tables.read_scoring_policies(spark, data_dir).count()
    coverage = scored.selectExpr(
        f"{n_policies} n_policies", f"{n_policies} - count(*) n_lacking_input"
    )
    outputs.write_report("coverage", coverage)
    outputs.write_predictions("submission", scored.dropna())
    return scored.dropna()


def _load_labelled_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    meta_features = build_meta_features(
        tables.read_holdout_predictions(spark, data_dir), MODELS
    )
    return (
        tables.read_labelled_policies(spark, data_dir)
        .select(KEY, LABEL)
        .join(meta_features, KEY)
    )


def _load_scoring_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    meta_features = build_meta_features(
        tables.read_fold_predictions(spark, data_dir), MODELS
    )
    return meta_features.join(
        tables.read_scoring_policies(spark, data_dir), KEY, "left_semi"
    )
