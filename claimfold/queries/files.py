"""Queries for CSV ingestion, prediction exports and the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfold.functions.missing import sentinel_to_null
from claimfold.learners.level_rates import CategoryRateBaseline
from claimfold.operators.metrics import GINI
from claimfold.operators.predictions import (
    MODEL_NAME,
    coverage,
    fold_average,
    join_labels,
)
from claimfold.operators.splits import INNER_SPLIT, OUTER_SPLIT
from claimfold.plans import presets
from claimfold.schema import FEATURES, KEY, LABELLED_SCHEMA, SCORING_SCHEMA
from claimfold.sources import csv_lines, tables
from claimfold.sources.outputs import STACKING_DECIMALS, OutputFolder
from claimfold.sources.run_log import RunLog, compare_parameters

LABELLED_FILE_PREFIX = "train_"
SCORING_FILE_PREFIX = "test_"


def csv_load_labelled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the labelled CSV files into a typed table and quarantine invalid lines.

    A valid line has the expected field count, only numeric or null values, an id, and a label of
    0 or 1. Rows keep their file name and line number; duplicates and sentinels are preserved.
    """
    lines = _read_csv_lines(spark, data_dir).filter(
        F.col("file_name").startswith(LABELLED_FILE_PREFIX)
    )
    accepted, rejected = csv_lines.load_lines(lines, LABELLED_SCHEMA)
    outputs = OutputFolder(spark, output_dir)
    outputs.write_table("labelled_quarantine", rejected)
    return outputs.write_table("labelled", accepted)


def csv_load_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the unlabelled CSV files, quarantine invalid lines and convert sentinels to null.

    A valid line has the expected field count, only numeric or null values, and an id.
    """
    lines = _read_csv_lines(spark, data_dir).filter(
        F.col("file_name").startswith(SCORING_FILE_PREFIX)
    )
    accepted, rejected = csv_lines.load_lines(lines, SCORING_SCHEMA)
    outputs = OutputFolder(spark, output_dir)
    outputs.write_table("scoring_quarantine", rejected)
    return outputs.write_table("scoring", sentinel_to_null(accepted, FEATURES))


def csv_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's lines by the first validation check they fail.

    The statuses, in order, are blank, header, cell_count, bad_id, bad_target, bad_feature,
    repeated_id and ok. Each is reported with its first matching line.
    """
    lines = _read_csv_lines(spark, data_dir)
    is_labelled = F.col("file_name").startswith(LABELLED_FILE_PREFIX)
    return csv_lines.build_validation_report(
        [
            (lines.filter(is_labelled), LABELLED_SCHEMA),
            (lines.filter(~is_labelled), SCORING_SCHEMA),
        ]
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each input file's column types and report mismatches between files.

    Columns are inferred as bigint, double or string. ``common_type`` is the widest type across all
    files, and therefore the one to declare in the schema.
    """
    return csv_lines.infer_types(_read_csv_lines(spark, data_dir))


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled table as CSV at full precision, and read it back."""
    train = tables.read_labelled_policies(spark, data_dir)
    return OutputFolder(spark, output_dir).write_csv(
        "policy_train.csv", tables.repartition_if_small(train)
    )


def csv_sink_fixed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a baseline submission with six decimal places, and return the formatted strings."""
    train, test = tables.read_policy_tables(spark, data_dir)
    baseline = CategoryRateBaseline(presets.VEHICLE_MODEL).fit(train).transform(test)
    outputs = OutputFolder(spark, output_dir)
    return outputs.write_predictions("submission", baseline, decimals=STACKING_DECIMALS)


def submission_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's fold-averaged submission at full precision, and read them back.

    Failed predictions and ids absent from the scoring table are excluded; the mean is computed
    over the remaining folds.
    """
    averages = fold_average(
        tables.read_fold_predictions(spark, data_dir), [MODEL_NAME, KEY]
    )
    matched_df = averages.join(
        tables.read_scoring_policies(spark, data_dir), KEY, "left_semi"
    )
    outputs = OutputFolder(spark, output_dir)
    outputs.write_model_predictions("submissions", matched_df.filter("n_models > 0"))
    return outputs.read_model_predictions("submissions")


def holdout_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's out-of-fold predictions with six decimal places, and read the lines back.

    Only labelled policies are written. Failed predictions are written as empty fields.
    """
    predictions = tables.read_holdout_predictions(spark, data_dir)
    matched_df = predictions.join(
        tables.read_labelled_policies(spark, data_dir), KEY, "left_semi"
    )
    outputs = OutputFolder(spark, output_dir)
    outputs.write_model_predictions("stacking", matched_df, STACKING_DECIMALS)
    key = F.substring_index("csv_line", ",", 1).cast("bigint").alias(KEY)
    return outputs.read_model_lines("stacking").select(MODEL_NAME, key, "csv_line")


def prediction_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each model's prediction coverage of the labelled ids before stacking."""
    predictions = tables.read_holdout_predictions(spark, data_dir)
    return coverage(predictions, tables.read_labelled_policies(spark, data_dir))


def run_log_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str = "nested-validation",
) -> DataFrame:
    """Append the saved nested validation's settings and mean Gini to the run log, and return it.

    Existing entries are returned unchanged, including malformed ones. The append is idempotent for
    a given ``run_name`` and output directory.
    """
    predictions = tables.read_nested_predictions(spark, data_dir)
    labelled_df = join_labels(
        predictions, tables.read_labelled_policies(spark, data_dir)
    )
    mean_gini = GINI.mean_over(labelled_df, [OUTER_SPLIT, INNER_SPLIT])

    log = RunLog(spark, OutputFolder(spark, output_dir).folder("run_log"))
    log.start_from(tables.read_table(spark, data_dir, "run_log"))
    log.append(run_name, presets.to_run_log_params(presets.LEAFWISE), mean_gini)
    is_new = F.col("run_name").eqNullSafe(run_name).alias("is_new")
    return log.read().select("run_id", "params", "local_score", is_new)


def parameter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged runs, grouped by numeric parameter and value.

    Aborted runs are included in ``n_runs`` but not in the scores. Ties for the best run are broken
    by lowest id.
    """
    return compare_parameters(tables.read_table(spark, data_dir, "run_log"))


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.repartition_if_small(
        tables.read_table(spark, data_dir, "policy_csv_lines"), "line_no"
    )
