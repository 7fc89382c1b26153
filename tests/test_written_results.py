"""Test that query output files are readable and consistent with the returned results."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from claimfold.cli import get_available_queries
from claimfold.sources.outputs import OutputFolder


@pytest.fixture
def run(spark, small_dir, tmp_path):
    def run_query(query_name: str, output_name: str) -> tuple[pd.DataFrame, Path]:
        result = get_available_queries()[query_name](
            spark, small_dir, str(tmp_path)
        ).toPandas()
        return result, Path(OutputFolder(spark, str(tmp_path)).current(output_name))

    return run_query


def test_binned_table_matches_reported_bin_counts(run):
    bins, path = run("quantile_bins", "binned")
    binned = pd.read_parquet(path)
    for feature, group in bins.groupby("feature"):
        assert binned[feature].value_counts().to_dict() == dict(
            zip(group.bin_no, group.n_rows)
        )


def test_cleaning_report_counts_rows_before_and_after_deduplication(run):
    cleaned, path = run("drop_all_duplicates", "reports/cleaning")
    report = pd.read_json(next(path.glob("*.json")), lines=True)
    assert dict(zip(report.stage, report.n_rows)) == {
        "before": 1500,
        "after": len(cleaned),
    }


@pytest.mark.parametrize(
    ("query", "written", "column"),
    [
        ("saved_model_scoring", "submission", "probability"),
        ("repeated_holdout_predictions", "stacking", "stacking_value"),
    ],
)
def test_prediction_files_match_returned_values(run, query, written, column):
    result, path = run(query, written)
    predictions = pd.concat(map(pd.read_csv, path.glob("*.csv"))).set_index(
        "id", verify_integrity=True
    )
    assert len(predictions) == len(result)
    np.testing.assert_allclose(
        predictions.target[result.id], result[column], atol=5.1e-7
    )
