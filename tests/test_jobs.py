"""End-to-end job tests with small models, checking that results, files and reports agree."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from claimfold import cli
from claimfold.functions.columns import MissingColumnsError
from claimfold.learners.boosting import BoostingSettings
from claimfold.queries.features_sql import DROP_ALL_DUPLICATES
from claimfold.schema import FEATURES
from claimfold.sources.outputs import OutputFolder
from claimfold.sources.tables import read_policy_tables

SMALL_MODEL_SETTINGS = BoostingSettings(
    rounds=4, max_depth=2, min_leaf_rows=20, l2=1, row_share=0.8
)


@pytest.fixture
def outputs(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="module")
def labels(small_dir) -> pd.Series:
    return (
        pd.read_parquet(f"{small_dir}/policy_train.parquet")
        .set_index("id")
        .target.sort_index()
    )


def read_prediction_strings(outputs: OutputFolder, name: str) -> pd.Series:
    files = Path(outputs.current(name)).glob("*.csv")
    pdf = pd.concat(
        pd.read_csv(file, dtype={"id": int, "target": str}) for file in files
    )
    assert list(pdf.columns) == ["id", "target"]
    return pdf.set_index("id").target.sort_index()


def read_report(outputs: OutputFolder, name: str) -> pd.DataFrame:
    (file,) = Path(outputs.current(f"reports/{name}")).glob("*.json")
    return pd.read_json(file, lines=True)


def test_selection_job_runs_from_cli_with_csv_input(
    spark, medium_dir, tmp_path, outputs
):
    paths = [f"{tmp_path}/train.csv", f"{tmp_path}/test.csv"]
    for df, path in zip(read_policy_tables(spark, medium_dir), paths):
        df.write.csv(path, header=True)
    path_args = f"--train {paths[0]} --test {paths[1]} --output {outputs.root}"
    cli.main(f"train selection {path_args} --set boosting.rounds=20".split())

    importances = spark.read.csv(
        outputs.current("importance"), header=True, inferSchema=True
    ).toPandas()
    assert list(importances.columns) == ["feature", "importance"] and len(
        importances
    ) == len(FEATURES)
    selected_features = [
        name
        for name in FEATURES
        if name in set(importances.feature[importances.importance > 0])
    ]
    assert "ps_car_13" in selected_features and len(selected_features) < len(FEATURES)
    train_pdf, test_pdf = (
        pd.read_parquet(outputs.current(f"policy_{split}"))
        for split in ("train", "test")
    )
    assert (list(train_pdf.columns), len(train_pdf)) == (
        ["id", "target", *selected_features],
        15_000,
    )
    assert (list(test_pdf.columns), len(test_pdf)) == (
        ["id", *selected_features],
        10_000,
    )


def test_cli_lists_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.get_available_queries())
    assert all(line.endswith(".") for line in lines)
