"""Test CSV ingestion, outputs, the run log and keyed tables, including failures and reruns."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from claimfold import storage
from claimfold.queries.files import csv_load_labelled
from claimfold.sources import csv_lines
from claimfold.sources.keyed_table import BUCKETS_SETTING, KeyedTable
from claimfold.sources.outputs import OutputFolder
from claimfold.sources.tables import read_table, repartition_if_small

SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("target", IntegerType())
    .add("x", DoubleType())
)

# Synthetic CSV input in which most lines have one data quality issue.
CSV_LINES = [
    "id,target,x\r",
    "1,0,0.5",
    " 2.0 ,1e0,NA\r",
    "",
    "id,target,x",
    "3,0",
    "P-4,0,1",
    "5,2,1",
    "6,,1",
    "7,1,7d",
    "1,1,-1",
]


def write_csv_file(folder: Path, *lines: str, name: str = "policies.csv") -> str:
    (folder / name).write_text("\n".join(lines) + "\n")
    return str(folder / name)


def test_line_numbers_are_continuous_across_file_splits(
    spark, tmp_path, configure, many_slices
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    for name in "ab":
        write_csv_file(tmp_path, *[f"{name}{n}" for n in range(1, 2001)], name=name)
    lines = csv_lines.read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 4000
    assert all(text == f"{name}{line_no}" for name, line_no, text in lines)


def test_loads_valid_rows_and_quarantines_invalid_lines(spark, tmp_path):
    lines_df = csv_lines.read_lines(spark, write_csv_file(tmp_path, *CSV_LINES))
    accepted_df, rejected_df = csv_lines.load_lines(lines_df, SCHEMA)
    assert sorted(row[1:] for row in accepted_df.collect()) == [
        (2, 1, 0, 0.5),
        (3, 2, 1, None),
        (11, 1, 1, -1.0),
    ]
    assert sorted(row[1:] for row in rejected_df.collect()) == [
        (6, "3,0", "cell_count"),
        (7, "P-4,0,1", "bad_id"),
        (8, "5,2,1", "bad_target"),
        (9, "6,,1", "bad_target"),
        (10, "7,1,7d", "bad_feature"),
    ]
    report_rows = csv_lines.build_validation_report([(lines_df, SCHEMA)]).collect()
    report = {row.verdict: row[2:] for row in report_rows}
    assert (report["ok"], report["repeated_id"], report["header"]) == (
        (2, 2),
        (1, 11),
        (2, 1),
    )


def test_distinguishes_files_with_same_basename(spark, tmp_path):
    for folder in ("x", "y +z"):
        (tmp_path / folder).mkdir()
        write_csv_file(tmp_path / folder, folder, name="train.csv")
    lines = csv_lines.read_lines(spark, f"{tmp_path}/*/train.csv").collect()
    assert sorted(lines) == [("x/train.csv", 1, "x"), ("y +z/train.csv", 1, "y +z")]


def test_loads_headerless_file_with_warning(spark, caplog):
    lines_df = spark.createDataFrame(
        [("a.csv", 1, None), ("a.csv", 2, "1,0,0.5"), ("b.csv", 1, "2,1,")],
        "file_name string, line_no bigint, line_text string",
    )
    accepted_df, rejected_df = csv_lines.load_lines(lines_df, SCHEMA)
    assert (accepted_df.count(), rejected_df.count()) == (2, 0)
    assert "2 file(s), such as a.csv, have no header" in caplog.text


def test_rerun_does_not_duplicate_rows(spark, small_dir, tmp_path):
    first_df, second_df = (
        csv_load_labelled(spark, small_dir, str(tmp_path)) for _ in range(2)
    )
    stored_df = spark.read.parquet(
        OutputFolder(spark, str(tmp_path)).current("labelled")
    )
    assert stored_df.inputFiles() != first_df.inputFiles()
    assert stored_df.count() == second_df.count() == first_df.count()


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    outputs = OutputFolder(spark, str(tmp_path))
    first_df = outputs.write_table("ids", spark.range(3))
    with pytest.raises(Exception, match="broken"):
        outputs.write_table(
            "ids", first_df.selectExpr("IF(id < 2, id, raise_error('broken')) AS id")
        )
    assert spark.read.parquet(outputs.current("ids")).count() == 3
    outputs.write_table("ids", first_df.filter("id > 0"))
    assert spark.read.parquet(outputs.current("ids")).count() == 2


def test_rerun_drops_stale_model_predictions(spark, tmp_path):
    outputs = OutputFolder(spark, str(tmp_path))
    for name in ("old", "007"):
        df = spark.range(1).selectExpr(
            "id", f"'{name}' model_name", "1 / 3e7 AS probability"
        )
        outputs.write_model_predictions("submissions", df)
    assert outputs.read_model_predictions("submissions").collect() == [
        ("007", 0, 1 / 3e7)
    ]
    (file,) = Path(outputs.current("submissions")).glob("model=007/*.csv")
    assert file.read_text().startswith("id,target\n0,")


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, tmp_path, configure):
    configure(BUCKETS_SETTING, 2)
    table = KeyedTable(spark, str(tmp_path), ["id"], max_changes=2)
    expected = {}
    snapshots = []
    assert table.read() is None
    for batch_no in range(5):
        snapshots.append(dict(expected))
        changes_df = spark.range(batch_no, 2 * batch_no + 2)
        table.upsert(changes_df.withColumn("value", F.lit(batch_no)), batch_no)
        table.upsert(changes_df.withColumn("value", F.lit(-1)), batch_no)
        expected |= dict.fromkeys(range(batch_no, 2 * batch_no + 2), batch_no)
        assert dict(table.read().collect()) == expected
    assert dict(table.read(before=3).collect()) == snapshots[3]
    assert table.read(among=spark.range(3, 4)).collect() == [(3, 3)]
    assert not any("/000000000000/" in file for file in table.read().inputFiles())


def test_single_key_batch_reads_and_compacts_only_its_bucket(
    spark, tmp_path, configure
):
    configure(BUCKETS_SETTING, 10)
    table = KeyedTable(spark, str(tmp_path), ["id"], max_changes=1)
    key_df = spark.range(7, 8)
    table.replace(spark.range(1000).withColumn("value", F.lit(0)), 0)
    assert len(table.read(among=key_df).inputFiles()) == 1
    for batch_no in (1, 2):
        table.upsert(key_df.withColumn("value", F.lit(batch_no)), batch_no)
    assert spark.read.parquet(f"{tmp_path}/000000000002/*/bucket*").count() < 150
    assert len(table.read().inputFiles()) == 10
    assert dict(table.read().collect()) == dict.fromkeys(range(1000), 0) | {7: 2}


def test_only_small_inputs_are_repartitioned(spark):
    small_df = spark.range(100, numPartitions=1)
    large_df = spark.range(10**15)
    assert (
        repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    for df in (
        large_df,
        large_df.join(large_df, "id"),
        spark.createDataFrame([(1,)], "id bigint"),
    ):
        assert repartition_if_small(df) is df


def test_checkpoint_and_scratch_paths_use_shared_folder(spark, tmp_path):
    configured_folder = spark.conf.get(storage.SHARED_FOLDER_SETTING, None)
    if configured_folder:
        spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert storage.materialize(spark.range(3)).count() == 3
    folder = storage.ensure_shared_folder(spark)
    assert configured_folder in (None, folder)
    assert folder in spark.sparkContext.getCheckpointDir()
    assert storage.new_scratch_path(spark, "test").startswith(folder)


def test_cluster_requires_configured_shared_folder():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.ensure_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
