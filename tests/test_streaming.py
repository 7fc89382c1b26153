"""Test late, duplicate and corrected records, and stream recovery from failures between writes."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from claimfold.operators.target_encoding import Smoothing
from claimfold.sources.keyed_table import KeyedTable
from claimfold.streaming import monitors
from claimfold.streaming.policy_feed import (
    LabelledPolicies,
    LiveTargetEncoding,
    PolicyScores,
)

FEED_SCHEMA = (
    "delivery_id bigint, id bigint, sent_at timestamp_ntz, target int, kind bigint"
)


def make_feed_batch(spark, *rows):
    """Build a batch from ``(delivery_id, id, day, target, kind)`` tuples."""
    records = [
        (delivery_id, key, dt.datetime(2025, 3, day), *rest)
        for delivery_id, key, day, *rest in rows
    ]
    return spark.createDataFrame(records, FEED_SCHEMA).coalesce(1)


def run_to_completion(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def fail_once_after(monkeypatch, method_name: str) -> None:
    """Patch a ``KeyedTable`` method to raise once, after its next call completes."""
    original = getattr(KeyedTable, method_name)

    def call_then_fail(*args):
        original(*args)
        monkeypatch.setattr(KeyedTable, method_name, original)
        raise RuntimeError("stopped")

    monkeypatch.setattr(KeyedTable, method_name, call_then_fail)


def test_merges_only_latest_labelled_version(spark, tmp_path):
    first_df = make_feed_batch(
        spark, (5, 1, 10, 1, None), (6, 9, 10, 0, 4), (7, 2, 20, None, 8)
    )
    second_df = make_feed_batch(
        spark, (8, 1, 3, 0, 5), (9, 9, 10, 1, 6), (9, 9, 10, 1, 6)
    )
    table = LabelledPolicies(spark, str(tmp_path))
    table.start_from(
        spark.range(1, 3).selectExpr("id", "0 AS target", "3L AS kind"), first_df
    )
    for batch_df, batch_no in [
        (first_df, 0),
        (second_df, 1),
        (second_df, 1),
        (first_df, 2),
    ]:
        table.apply(batch_df, batch_no)
    rows = (
        table.read().select("id", "outcome", "delivery_id", "target", "kind").collect()
    )
    assert sorted(rows) == [
        (1, "updated", 5, 1, None),
        (2, "kept", None, 0, 3),
        (9, "inserted", 9, 1, 6),
    ]


def test_late_arriving_record_does_not_overwrite_newer_score(spark, tmp_path):
    scores = PolicyScores(
        spark, str(tmp_path), lambda df: df.withColumn("probability", df.kind / 10)
    )
    scores.apply(make_feed_batch(spark), 0)
    scores.apply(make_feed_batch(spark, (1, 1, 10, None, 3)), 1)
    scores.apply(make_feed_batch(spark, (2, 1, 9, 1, 5)), 2)
    assert scores.read().select("delivery_id", "probability").collect() == [(1, 0.3)]


def test_correction_is_counted_exactly_once_after_restart(spark, tmp_path, monkeypatch):
    landing_dir = str(tmp_path / "landing")
    encoding = LiveTargetEncoding(
        spark, str(tmp_path / "encoding"), ["kind"], Smoothing(1, 1)
    )
    make_feed_batch(
        spark, (1, 1, 1, 1, 7), (2, 2, 1, 0, 8), (3, 3, 1, 1, -1)
    ).write.parquet(landing_dir)
    stream_df = spark.readStream.schema(FEED_SCHEMA).parquet(landing_dir)
    run_to_completion(encoding.following(stream_df))

    make_feed_batch(spark, (4, 1, 2, 0, 8)).write.parquet(landing_dir, mode="append")
    fail_once_after(monkeypatch, "upsert")
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_to_completion(encoding.following(stream_df))
    run_to_completion(encoding.following(stream_df))
    counts = encoding.read().select("level", "n_fit", "claims_fit", "prior").collect()
    assert counts == [(8, 2, 0, 1 / 3)]


def run_monitor_batch(df, monitor, base_dir) -> None:
    landing_dir = str(base_dir / "landing")
    df.write.parquet(landing_dir, mode="append")
    run_to_completion(
        monitor.following(
            df.sparkSession.readStream.schema(df.schema).parquet(landing_dir)
        )
    )


def test_fold_averages_recover_from_failure_after_upsert(spark, tmp_path, monkeypatch):
    averages = monitors.FoldAverages(spark, str(tmp_path), n_folds=3)
    predictions_df = spark.range(3).selectExpr(
        "'plain' model_name", "7 id", "id fold", "id / 4 probability"
    )
    fail_once_after(monkeypatch, "upsert")
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_monitor_batch(predictions_df.filter("fold < 2"), averages, tmp_path)
    run_monitor_batch(predictions_df.filter("fold > 0"), averages, tmp_path)
    assert averages.read().collect() == [("plain", 7, 3, 0.25, True)]
    # Only the RocksDB state store writes changelogs; the default on-heap store writes delta files.
    assert any(tmp_path.glob("checkpoint/state/**/*.changelog"))
    assert not any(tmp_path.glob("checkpoint/state/**/*.delta"))


def test_rows_are_counted_exactly_once_despite_duplicates_and_restarts(
    spark, tmp_path, monkeypatch
):
    labelled_df = spark.range(3).selectExpr("id div 2 AS kind", "0 AS target")
    monitor = monitors.UnseenLevels(
        spark, str(tmp_path), labelled_df, ["kind"], n_common=1
    )
    rows = [
        (delivery_id, 1, 5, None, kind)
        for delivery_id, kind in enumerate([9, 0, 1, -1, None, 9])
    ]
    run_monitor_batch(make_feed_batch(spark, rows[0], *rows[:3]), monitor, tmp_path)
    fail_once_after(monkeypatch, "upsert")
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_monitor_batch(make_feed_batch(spark, *rows), monitor, tmp_path)
    run_monitor_batch(make_feed_batch(spark, *rows), monitor, tmp_path)
    assert monitor.read().collect() == [(dt.date(2025, 3, 5), "kind", 9, 2)]
