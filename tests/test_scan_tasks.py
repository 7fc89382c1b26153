"""Test task counts and load balancing for scans."""

from types import SimpleNamespace

from claimfold.learners.boosting import Booster, BoostingSettings, estimator
from claimfold.learners.boosting.blocks import BlockScanner, compute_partition_count


def test_large_scan_partition_count_is_multiple_of_parallelism():
    sc = SimpleNamespace(defaultParallelism=12)
    row_counts = 100, 20_000, 48_000_000, 60_000_000, 100_000_000
    assert [compute_partition_count(sc, n_rows) for n_rows in row_counts] == [
        2,
        5,
        12,
        24,
        36,
    ]


def test_folds_compute_root_histograms_in_same_scan(spark, monkeypatch):
    monkeypatch.setattr(estimator, "_MIN_LOCKSTEP_TASK_ROWS", 0)
    original_scan, depths = BlockScanner.scan, []

    def scan_spy(scanner, requests, trees):
        depths.append({key.fold: len(nodes[0][1]) for key, nodes in requests.items()})
        return original_scan(scanner, requests, trees)

    monkeypatch.setattr(BlockScanner, "scan", scan_spy)
    # Fold 0 has no claims, so each of its trees is a single leaf.
    df = spark.range(600, numPartitions=2).selectExpr(
        "id", "int(id % 2) AS fold", "id % 7 AS x", "int(fold = 1 AND x > 3) AS target"
    )
    model = Booster(["x"], BoostingSettings(rounds=3, max_depth=4), per_fold=True).fit(
        df
    )
    assert depths == [{0: 0, 1: 0}, {1: 1}] * 3
    assert list(map(len, model.trees.values())) == [3, 3]
