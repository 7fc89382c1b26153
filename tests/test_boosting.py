"""Tests for the booster against a brute-force reference, plus tree constraints and invariants."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimfold.functions.columns import MissingColumnsError
from claimfold.learners.binning import (
    FEATURE_VECTOR,
    FeatureBins,
    count_values,
    fit_bins,
)
from claimfold.learners.boosting import (
    Booster,
    BoostingSettings,
    EarlyStopping,
    blocks,
    estimator,
    fit_together,
)
from claimfold.learners.boosting.exact import MAX_HISTOGRAM_VALUES_SETTING
from claimfold.learners.boosting.growth import TreeBuilder
from claimfold.learners.boosting.histograms import BinLayout
from claimfold.learners.boosting.trees import Branch, Router, leaf_values
from claimfold.operators.metrics import GINI, LOG_LOSS
from claimfold.sources.outputs import OutputFolder
from tests import by_hand

FEATURES = ["age", "flag", "rating", "constant", "unknown"]
DEPTHWISE = BoostingSettings(
    rounds=4,
    learning_rate=0.3,
    max_depth=3,
    min_leaf_hessian=2,
    min_gain=0.5,
    l1=0.5,
    l2=1.3,
)
SAMPLED = BoostingSettings(
    rounds=60, learning_rate=0.05, max_depth=2, l2=1, row_share=0.8, column_share=0.8
)


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Build data with an interaction, informative nulls, uninformative columns and duplicates."""
    rng, n_rows = np.random.default_rng(0), 3000
    pdf = pd.DataFrame(
        {
            "id": np.arange(n_rows) - 1000,
            "age": rng.integers(-3, 12, n_rows).astype(float),
            "flag": rng.integers(0, 2, n_rows).astype(float),
            "rating": rng.integers(0, 40, n_rows) / 8,
            "constant": 1.0,
            "unknown": np.nan,
        }
    )
    pdf.loc[rng.random(n_rows) < 0.15, "rating"] = np.nan
    pdf.loc[::3, ["age", "flag", "rating"]] = [4, 0, 1.5]
    claim_probs = 0.05 + 0.3 * (pdf.age > 6) * pdf.flag + 0.05 * pdf.rating.fillna(7)
    return pdf.assign(target=(rng.random(n_rows) < claim_probs).astype("int32"))


@pytest.fixture(scope="module")
def rows(spark, table, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("boosting") / "rows.parquet")
    table.to_parquet(path)
    return spark.read.parquet(path)


def predict_probabilities(model, df) -> np.ndarray:
    return model.transform(df).toArrow().sort_by("id")["probability"].to_numpy()


def compute_reference_probabilities(
    table: pd.DataFrame, config: BoostingSettings
) -> np.ndarray:
    return by_hand.fit_predict_boosting(
        table[FEATURES].values, table.target.values, config
    )


def depth(tree) -> int:
    return (
        1 + max(depth(tree.left), depth(tree.right)) if isinstance(tree, Branch) else 0
    )


def test_boosting_without_subsampling_matches_reference(rows, table):
    configs = [
        replace(DEPTHWISE, claim_weight=1.6),
        replace(DEPTHWISE, max_depth=None, max_leaves=7, min_leaf_rows=60, min_gain=0),
        BoostingSettings(rounds=4, max_depth=3, second_order=False),
        replace(DEPTHWISE, min_gain=1000),
    ]
    for config, model in zip(configs, fit_together(Booster(FEATURES), rows, configs)):
        expected = compute_reference_probabilities(table, config)
        np.testing.assert_allclose(
            predict_probabilities(model, rows), expected, rtol=1e-9
        )


@pytest.mark.parametrize("histogram_limit", [1000, 10], ids=["histogram", "sorted"])
def test_exact_split_boosting_matches_reference(
    rows, table, configure, many_slices, histogram_limit
):
    configure(MAX_HISTOGRAM_VALUES_SETTING, histogram_limit)
    # Create more distinct ages than a single byte can index.
    rows = rows.withColumn("age", F.expr("age + pmod(id, 32) / 32"))
    table = table.assign(age=table.age + table.id % 32 / 32)
    exact_config = replace(
        DEPTHWISE, rounds=2, max_depth=2, claim_weight=1.6, max_bins=None
    )
    expected = compute_reference_probabilities(table, exact_config)
    model = Booster(FEATURES, exact_config).fit(rows)
    np.testing.assert_allclose(predict_probabilities(model, rows), expected, rtol=1e-9)


def run_sampled_reference_boosting(
    df, table: pd.DataFrame, config: BoostingSettings, train_mask=True
) -> list:
    """Run the reference implementation with the booster's per-round row and column samples."""
    hashes = df.orderBy("id").select(blocks.row_hash("id")).toArrow()[0].to_numpy()
    builders = [
        TreeBuilder(blocks.ModelKey(0, config), round_no, len(FEATURES))
        for round_no in range(config.rounds)
    ]
    train_mask = np.broadcast_to(train_mask, len(table))
    sample_masks = [
        (
            train_mask & blocks.is_in_bag(hashes, builder.bag, config.row_share),
            builder.sees_feature,
        )
        for builder in builders
    ]
    return by_hand.fit_predict_by_round(
        table[FEATURES].values, table.target.values, config, sample_masks, train_mask
    )


@pytest.mark.parametrize("n_rehearsed", [0, 2])
def test_subsampled_boosting_matches_sequential_reference(
    rows, table, monkeypatch, n_rehearsed
):
    monkeypatch.setattr(estimator, "_REHEARSED_ROUNDS", n_rehearsed)
    base_config = replace(SAMPLED, rounds=12, learning_rate=0.2)
    configs = [
        base_config,
        replace(base_config, max_depth=None, max_leaves=5, resample_every=5, l1=1),
    ]
    for config, model in zip(configs, fit_together(Booster(FEATURES), rows, configs)):
        expected = run_sampled_reference_boosting(rows, table, config)[-1]
        np.testing.assert_allclose(
            predict_probabilities(model, rows), expected, rtol=1e-9
        )


def test_early_stopping_with_subsampling_matches_reference(rows, table):
    split_df = rows.withColumn("split_role", F.expr("IF(id % 4 = 0, 'valid', 'fit')"))
    config = replace(SAMPLED, learning_rate=0.07, resample_every=5)
    train_mask = table.id.values % 4 != 0
    early_stopping = EarlyStopping(patience=2)
    model = Booster(FEATURES, config, early_stopping).fit(split_df)
    staged_probs = run_sampled_reference_boosting(rows, table, config, train_mask)
    losses = [
        -np.log(np.where(table.target, p, 1 - p)[~train_mask]).mean()
        for p in staged_probs
    ]
    best_round, stop_round = early_stopping.judge(losses)
    assert best_round > estimator._MIN_ROUNDS_PER_CHECK
    np.testing.assert_allclose(model.history[0], losses[:stop_round], rtol=1e-9)
    np.testing.assert_allclose(
        predict_probabilities(model, rows), staged_probs[best_round - 1], rtol=1e-9
    )


def test_subsampling_respects_fractions_and_resampling_interval(rows):
    hashes = rows.select(blocks.row_hash("id")).toArrow()[0].to_numpy()
    key = blocks.ModelKey(0, replace(SAMPLED, resample_every=5))
    builders = [TreeBuilder(key, round_no, n_features=20) for round_no in range(10)]
    bag_masks = np.array(
        [blocks.is_in_bag(hashes, builder.bag, 0.8) for builder in builders]
    )
    assert (bag_masks[:5] == bag_masks[0]).all() and (
        bag_masks[5:] == bag_masks[5]
    ).all()
    assert (bag_masks.mean(), (bag_masks[0] & bag_masks[5]).mean()) == pytest.approx(
        (0.8, 0.64), abs=0.03
    )
    assert {builder.sees_feature.sum() for builder in builders} == {16}
    assert len({builder.sees_feature.tobytes() for builder in builders}) == 10


def test_joint_sort_based_and_binned_training_matches_subsampled_reference(
    rows, table, configure
):
    configure(MAX_HISTOGRAM_VALUES_SETTING, 10)
    configs = [
        replace(SAMPLED, rounds=2, max_bins=max_bins) for max_bins in (None, 255)
    ]
    for config, model in zip(configs, fit_together(Booster(FEATURES), rows, configs)):
        expected = run_sampled_reference_boosting(rows, table, config)[-1]
        np.testing.assert_allclose(
            predict_probabilities(model, rows), expected, rtol=1e-9
        )


def test_predictions_are_invariant_to_large_feature_offset(rows):
    booster = Booster(FEATURES, replace(DEPTHWISE, max_bins=8))
    shifted_df = rows.withColumn("age", rows.age + 2e7)
    np.testing.assert_allclose(
        predict_probabilities(booster.fit(shifted_df), shifted_df),
        predict_probabilities(booster.fit(rows), rows),
    )


def test_model_is_invariant_to_partitioning_and_cache_eviction(
    spark, rows, monkeypatch
):
    booster = Booster(FEATURES, replace(SAMPLED, rounds=12))
    expected = predict_probabilities(booster.fit(rows), rows)

    limits = {"_MAX_PARTITION_ROWS": 600, "_FAN_IN": 3, "_TREES_PER_REFRESH": 3}
    for name, value in {**limits, "_REFRESHES_PER_CHECKPOINT": 2}.items():
        monkeypatch.setattr(blocks, name, value)
    original_scan = blocks.BlockScanner.scan

    def evict_cache_and_scan(scanner, *args):
        block_manager_master = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
        )
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)
        return original_scan(scanner, *args)

    monkeypatch.setattr(blocks.BlockScanner, "scan", evict_cache_and_scan)
    np.testing.assert_allclose(
        predict_probabilities(booster.fit(rows.repartition(5)), rows), expected
    )


def test_subsampled_trees_respect_growth_constraints(spark, rows, table):
    config = replace(SAMPLED, max_depth=3, max_leaves=5, min_leaf_rows=100, min_gain=2)
    model = Booster(FEATURES, config).fit(rows)
    (trees,), router = model.trees.values(), Router.of_matrix(table[FEATURES].values)
    assert len(trees) == config.rounds
    assert max(map(depth, trees)) == 3
    assert max(len(leaf_values(tree)) for tree in trees) == 5
    assert min(np.bincount(router.leaf_numbers(tree)).min() for tree in trees) >= 100
    splits = model.nodes(spark).where("left_node != -1").toPandas()
    assert splits.gain.min() > 2
    assert set(splits.feature) == {"age", "flag", "rating"}


def test_saved_model_preserves_predictions_and_treats_sentinel_as_null(spark, rows):
    model = Booster(FEATURES, DEPTHWISE, sentinel=-9).fit(rows)
    saved_model = OutputFolder(spark).write_model("model", model)
    assert np.array_equal(
        predict_probabilities(saved_model, rows.fillna(-9)),
        predict_probabilities(model, rows),
    )
    with pytest.raises(MissingColumnsError, match="lacks rating"):
        saved_model.transform(rows.drop("rating"))


def test_saved_model_without_splits_predicts_base_claim_rate(spark, rows, table):
    model = Booster(FEATURES, replace(DEPTHWISE, rounds=2, min_gain=1000)).fit(rows)
    saved_model = OutputFolder(spark).write_model("model", model)
    np.testing.assert_allclose(
        predict_probabilities(saved_model, rows.select("id")), table.target.mean()
    )


@pytest.mark.parametrize("metric", [LOG_LOSS, GINI], ids=lambda metric: metric.name)
def test_early_stopping_truncates_model_at_best_round(rows, metric):
    split_df = rows.withColumn("split_role", F.expr("IF(id % 4 = 0, 'valid', 'fit')"))
    config = replace(SAMPLED, rounds=200, learning_rate=0.3)
    model = Booster(FEATURES, config, EarlyStopping(metric, patience=3)).fit(split_df)
    history = model.history[0]
    n_trees = len(model.trees[0])
    assert len(history) == n_trees + 3 < 200
    assert (
        history.index((max if metric.higher_is_better else min)(history)) == n_trees - 1
    )
    scored_df = model.transform(split_df.where("split_role = 'valid'"))
    assert metric.evaluate(scored_df).first().score == pytest.approx(
        history[n_trees - 1]
    )


def test_folds_trained_in_shared_scans_are_independent(rows):
    baseline_df = rows.withColumn("fold", F.lit(0))
    no_claims_df = rows.withColumns({"fold": F.lit(1), "target": F.lit(0)})
    per_fold_model = Booster(FEATURES, DEPTHWISE, per_fold=True).fit(
        baseline_df.unionByName(no_claims_df)
    )
    baseline_model = Booster(FEATURES, DEPTHWISE).fit(rows)
    np.testing.assert_allclose(
        predict_probabilities(per_fold_model, baseline_df),
        predict_probabilities(baseline_model, rows),
    )
    assert 0 < predict_probabilities(per_fold_model, no_claims_df).max() < 1e-9
    assert np.isnan(
        predict_probabilities(per_fold_model, rows.withColumn("fold", F.lit(2)))
    ).all()


def test_rejects_non_binary_labels(rows):
    with pytest.raises(ValueError, match="label of 0 or 1"):
        Booster(FEATURES).fit(rows.withColumn("target", F.col("target") * 2))


@pytest.mark.parametrize(
    "wrong", [{"max_depth": None}, {"row_share": 0}, {"rounds": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        BoostingSettings(**wrong)


def test_binning_preserves_rare_levels_and_uses_quantiles_for_continuous_values(spark):
    vector_expr = "array(double(id = 7), exp(id / 1000), IF(id % 2 = 0, NULL, -1D))"
    df = spark.range(10_000).selectExpr(
        "0 fold", "0 target", f"{vector_expr} AS {FEATURE_VECTOR}"
    )
    rare_bins, continuous_bins, nullable_bins = fit_bins(count_values(df), [10])[0, 10]
    assert rare_bins.lower_bounds.tolist() == [0, 1]
    np.testing.assert_allclose(
        np.log(continuous_bins.lower_bounds), np.arange(10), atol=1e-12
    )
    assert nullable_bins.lower_bounds.tolist() == [-1] and nullable_bins.has_missing


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sampled_from([1, 2, 3, 16, 300]), st.booleans()), min_size=1)
)
def test_packed_histograms_match_per_feature_histograms(bin_specs):
    rng = np.random.default_rng(0)
    bins = [
        FeatureBins(np.arange(float(n)), has_missing) for n, has_missing in bin_specs
    ]
    bin_indices = np.column_stack(
        [rng.integers(0, feature_bins.size, 200) for feature_bins in bins]
    )
    matrix = np.where(bin_indices < [n for n, _ in bin_specs], bin_indices, np.nan)
    layout, (gradients, hessians), mask = (
        BinLayout(bins),
        rng.random((2, 200)),
        rng.random(200) < 0.5,
    )
    codes, remainder = layout.unpack(layout.pack(matrix))
    assert remainder.size == 0
    expected = [
        np.concatenate(
            [
                np.bincount(indices, weights * mask, b.size)
                for indices, b in zip(bin_indices.T, bins)
            ]
        )
        for weights in (gradients, hessians, 1.0)
    ]
    np.testing.assert_allclose(
        layout.histograms(codes, [mask], gradients, hessians)[0], expected
    )
    for feature, values in enumerate(matrix.T):
        np.testing.assert_array_equal(layout.column(codes, feature), values)
