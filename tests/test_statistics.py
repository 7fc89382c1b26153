"""Test exact statistics against known values and approximations against their error bounds."""

import numpy as np
import pandas as pd
import pytest

from claimfold.operators import statistics
from claimfold.queries import profiles
from claimfold.schema import FEATURES


@pytest.fixture(scope="module")
def train(awkward_dir):
    return pd.read_parquet(f"{awkward_dir}/policy_train.parquet")


def test_medians_of_odd_even_tied_and_empty_columns(spark, many_slices):
    df = spark.createDataFrame(
        [(1, 1, 5, None), (2, 2, 5, None), (4, 9, 5, None), (9, None, 7, None)],
        "even int, odd int, tied int, empty int",
    )
    medians_df = statistics.compute_medians(statistics.value_counts(df, df.columns))
    reindexed_df = statistics.reindex_by_feature(
        medians_df, df.columns, ["n_present", "n_above"]
    )
    actual = {row.feature: row[1:] for row in reindexed_df.collect()}
    assert actual == {
        "even": (4, 3, 2),
        "odd": (3, 2, 1),
        "tied": (4, 5, 1),
        "empty": (0, None, 0),
    }


@pytest.mark.parametrize(("n_bins", "edges"), [(10, [1, 2, 3]), (3, [1, 2]), (2, [2])])
def test_quantile_edges_are_deduplicated(spark, n_bins, edges):
    counts_df = statistics.value_counts(spark.range(1, 4), ["id"])
    assert statistics.quantile_edges(counts_df, n_bins) == {"id": edges}


def test_large_integers_stay_distinct(spark):
    df = spark.range(2**60, 2**60 + 3)
    assert statistics.profile_columns(df, ["id"]).first().n_levels == 3


def test_profile_columns_handles_empty_input(spark):
    assert statistics.profile_columns(spark.range(0), ["id"]).first() == (
        "id",
        0,
        0,
        0,
        0,
        *[None] * 3,
    )


def test_approximate_quantiles_are_within_error_bound_for_clustered_values(spark):
    df = spark.range(20_000).selectExpr(
        "1e12 + id AS crowded", "id - 5000 AS around_zero"
    )
    estimates_df = statistics.approximate_quantiles(
        df, df.columns, [0.1, 0.25, 0.5], 0.001
    )
    actual = {row.feature: np.array(row.quantiles) for row in estimates_df.collect()}
    np.testing.assert_allclose(actual["crowded"] - 1e12, [1999, 4999, 9999], atol=20)
    np.testing.assert_allclose(
        actual["around_zero"] + 5000, [1999, 4999, 9999], atol=20
    )


def test_column_medians_approx(spark, awkward_dir, train):
    rows = profiles.column_medians_approx(spark, awkward_dir).collect()
    assert len(rows) == len(FEATURES)
    for feature, n_present, median in rows:
        values = train[feature].replace(-1, np.nan).dropna().to_numpy()
        assert n_present == len(values)
        if n_present:
            assert median in values
            assert (
                max((values < median).sum(), (values > median).sum())
                <= 0.501 * n_present + 1
            )
        else:
            assert median is None


def test_quantile_bins_approx(spark, awkward_dir, train):
    rows = profiles.quantile_bins_approx(spark, awkward_dir).collect()
    assert len(rows) == 9 * len(FEATURES)
    for feature, edge_no, edge in rows:
        values = train[feature].fillna(-1).to_numpy()
        assert edge in values
        assert (values < edge).sum() <= (edge_no / 10 + 0.001) * len(values) + 1
        assert (values <= edge).sum() >= (edge_no / 10 - 0.001) * len(values) - 1


def test_level_counts_approx(spark, awkward_dir, train):
    combined_pdf = pd.concat(
        [train, pd.read_parquet(f"{awkward_dir}/policy_test.parquet")]
    )
    rows = profiles.level_counts_approx(spark, awkward_dir).collect()
    assert len(rows) == len(FEATURES)
    for feature, n_values, n_levels in rows:
        assert n_values == combined_pdf[feature].count()
        assert n_levels == pytest.approx(combined_pdf[feature].nunique(), rel=0.05)
