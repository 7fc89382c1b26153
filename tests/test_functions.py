"""Tests for row-level column expressions against hand-computed expected values."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from claimfold.functions import (
    columns,
    interactions,
    missing,
    numbers,
    probability,
    randomness,
)
from claimfold.functions.dates import utc_date


def apply_to_values(spark, column_fn, values, sql_type):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {sql_type}")
    results = dict(df.select("place", column_fn(F.col("value"))).collect())
    return [results[i] for i in range(len(values))]


def test_integers_are_parsed_exactly(spark):
    # The malformed values are synthetic test data.
    cases = {
        "3": 3,
        "+3.000": 3,
        "-1.0": -1,
        "0.3e1": 3,
        "1200e-2": 12,
        "0e99999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "0" * 50 + "7": 7,
        "9007199254740993.0": 2**53 + 1,
        **dict.fromkeys(
            ["9223372036854775808", "2.5", "3." + "0" * 40 + "1", "1e999", "1e-999"]
        ),
        **dict.fromkeys(
            ["7d", "0x1f", "1_0", "--1", "１２", "3\n", "e5", ".", "1e", None]
        ),
    }
    assert apply_to_values(spark, numbers.parse_whole, list(cases), "string") == list(
        cases.values()
    )


def test_non_finite_and_malformed_floats_parse_as_null(spark):
    cases = {"3.75e-1": 0.375, "4E-01": 0.4, "-2": -2.0, ".5": 0.5}
    cases |= dict.fromkeys(["1e999", "Infinity", "nan", "7d", "1.2.3", "−1", "\t1"])
    assert apply_to_values(spark, numbers.parse_real, list(cases), "string") == list(
        cases.values()
    )


def test_clean_cell_trims_whitespace_and_normalizes_nulls(spark):
    cases = {" 3 \r": "3", "NA\r": None, "NaN": None, "  ": None, "na": "na"}
    assert apply_to_values(spark, numbers.clean_cell, list(cases), "string") == list(
        cases.values()
    )


def test_format_fixed_decimals_rounds_exact_binary_value(spark):
    values = [0.00012, 1.0, 0.0078125, 0.1234565, 0.9999996, 1234.5, 3e-7, 0.0]
    formatted = apply_to_values(
        spark, lambda c: numbers.format_fixed_decimals(c, 6), [*values, None], "double"
    )
    assert formatted == [*(f"{value:.6f}" for value in values), None]


def test_sentinel_count_ignores_scaled_sentinels(spark):
    df = spark.createDataFrame([(-1.0, -1.0, None)], "a double, b double, c double")
    scaled_df = interactions.scale_columns(df, ["a"], 10)
    assert df.select(missing.sentinel_count("abc")).first()[0] == 2
    assert scaled_df.select(missing.sentinel_count("abc")).first()[0] == 1
    assert (
        scaled_df.select(missing.sentinel_count("abc", count_nulls=True)).first()[0]
        == 2
    )


def test_sentinel_count_handles_wide_dataframes(spark):
    df = spark.range(1).selectExpr(*[f"id - {n % 2} AS c{n}" for n in range(1000)])
    assert df.select(missing.sentinel_count(df.columns).alias("n")).first().n == 500


def test_derived_columns_are_dropped_with_their_left_operand(spark):
    df = spark.createDataFrame([(2, 3, 5)], "reg int, calc_1 int, ind int")
    derived_df = df.withColumns(interactions.pairwise_products(df.columns))
    actual = columns.drop_by_prefix(derived_df, "calc_").first().asDict()
    assert actual == {"reg": 2, "ind": 5, "reg_x_calc_1": 6.0, "reg_x_ind": 10.0}


def test_ratios_are_never_infinite(spark):
    pairs = [(1.0, 4.0), (1.0, 0.0), (0.0, -0.0), (None, 2.0), (1e300, 1e-300)]
    df = spark.createDataFrame(pairs, "a double, b double")
    ratios = df.withColumns(interactions.pairwise_ratios("ab")).collect()
    assert [row.a_div_b for row in ratios] == [0.25, None, None, None, None]


def test_feature_crosses_format_nulls_and_fixed_decimals(spark):
    pairs = [(0.7, None), (None, 10), (0.7 * 10, -1), (-0.0, 2)]
    df = spark.createDataFrame(pairs, "a double, b bigint")
    crosses = [
        row.a_plus_b
        for row in interactions.cross_categories(df, [("a", "b")]).collect()
    ]
    assert crosses == ["0.7_nan", "nan_10", "7.0_-1", "0.0_2"]


def test_supports_special_characters_in_column_names(spark):
    names = ["a.b", "c d", "e`f"]
    df = spark.createDataFrame([(-1, 2, 3)], names)
    melted_df = columns.melt(missing.sentinel_to_null(df, names), names)
    assert dict(melted_df.collect()) == {"a.b": None, "c d": 2.0, "e`f": 3.0}


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(columns.MissingColumnsError, match="lacks age, region"):
        columns.select_columns(spark.range(1), ["age", "id", "region"])


@pytest.mark.parametrize("value", [Vectors.dense(0.75, 0.25), [0.75, 0.25], 0.25])
def test_claim_probability_accepts_vector_array_or_scalar(spark, value):
    df = spark.createDataFrame([(value,)], ["p"])
    assert df.select(probability.claim_probability(df, "p")).first()[0] == 0.25


def test_log_loss_is_finite_for_zero_probability(spark):
    losses = apply_to_values(spark, probability.surprise, [0.0, 1.0, None], "double")
    assert losses == [pytest.approx(-np.log(1e-15)), 0.0, None]


def test_standard_normal_is_deterministic_per_key_regardless_of_partitioning(spark):
    def sample_normal(n_partitions: int, seed: int) -> np.ndarray:
        df = spark.range(20_000).repartition(n_partitions)
        samples_df = df.select("id", randomness.standard_normal("id", seed).alias("z"))
        return samples_df.toArrow().sort_by("id")["z"].to_numpy()

    z = sample_normal(1, seed=1)
    assert np.array_equal(z, sample_normal(7, seed=1))
    assert (z.mean(), z.std(), (abs(z) < 1).mean()) == pytest.approx(
        (0, 1, 0.6827), abs=0.02
    )
    assert abs(np.corrcoef(z, sample_normal(1, seed=2))[0, 1]) < 0.03
    assert abs(np.corrcoef(z[1:], z[:-1])[0, 1]) < 0.03


@pytest.mark.parametrize(
    "moment",
    ["TIMESTAMP_NTZ '2025-03-01 23:59:59'", "TIMESTAMP '2025-03-01 23:59:59Z'"],
)
def test_dates_are_extracted_in_utc(spark, moment):
    df = spark.sql(f"SELECT {moment} AS moment")
    assert df.select(utc_date(df, "moment")).first()[0] == dt.date(2025, 3, 1)
