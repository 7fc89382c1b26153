"""Tests for fitted encoders against hand-computed expected values."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimfold.functions.columns import MissingColumnsError
from claimfold.operators.splits import (
    expand_fold_roles,
    filter_by_role,
    assign_folds_by_key,
)
from claimfold.operators.target_encoding import Smoothing, TargetEncoder
from claimfold.queries.encodings import noisy_target_encode
from claimfold.sources.outputs import OutputFolder

SMOOTHING = Smoothing(midpoint=2, width=1)


@pytest.fixture
def fitting(spark):
    rows = [("a", 1), ("a", 1), ("a", 0), ("b", 0), ("b", 0), (None, 1)]
    return spark.createDataFrame(rows, "c string, target int")


def save_encoder(spark, model):
    return OutputFolder(spark).write_model("encoder", model)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"fill_with_prior": False}, {"a": 2 / 3, "b": 0, None: None, "new": None}),
        ({"smoothing": SMOOTHING}, {"a": 0.621843, "b": 0.25, None: 0.5, "new": 0.5}),
        (
            {"smoothing": Smoothing(10**6, 1)},
            dict.fromkeys(["a", "b", None, "new"], 0.5),
        ),
    ],
    ids=["plain", "smoothed", "overflowing weight"],
)
def test_saved_encoder_preserves_claim_rates(spark, fitting, options, expected):
    model = save_encoder(spark, TargetEncoder(["c"], **options).fit(fitting))
    input_df = spark.createDataFrame([(level,) for level in expected], "c string")
    assert dict(model.transform(input_df).collect()) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(("sentinel", "expected"), [(None, 0.634471), (-1, 0.5)])
def test_sentinel_is_encoded_as_category_unless_declared_missing(
    fitting, sentinel, expected
):
    df = fitting.withColumn("c", F.coalesce(F.ascii("c"), F.lit(-1)))
    encoded_df = (
        TargetEncoder(["c"], SMOOTHING, sentinel=sentinel).fit(df).transform(df)
    )
    assert encoded_df.where("c = -1").first().c_avg == pytest.approx(expected, abs=1e-6)


def test_transform_raises_when_fitted_column_is_missing(spark, fitting):
    with pytest.raises(
        MissingColumnsError, match="lacks c, needed by the fitted target encoding"
    ):
        TargetEncoder(["c"]).fit(fitting).transform(spark.range(1))


def test_out_of_fold_encoding_prevents_target_leakage(spark):
    df = assign_folds_by_key(
        spark.range(300).selectExpr("id", "id % 7 c", "int(id % 11 < 3) target"), 3
    )
    flipped_df = df.withColumn("target", F.expr("IF(fold = 0, 1 - target, target)"))
    encoder = TargetEncoder(["c"], SMOOTHING)
    per_fold_model = replace(encoder, per_fold=True).fit(
        filter_by_role(expand_fold_roles(df, 3), "fit")
    )
    before, after, reference = (
        model.transform(df).toPandas().set_index("id").sort_index()
        for model in (
            *(encoder.fit_out_of_fold(train_df, 3) for train_df in (df, flipped_df)),
            per_fold_model,
        )
    )
    assert ((before.c_avg == after.c_avg) == (before.fold == 0)).all()
    np.testing.assert_allclose(before.c_avg, reference.c_avg)


def test_noise_is_uncorrelated_across_columns(spark):
    df = spark.range(2000).selectExpr("id", "0 a", "0 b", "int(id % 2) target")
    encoded_pdf = TargetEncoder("ab", noise=0.1).fit(df).transform(df).toPandas()
    assert encoded_pdf.a_avg.std() == pytest.approx(0.05, rel=0.1)
    assert abs(encoded_pdf.a_avg.corr(encoded_pdf.b_avg)) < 0.1


def test_noisy_target_encode(spark, awkward_dir):
    encoded_pdf = noisy_target_encode(spark, awkward_dir).toPandas().set_index("id")
    train_pdf = pd.read_parquet(f"{awkward_dir}/policy_train.parquet").set_index("id")
    groups = train_pdf.groupby(train_pdf.ps_car_11_cat.replace(-1, np.nan))
    prior = train_pdf.target.mean()
    weight = 1 / (1 + np.exp((200 - groups.target.transform("size")) / 10))
    expected = (weight * groups.target.transform("mean") + (1 - weight) * prior).fillna(
        prior
    )
    np.testing.assert_allclose(encoded_pdf.encoded[train_pdf.index], expected)
    z = (encoded_pdf.noisy / encoded_pdf.encoded - 1) / 0.01
    assert (z.mean(), z.std(), (z.abs() < 1).mean()) == pytest.approx(
        (0, 1, 0.6827), abs=0.024
    )
