"""Tests for Gini coefficients computed from sorted runs against a pairwise reference."""

import pytest

from claimfold.operators import many_ginis, screens
from tests import by_hand


def test_product_ginis_are_exact_across_slices(spark, monkeypatch):
    monkeypatch.setattr(many_ginis, "_SLICE_ROWS", 200)
    df = spark.range(900, numPartitions=3).selectExpr(
        "id % 3 - 1 AS a",
        "nullif(id % 7, 5) - 2 AS b",
        "sin(id) AS c",
        "int(pmod(hash(id), 9) < id % 4) AS target",
    )
    pdf = df.toPandas()
    gini_rows = screens.compute_product_ginis(df, ["a", "b", "c"]).collect()
    assert len(gini_rows) == 3
    for left_col, right_col, *ginis in gini_rows:
        scores = (
            series.dropna()
            for series in (
                pdf[left_col] * pdf[right_col],
                pdf[left_col],
                pdf[right_col],
            )
        )
        expected = [by_hand.gini(pdf.target[series.index], series) for series in scores]
        assert ginis == pytest.approx(expected, abs=1e-12)
