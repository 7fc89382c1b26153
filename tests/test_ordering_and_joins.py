"""Test running aggregates, cut points and lookup joins on skewed data, using pandas to verify."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimfold.operators import joins
from claimfold.operators.cut_points import find_values_at_ranks
from claimfold.operators.running import add_row_numbers, running_minimum, running_sums

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share a hot key and a sixth have a null key."""
    group_expr = (
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 41) END AS g"
    )
    return spark.range(3000).selectExpr(
        "id", group_expr, "pmod(hash(id), 1000) - 500 AS x"
    )


def test_running_sums_across_partitions(skewed):
    pdf = running_sums(skewed, ["g"], ["id"], ["x"]).toPandas().sort_values("id")
    groups = pdf.groupby("g", dropna=False).x
    assert len(pdf) == 3000
    assert (pdf.x_so_far == groups.cumsum()).all()
    assert (pdf.x_total == groups.transform("sum")).all()


def test_running_minimum_across_partitions(skewed):
    pdf = running_minimum(skewed, ["g"], ["id"], "x").toPandas().sort_values("id")
    assert (pdf.x_so_far == pdf.groupby("g", dropna=False).x.cummin()).all()


def test_global_row_numbering_uses_multiple_partitions(skewed):
    df = add_row_numbers(skewed, [], ["x", "id"]).withColumn(
        "task", F.spark_partition_id()
    )
    pdf = df.toPandas().sort_values(["x", "id"])
    assert pdf.row_no.tolist() == list(range(1, 3001))
    assert pdf.task.nunique() > 3


def test_add_row_numbers_handles_empty_input(skewed):
    assert add_row_numbers(skewed.where("id < 0"), ["g"], ["id"]).count() == 0


@pytest.mark.parametrize(
    "value",
    [
        "xxhash64(id)",
        "IF(id % 3 = 0, 5, id)",
        "CASE id WHEN 0 THEN -9223372036854775808 WHEN 2 THEN 9223372036854775807 ELSE id END",
    ],
    ids=["even", "heavy ties", "extreme outliers"],
)
def test_cut_points_are_exact(spark, value):
    df = spark.range(30_000).selectExpr("int(id % 2) AS stratum", f"{value} AS value")
    ranks = [0, 1, 2, 4_321, 14_999, 15_000]
    actual = find_values_at_ranks(df, lambda sizes: dict.fromkeys(sizes, ranks))
    for stratum, values in df.toPandas().groupby("stratum").value:
        assert actual[stratum] == [None, *np.sort(values)[np.array(ranks[1:]) - 1]]


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = skewed.where("g != '7'").groupBy("g").agg(F.max("x").alias("top"))
    salted = joins.salted_join(skewed, lookup_df, ["g"], how)
    unsalted = skewed.join(lookup_df, "g", how)
    sorted_pdfs = [
        df.toPandas().sort_values("id", ignore_index=True) for df in (salted, unsalted)
    ]
    pd.testing.assert_frame_equal(*sorted_pdfs)


def test_large_lookup_join_distributes_hot_key_across_partitions(skewed, configure):
    configure(joins.BROADCAST_LIMIT_SETTING, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = joins.lookup_join(skewed, skewed.groupBy("g").count(), ["g"])
    pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert pdf[pdf.g == "hot"].task.nunique() > 1
    assert pdf[pdf.g.isna()].task.nunique() > 1


def test_broadcast_size_estimate_includes_nested_strings(spark):
    df = spark.range(10).selectExpr("struct(repeat('x', 1000) AS text) AS nested")
    assert joins.measure_bytes(df) > 10_000
