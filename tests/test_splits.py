"""Test that splits have exact sizes, are well shuffled and do not depend on partitioning."""

from itertools import combinations

import pytest

from claimfold.operators import splits
from claimfold.queries import splits as queries


def labelled(spark, n_rows: int, n_claims: int):
    return spark.range(n_rows).selectExpr(
        "id * 3 - 40 AS id", f"int(id < {n_claims}) AS target"
    )


def compute_adjacent_same_fold_rate(pdf) -> float:
    return (pdf.sort_values("id").fold.diff().dropna() == 0).mean()


def compute_pairwise_overlaps(pdf, group_col: str, role: str) -> list[float]:
    id_sets = [
        set(group.id) for _, group in pdf[pdf.split_role == role].groupby(group_col)
    ]
    return [len(a & b) / len(a) for a, b in combinations(id_sets, 2)]


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(11, [3, 2, 2, 2, 2]), (14, [3, 3, 3, 3, 2]), (2, [1, 1]), (0, [])],
)
def test_kfold_assigns_remainder_rows_to_first_folds(spark, n_rows, sizes):
    folds_df = splits.kfold(labelled(spark, n_rows, 0), 5, seed=1)
    assert dict(folds_df.groupBy("fold").count().collect()) == dict(enumerate(sizes))


def test_kfold_depends_on_seed_but_not_partitioning_or_labels(spark):
    def get_fold_assignments(df, seed):
        return dict(splits.kfold(df, 5, seed).select("id", "fold").collect())

    baseline = get_fold_assignments(labelled(spark, 500, 0), seed=1)
    assert baseline == get_fold_assignments(
        labelled(spark, 500, 99).repartition(7), seed=1
    )
    assert baseline != get_fold_assignments(labelled(spark, 500, 0), seed=2)


def test_kfold_supports_string_keys(spark):
    df = spark.range(10).selectExpr("concat('policy ', id) AS id")
    assert dict(splits.kfold(df, 2, seed=1).groupBy("fold").count().collect()) == {
        0: 5,
        1: 5,
    }


def test_unshuffled_folds_are_contiguous_id_ranges_per_class(spark):
    pdf = splits.stratified_kfold(labelled(spark, 103, 8), 3, seed=None).toPandas()
    for _, stratum in pdf.sort_values("id").groupby("target"):
        assert stratum.fold.tolist() == [
            3 * i // len(stratum) for i in range(len(stratum))
        ]


def test_nested_splits_have_exact_row_and_claim_counts(spark):
    pdf = splits.nested_split(labelled(spark, 250, 25), 3, 0.2, 1, 1).toPandas()
    assert pdf.fold.nunique() == 9
    for _, fold_pdf in pdf.groupby("fold"):
        targets_by_role = fold_pdf.groupby("split_role").target
        assert targets_by_role.size().to_dict() == {
            "fit": 160,
            "valid": 40,
            "holdout": 50,
        }
        assert targets_by_role.sum().to_dict() == {"fit": 16, "valid": 4, "holdout": 5}


@pytest.mark.parametrize(
    ("n_rows", "n_claims", "held_out"),
    [(15, 1, (3, 0)), (16, 16, (4, 4)), (1, 0, (1, 0))],
)
def test_stratified_split_handles_classes_too_small_to_sample(
    spark, n_rows, n_claims, held_out
):
    df = splits.stratified_shuffle_split(
        labelled(spark, n_rows, n_claims), 1, 0.2, seed=3
    )
    holdout_df = splits.filter_by_role(df, "holdout")
    assert tuple(holdout_df.selectExpr("count(*)", "sum(target)").first()) == held_out


def test_ordered_holdout_assigns_lowest_keys_to_training_set(spark):
    df = splits.ordered_holdout(
        labelled(spark, 9, 0).repartition(3), lambda n: 4 * n // 5
    )
    assert [row.split_role for row in df.orderBy("id").collect()] == ["fit"] * 7 + [
        "valid"
    ] * 2


def test_stratified_kfold_rejects_non_binary_labels(spark):
    with pytest.raises(Exception, match="to be 0 or 1"):
        splits.stratified_kfold(
            spark.range(3).selectExpr("id", "id AS target"), 2, seed=1
        )


def test_kfold_split(spark, medium_dir):
    pdf = queries.kfold_split(spark, medium_dir).toPandas()
    assert pdf.id.is_unique
    assert pdf.fold.value_counts().tolist() == [3000] * 5
    assert 0.18 < compute_adjacent_same_fold_rate(pdf) < 0.22


def test_stratified_kfold_split(spark, medium_dir):
    pdf = queries.stratified_kfold_split(spark, medium_dir).toPandas()
    for _, stratum in pdf.groupby("target"):
        sizes = stratum.fold.value_counts()
        assert len(sizes) == 3 and sizes.max() - sizes.min() <= 1
        assert 0.27 < compute_adjacent_same_fold_rate(stratum) < 0.4


def test_stratified_shuffle_split(spark, medium_dir):
    pdf = queries.stratified_shuffle_split(spark, medium_dir).toPandas()
    for _, split in pdf.groupby("split_no"):
        holdout = split[split.split_role == "holdout"]
        assert (len(split), len(holdout)) == (15_000, 3_000)
        assert holdout.target.sum() == round(split.target.sum() / 5)
    assert compute_pairwise_overlaps(pdf, "split_no", "holdout") == pytest.approx(
        [0.2] * 3, abs=0.03
    )


def test_nested_split(spark, medium_dir):
    pdf = queries.nested_split(spark, medium_dir).toPandas()
    assert compute_pairwise_overlaps(pdf, "outer_split", "holdout") == pytest.approx(
        [0.2] * 3, abs=0.03
    )
    for _, outer in pdf.groupby("outer_split"):
        assert compute_pairwise_overlaps(outer, "inner_split", "holdout") == [1, 1, 1]
        assert compute_pairwise_overlaps(
            outer, "inner_split", "valid"
        ) == pytest.approx([0.2] * 3, abs=0.03)
