"""Test the physical plan properties that the library relies on to scale."""

import re

import pytest

from claimfold.cli import get_available_queries


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_query(name: str) -> str:
        get_available_queries()[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize("name", ["kfold_split", "nested_split"])
def test_split_prunes_columns_and_avoids_shuffle(plan_of, name):
    plan = plan_of(name)
    assert "Exchange" not in plan
    assert get_scanned_columns(plan) == {"id", "target"}


def test_target_encoding_uses_one_broadcast_join_and_no_shuffle(plan_of):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of("oof_target_encode"), re.MULTILINE
    )
    assert [name for name in operators if "Join" in name] == ["BroadcastHashJoin"]
    assert "Exchange" not in operators


@pytest.mark.parametrize(
    "name", ["pooled_gini", "category_gini_screen", "ordered_holdout"]
)
def test_ranking_avoids_single_partition_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow", plan_of(name)
    )


def test_filters_and_projections_are_pushed_down(plan_of):
    plan = plan_of("holdout_log_loss")
    assert get_scanned_columns(plan) == {
        "id",
        "target",
        "model_name",
        "fold",
        "probability",
    }
    assert re.search(r"PushedFilters: .*IsNotNull\(probability\)", plan)


@pytest.mark.parametrize("name", ["cumulative_claims_curve", "pooled_gini"])
def test_ranked_rows_are_shuffled_once_by_partition_id(plan_of, name):
    exchanges = re.findall(
        r"Arguments: (\w+partitioning|\w+passthrough)\((.*)", plan_of(name)
    )
    assert [partitioning for partitioning, _ in exchanges].count(
        "shufflepartitionidpassthrough"
    ) == 1
    # The remaining exchanges shuffle only one row per slice and group.
    assert not any(partitioning == "rangepartitioning" for partitioning, _ in exchanges)
    assert not any("_slice" in keys and "model_name" in keys for _, keys in exchanges)
