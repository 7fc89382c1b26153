"""Compare each query with its reference SQL, where available, on edge-case data."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from claimfold.cli import get_available_queries
from claimfold.operators.joins import BROADCAST_LIMIT_SETTING
from tests.comparison import assert_same_rows, run_sql

QUERIES = get_available_queries()


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__ + "_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_same_rows(
        QUERIES[name](spark, data_dir).toArrow(),
        run_sql(get_reference_sql(name), data_dir),
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, awkward_dir, many_slices, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_groups",
        "label_encode",
        "lookup_with_default",
        "csv_validation_report",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, configure, name
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_query_matches_sql(spark, name, awkward_dir)
