"""Copies of the test tables with the edge cases that their data contracts allow.

All data quality issues introduced here are synthetic.
"""

from pathlib import Path

import duckdb

from claimfold.schema import FEATURES

# Shift the keys to cover both negative and positive values.
_ID_EXPR = "id - 3000030000 AS id"
_MODEL_NAME_EXPR = """
    CASE WHEN model_name = 'forest' AND id % 2 = 0 THEN ' Wald/ä=1,%'
         WHEN model_name = 'forest' THEN ''
         WHEN model_name = 'plain' AND id % 50 = 0 THEN 'Plain'
         ELSE model_name END AS model_name"""


def _features(key_col: str) -> str:
    """Build SQL that gives a third of the rows identical features and adds nulls to the rest."""
    return ", ".join(
        (
            f"""CASE WHEN hash({key_col}) % 3 = 0 THEN first({name}) OVER (ORDER BY {key_col})
                 WHEN hash({key_col} || '{name}') % 40 > 0 THEN {name} END AS {name}"""
            if name != "ps_calc_09"
            else "NULL::BIGINT AS ps_calc_09"
        )
        for name in FEATURES
    )


_COLUMN_OVERRIDES = {
    "policy_train": f"{_ID_EXPR}, {_features('t.id')}",
    "policy_test": f"{_ID_EXPR}, {_features('t.id')}",
    "policy_feed": f"if(delivery_id % 3 = 0, 7, id - 3000030000) AS id, {_features('delivery_id')}",
    "holdout_scores": f"{_ID_EXPR}, {_MODEL_NAME_EXPR}, if(id % 3 = 0, 0.05, probability) AS probability",
    "nested_scores": _ID_EXPR,
    "test_scores": f"{_ID_EXPR}, {_MODEL_NAME_EXPR}",
    "run_log": """
        CASE run_id % 20 WHEN 0 THEN params || ' and more' WHEN 1 THEN '[1, 2]' WHEN 2 THEN ''
            WHEN 3 THEN '{"a.b": 1e2, "depth": "5", "inner": {"depth": 4}, "none": null}'
            WHEN 4 THEN params || params ELSE params END AS params""",
}
_TABLES_WITH_DUPLICATES = (
    "policy_feed",
    "holdout_scores",
    "nested_scores",
    "test_scores",
    "round_metrics",
)
_UNCHANGED_TABLES = ("policy_csv_lines", "tree_nodes", "feature_ratings")


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables from ``source_dir`` to ``target_dir``, injecting edge cases."""
    with duckdb.connect() as connection:
        for table in {*_COLUMN_OVERRIDES, *_TABLES_WITH_DUPLICATES, *_UNCHANGED_TABLES}:
            overrides = (
                f"REPLACE ({_COLUMN_OVERRIDES[table]})"
                if table in _COLUMN_OVERRIDES
                else ""
            )
            query = f"SELECT * {overrides} FROM '{source_dir / table}.parquet' t"
            if table in _TABLES_WITH_DUPLICATES:
                query = (
                    f"WITH r AS ({query}) FROM r UNION ALL FROM r WHERE hash(r) % 4 = 0"
                )
            connection.sql(query).write_parquet(f"{target_dir / table}.parquet")
