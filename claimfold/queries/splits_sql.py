"""DuckDB reference SQL for the deterministic splits."""

from claimfold.queries.sql_parts import FIT_ROWS

ORDERED_HOLDOUT = """
SELECT id, row_no, if(row_no <= if(n > 500000, 500000, 4 * n // 5), 'fit', 'valid') AS split_role
FROM (SELECT id, row_number() OVER (ORDER BY id) AS row_no, count(*) OVER () AS n
      FROM policy_train)"""

FILTER_BY_SPLIT = f"SELECT fold, id, target FROM {FIT_ROWS}"
