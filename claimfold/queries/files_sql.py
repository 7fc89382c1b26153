"""DuckDB SQL for the CSV ingestion, export and run log queries."""

from pyspark.sql.types import StructType

from claimfold.queries.rows_sql import LOOKUP_WITH_DEFAULT
from claimfold.queries.sql_parts import (
    FOLD_PREDICTIONS,
    NESTED_PREDICTIONS,
    expand_template,
    gini_sql,
)
from claimfold.schema import (
    FEATURES,
    LABELLED_SCHEMA,
    CONTINUOUS_FEATURES,
    SCORING_SCHEMA,
)

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_CELLS = """(
    SELECT *, [trim(piece, ' ' || chr(13)) FOR piece IN string_split(line_text, ',')] AS texts,
        [if(text IN ('', 'NA', 'NaN'), NULL, text) FOR text IN texts] AS cells
    FROM policy_csv_lines)"""


def _validated_lines_sql(file_filter: str, schema: StructType) -> str:
    """Build a subquery that casts the matching files' lines to the schema and validates them."""
    typed_columns, invalid_conditions = [], []
    for position, name in enumerate(schema.names, 1):
        cell = f"if(regexp_full_match(cells[{position}], '{_NUMBER}'), cells[{position}], NULL)"
        as_double = f"try_cast({cell} AS DOUBLE)"
        if name in CONTINUOUS_FEATURES:
            typed_columns.append(
                f"if(isfinite({as_double}), {as_double}, NULL) AS {name}"
            )
        else:
            typed_columns.append(
                f"if({as_double} % 1 = 0, try_cast({cell} AS BIGINT), NULL) AS {name}"
            )
        invalid_conditions.append(f"(cells[{position}] IS NOT NULL AND {name} IS NULL)")
    bad_target = (
        "coalesce(target, -1) NOT IN (0, 1)" if "target" in schema.names else "false"
    )
    return f"""(
    SELECT *,
        CASE WHEN line_text IS NULL OR texts = [''] THEN 'blank' WHEN cells[1] = 'id' THEN 'header'
             WHEN len(cells) != {len(schema)} THEN 'cell_count' WHEN id IS NULL THEN 'bad_id'
             WHEN {bad_target} THEN 'bad_target' WHEN {" OR ".join(invalid_conditions)} THEN 'bad_feature'
             ELSE 'ok' END AS verdict
    FROM (SELECT *, {", ".join(typed_columns)} FROM {_CELLS} WHERE {file_filter}))"""


_LABELLED_LINES = _validated_lines_sql(
    "starts_with(file_name, 'train_')", LABELLED_SCHEMA
)

CSV_LOAD_LABELLED = f"""
SELECT file_name, line_no, id, target::INT AS target, {expand_template("#", FEATURES)}
FROM {_LABELLED_LINES} WHERE verdict = 'ok'"""

CSV_LOAD_SCORING = f"""
SELECT file_name, line_no, id, {expand_template("nullif(#, -1) AS #", FEATURES)}
FROM {_validated_lines_sql("starts_with(file_name, 'test_')", SCORING_SCHEMA)} WHERE verdict = 'ok'"""

CSV_VALIDATION_REPORT = f"""
WITH judged AS (
    SELECT file_name, line_no, id, verdict FROM {_LABELLED_LINES}
    UNION ALL SELECT file_name, line_no, id, verdict
    FROM {_validated_lines_sql("NOT starts_with(file_name, 'train_')", SCORING_SCHEMA)}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY verdict, id ORDER BY file_name, line_no) AS use_no
    FROM judged)
SELECT file_name, if(verdict = 'ok' AND use_no > 1, 'repeated_id', verdict) AS verdict,
    count(*) AS n_lines, min(line_no) AS first_line_no
FROM ranked GROUP BY 1, 2"""

CSV_INFER_TYPES = f"""
WITH lines AS (FROM {_CELLS}),
names AS (
    SELECT file_name, len(texts) AS n_cells, unnest(texts) AS column_name,
        generate_subscripts(texts, 1) AS place
    FROM lines WHERE line_no = 1),
data AS (
    SELECT file_name, line_no, len(cells) AS n_cells, unnest(cells) AS cell,
        generate_subscripts(cells, 1) AS place
    FROM lines WHERE line_no > 1 AND texts[1] != 'id'),
widths AS (
    SELECT file_name, column_name, count(cell) AS n_values, count(line_no) - n_values AS n_nulls,
        max(CASE WHEN regexp_full_match(cell, '[+-]?[0-9]{{1,18}}') THEN 1
                 WHEN regexp_full_match(cell, '{_NUMBER}') THEN 2
                 WHEN cell IS NOT NULL THEN 3 END) AS width
    FROM names LEFT JOIN data USING (file_name, n_cells, place) GROUP BY file_name, column_name)
SELECT * EXCLUDE (width), ['bigint', 'double', 'string'][width] AS inferred_type,
    ['bigint', 'double', 'string'][max(width) OVER (PARTITION BY column_name)] AS common_type
FROM widths"""

CSV_SINK = "SELECT * FROM policy_train"

CSV_SINK_FIXED = (
    f"SELECT id, printf('%.6f', claim_rate) AS target FROM ({LOOKUP_WITH_DEFAULT})"
)

SUBMISSION_EXPORT = f"""
SELECT model_name, id, avg(probability) AS target
FROM {FOLD_PREDICTIONS} JOIN policy_test USING (id)
WHERE probability IS NOT NULL GROUP BY model_name, id"""

HOLDOUT_EXPORT = """
SELECT DISTINCT model_name, id, concat(id, ',', printf('%.6f', probability)) AS csv_line
FROM holdout_scores JOIN policy_train USING (id)"""

PREDICTION_COVERAGE_AUDIT = """
SELECT model_name,
    count(probability) FILTER (target IS NOT NULL) AS n_scored,
    count(target) FILTER (probability IS NULL) AS n_failed,
    (SELECT count(*) FROM policy_train) - n_scored - n_failed AS n_absent,
    count(*) FILTER (target IS NULL) AS n_unknown
FROM (SELECT DISTINCT * FROM holdout_scores) LEFT JOIN policy_train USING (id)
GROUP BY model_name"""

RUN_LOG_APPEND = f"""
SELECT run_id, params, local_score, false AS is_new FROM run_log
UNION ALL
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM run_log),
    '{{"num_leaves": 20, "max_depth": 5, "min_data_in_leaf": 500, "learning_rate": 0.02, '
        || '"lambda_l1": 10, "lambda_l2": 2, "feature_fraction": 0.8, "bagging_fraction": 0.8, '
        || '"bagging_freq": 5, "min_split_gain": 5}}',
    avg(gini), true
FROM {gini_sql(NESTED_PREDICTIONS, "outer_split, inner_split")}"""

PARAMETER_COMPARISON = """
WITH runs AS (SELECT run_id, local_score, try_cast(params AS JSON) AS settings FROM run_log),
entries AS (
    SELECT run_id, local_score, unnest(json_keys(settings)) AS param_name,
        unnest(json_extract(settings, '$.*')) AS setting
    FROM runs WHERE json_type(settings) = 'OBJECT')
SELECT param_name, try_cast(setting AS DOUBLE) AS param_value, count(*) AS n_runs,
    count(local_score) AS n_scored, avg(local_score) AS mean_score, max(local_score) AS best_score,
    first(run_id ORDER BY local_score DESC, run_id) FILTER (local_score IS NOT NULL) AS best_run_id
FROM entries WHERE json_type(setting) IN ('BIGINT', 'UBIGINT', 'DOUBLE') GROUP BY 1, 2"""
