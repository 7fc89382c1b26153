"""DuckDB SQL for the individual preprocessing steps."""

from itertools import combinations

from claimfold.plans.presets import SELECTED_FEATURES
from claimfold.queries.features_sql import DUPLICATE_GROUPS
from claimfold.queries.sql_parts import (
    ALL_POLICIES,
    FOLD_PREDICTIONS,
    BASE_FEATURES,
    expand_template,
)
from claimfold.schema import CATEGORICAL_FEATURES, FEATURES, CONTINUOUS_FEATURES


def _above_statistic_sql(statistic: str) -> str:
    flag = f"if(rows.# > (SELECT {statistic}(#) FROM policy_train WHERE # != -1), 1, 0)"
    non_binary_features = [name for name in FEATURES if "_bin" not in name]
    return f"SELECT dataset, id, {expand_template(f'{flag} AS #_{statistic}_range', non_binary_features)} FROM {ALL_POLICIES} rows"


SELECT_FEATURES = (
    f"SELECT id, {expand_template('#', SELECTED_FEATURES)} FROM policy_train"
)

SPLIT_ROLES = f"SELECT id, target, [{expand_template('#::DOUBLE', FEATURES)}] AS features FROM policy_train"

DROP_BY_PREFIX = (
    f"SELECT id, target, {expand_template('#', BASE_FEATURES)} FROM policy_train"
)

SELECT_BY_TOKEN = "SELECT id, COLUMNS('_cat') FROM policy_train"

SENTINEL_TO_NULL = f"SELECT id, target, {expand_template('nullif(#, -1) AS #', FEATURES)} FROM policy_train"

FILL_MISSING = f"SELECT id, target, {expand_template('coalesce(#, -1) AS #', FEATURES)} FROM policy_train"

MAP_COLUMN = f"""
SELECT id, {expand_template("coalesce(#::VARCHAR, 'nan') AS #", CATEGORICAL_FEATURES)} FROM policy_train"""

HEAD_ROWS = "SELECT * FROM policy_train ORDER BY id LIMIT 5"

SCALE_COLUMNS = f"""
SELECT dataset, id, ps_reg_01 * 10 AS ps_reg_01, ps_reg_02 * 10 AS ps_reg_02 FROM {ALL_POLICIES}"""

ROW_MISSING_COUNT = f"""
SELECT dataset, id, {expand_template("if(# = -1, 1, 0)", FEATURES, " + ")} AS n_sentinels FROM {ALL_POLICIES}"""

PRODUCT_FEATURE = f"SELECT dataset, id, ps_car_13 * ps_reg_03 AS ps_car_13_x_ps_reg_03 FROM {ALL_POLICIES}"

PAIRWISE_PRODUCTS = f"""
SELECT dataset, id,
    {", ".join(f"{a} * {b} AS {a}_x_{b}" for a, b in combinations(CONTINUOUS_FEATURES, 2))}
FROM {ALL_POLICIES}"""

ABOVE_MEDIAN_FLAGS = _above_statistic_sql("median")

ABOVE_MEAN_FLAGS = _above_statistic_sql("mean")

LOOKUP_JOIN = """
SELECT id, ps_car_11_cat, n_rows, claim_rate
FROM policy_test LEFT JOIN (
    SELECT ps_car_11_cat, count(*) AS n_rows, avg(target) AS claim_rate
    FROM policy_train GROUP BY 1) USING (ps_car_11_cat)"""

LOOKUP_WITH_DEFAULT = f"""
SELECT id, coalesce(claim_rate, (SELECT avg(target) FROM policy_train)) AS claim_rate
FROM ({LOOKUP_JOIN})"""

ANTI_JOIN_IDS = f"""
SELECT id, target FROM policy_train
WHERE id NOT IN (SELECT id FROM ({DUPLICATE_GROUPS}) WHERE labels_conflict)"""

ALIGN_BY_ID = """
WITH held_out AS (SELECT DISTINCT * FROM holdout_scores),
repeated AS (SELECT DISTINCT * FROM nested_scores)
SELECT id, target,
    (SELECT avg(probability) FROM held_out WHERE id = train.id) AS out_of_fold,
    (SELECT avg(probability) FROM repeated WHERE id = train.id) AS nested
FROM policy_train train"""

POSITIVE_PROBABILITY = f"SELECT * FROM {FOLD_PREDICTIONS}"

PREDICTION_TABLE = (
    f"SELECT id, avg(probability) AS target FROM {FOLD_PREDICTIONS} GROUP BY id"
)
