"""DuckDB reference SQL for the feature queries."""

from collections.abc import Sequence
from itertools import combinations

from claimfold.plans.presets import (
    CROSSES,
    SELECTED_FEATURES,
    PRODUCT_FACTORS,
    VEHICLE_CATEGORIES,
)
from claimfold.queries.sql_parts import (
    ALL_POLICIES,
    BASE_FEATURES,
    cross_text_sql,
    expand_template,
    smoothed,
)
from claimfold.schema import CATEGORICAL_FEATURES, FEATURES, CONTINUOUS_FEATURES

_SCALED = f"""(
    SELECT * REPLACE (ps_reg_01 * 10 AS ps_reg_01, ps_reg_02 * 10 AS ps_reg_02) FROM {ALL_POLICIES})"""
_SENTINEL_COUNT = (
    f"({expand_template('(# IS NOT DISTINCT FROM -1)::INT', FEATURES, ' + ')})"
)
_CROSSES = [f"{a}_plus_{b}" for a, b in CROSSES]
_CROSS_CODES = ", ".join(
    f"(dense_rank() OVER (ORDER BY {cross_text_sql(a, b)}) - 1)::INT AS {a}_plus_{b}"
    for a, b in CROSSES
)
_ENCODED_COLUMNS = [name for name in (*SELECTED_FEATURES, *_CROSSES) if "_cat" in name]
_FLAGGED_COLUMNS = [name for name in BASE_FEATURES if "_bin" not in name]
_LEVELS = "list_sort(list(DISTINCT #))"
_DUPLICATE_KEY = f"""{expand_template("coalesce(#, -1)", BASE_FEATURES)},
    {expand_template("(coalesce(#, -1) = -1)::INT", FEATURES, " + ")}"""


def _products_sql(factors: Sequence[str]) -> str:
    return ", ".join(
        f"{a}::DOUBLE * {b}" for a, b in combinations(factors, 2) if a in BASE_FEATURES
    )


def _fitted_rate_sql(midpoint: int, width: int) -> str:
    agg_suffix = "(fit_target) FILTER (# IS NOT NULL) OVER (PARTITION BY #)"
    return smoothed(
        f"count{agg_suffix}",
        f"avg{agg_suffix}",
        "avg(fit_target) OVER ()",
        midpoint,
        width,
    )


FOREST_FEATURES = f"""
SELECT dataset, id, target, {expand_template("#", BASE_FEATURES)},
    {expand_template("if(# IS NULL, NULL, avg(target) OVER (PARTITION BY #)) AS #_bayes", VEHICLE_CATEGORIES)},
    {_SENTINEL_COUNT} AS nan_sum, [{_products_sql(PRODUCT_FACTORS)}] AS products
FROM {_SCALED}"""

LEAFWISE_FEATURES = f"""
WITH rows AS (
    SELECT *,
        CASE WHEN dataset = 'test' THEN 'test' WHEN (id % 25 + 25) % 25 < 5 THEN 'holdout'
             WHEN (id % 25 + 25) % 25 < 9 THEN 'valid' ELSE 'fit' END AS split_role,
        if(split_role = 'fit', target, NULL) AS fit_target
    FROM {_SCALED})
SELECT split_role, id, target, {expand_template("#", BASE_FEATURES)},
    [{expand_template(_fitted_rate_sql(500, 1), CATEGORICAL_FEATURES)}] AS category_avgs,
    {_SENTINEL_COUNT} AS nan_sum, [{_products_sql(CONTINUOUS_FEATURES)}] AS products, {_CROSS_CODES}
FROM rows"""

DEPTHWISE_FEATURES = f"""
WITH known AS (
    SELECT CASE WHEN dataset = 'test' THEN 'test' WHEN id % 5 = 0 THEN 'holdout'
                ELSE 'fit' END AS split_role,
        id, target, {expand_template("nullif(#, -1) AS #", SELECTED_FEATURES)}
    FROM {ALL_POLICIES}),
coded AS (SELECT *, {_CROSS_CODES}, if(split_role = 'fit', target, NULL) AS fit_target FROM known)
SELECT * EXCLUDE (fit_target), {expand_template(_fitted_rate_sql(200, 10) + " AS #_avg", _ENCODED_COLUMNS)} FROM coded"""

STACKED_FEATURES = f"""
WITH filled AS (SELECT id, target, {expand_template("coalesce(#, -1) AS #", FEATURES)} FROM policy_train),
rows AS (
    SELECT 'train' AS dataset, * FROM filled
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM policy_test),
fitted AS (
    SELECT {expand_template("median(nullif(#, -1)) AS #_median, avg(nullif(#, -1)) AS #_mean", _FLAGGED_COLUMNS)},
        {expand_template(f"if(count(DISTINCT #) BETWEEN 3 AND 6, {_LEVELS}, []) AS #_levels", BASE_FEATURES)}
    FROM filled)
SELECT dataset, id, target, {expand_template("#", BASE_FEATURES)}, ps_car_13 * ps_reg_03 AS ps_car_13_x_ps_reg_03,
    {_SENTINEL_COUNT} AS negative_one_vals,
    [{expand_template("if(# > #_median, 1, 0)", _FLAGGED_COLUMNS)}] AS median_range,
    [{expand_template("if(# > #_mean, 1, 0)", _FLAGGED_COLUMNS)}] AS mean_range,
    flatten([{expand_template("[if(# = level, 1, 0) FOR level IN #_levels]", sorted(BASE_FEATURES))}]) AS one_hot
FROM rows JOIN (SELECT *, unnest(['train', 'test']) AS dataset FROM fitted) USING (dataset)
QUALIFY dataset = 'test'
    OR count(*) OVER (PARTITION BY dataset, {expand_template("#", BASE_FEATURES)}, negative_one_vals) = 1"""

PAIRWISE_RATIOS = f"""
SELECT dataset, id,
    [{", ".join(f"{a} / nullif({b}, 0)" for a, b in combinations(PRODUCT_FACTORS, 2))}] AS ratios
FROM {_SCALED}"""

TYPED_FEATURES = f"""
SELECT dataset, id, round(ps_reg_01)::BIGINT AS ps_reg_01, round(ps_reg_02)::BIGINT AS ps_reg_02,
    {expand_template("#::VARCHAR AS #", CATEGORICAL_FEATURES)}
FROM {_SCALED}"""

FEATURE_MATRIX = f"""
SELECT id, target, if(target = 1, 1.6, 1)::DOUBLE AS weight,
    [{expand_template("coalesce(#, -1)::DOUBLE", SELECTED_FEATURES)}] AS features
FROM policy_train"""

DUPLICATE_GROUPS = f"""
SELECT id, target, min(id) OVER alike AS group_id, count(*) OVER alike AS group_size,
    (sum(target) OVER alike)::BIGINT AS group_claims,
    min(target) OVER alike < max(target) OVER alike AS labels_conflict
FROM policy_train WINDOW alike AS (PARTITION BY {_DUPLICATE_KEY}) QUALIFY group_size > 1"""

DROP_ALL_DUPLICATES = f"""
SELECT * FROM policy_train QUALIFY count(*) OVER (PARTITION BY {_DUPLICATE_KEY}) = 1"""
