"""DuckDB reference SQL for the encoding queries."""

from claimfold.plans.presets import CROSSES, VEHICLE_CATEGORIES
from claimfold.queries.sql_parts import (
    ALL_POLICIES,
    FIT_ROWS,
    TRAIN_WITH_FOLDS,
    cross_text_sql,
    expand_template,
    melt_sql,
    smoothed,
)
from claimfold.schema import CATEGORICAL_FEATURES, FEATURES

_CROSSES = [f"{a}_plus_{b}" for a, b in CROSSES]
_CROSS_TEXTS = ", ".join(
    f"{cross_text_sql(f'nullif({a}, -1)', f'nullif({b}, -1)')} AS {a}_plus_{b}"
    for a, b in CROSSES
)

CROSS_CATEGORIES = f"SELECT dataset, id, {_CROSS_TEXTS} FROM {ALL_POLICIES}"

LABEL_ENCODE = f"""
SELECT dataset, id, {expand_template("(dense_rank() OVER (ORDER BY #) - 1)::INT AS #", _CROSSES)}
FROM ({CROSS_CATEGORIES})"""

CROSS_VOCABULARY = f"""
SELECT feature, value AS level_text,
    (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INT AS level_code,
    count(*) FILTER (dataset = 'train') AS n_train, count(*) FILTER (dataset = 'test') AS n_test
FROM {melt_sql(f"({CROSS_CATEGORIES})", _CROSSES, "dataset")} GROUP BY feature, value"""

ONE_HOT_ENCODE = f"""
WITH fitted AS (
    SELECT feature, list_sort(list(DISTINCT value)) AS levels
    FROM {melt_sql("policy_train", FEATURES, value="coalesce(#, -1)::DOUBLE")}
    GROUP BY feature HAVING len(levels) BETWEEN 3 AND 6)
SELECT id, feature, [if(value = level, 1, 0) FOR level IN levels] AS indicators
FROM {melt_sql("policy_test", FEATURES, "id", "#::DOUBLE")} JOIN fitted USING (feature)"""

MEAN_TARGET_ENCODE = f"""
SELECT id,
    {expand_template("(SELECT avg(target) FROM policy_train WHERE # = test.#) #_bayes", VEHICLE_CATEGORIES)}
FROM policy_test test"""

_WHOLE_TABLE_RATE = f"""(
    SELECT {smoothed("count(*)", "avg(target)", "(SELECT avg(target) FROM policy_train)")}
    FROM policy_train WHERE # = test.# AND # != -1) AS #_avg"""

SMOOTHED_TARGET_ENCODE = f"SELECT id, {expand_template(_WHOLE_TABLE_RATE, CATEGORICAL_FEATURES)} FROM policy_test test"

FOLD_ENCODING_TABLES = f"""
WITH grid AS (
    SELECT unnest(range(5))::INT AS fold, feature, value
    FROM (SELECT DISTINCT * FROM {melt_sql("policy_train", CATEGORICAL_FEATURES)} WHERE value != -1)),
priors AS (SELECT fold, avg(target) AS prior FROM {FIT_ROWS} GROUP BY fold)
SELECT fold, feature, value AS level_code, count(target) AS n_fit, prior,
    {smoothed("count(target)", "avg(target)", "prior")} AS encoded
FROM grid LEFT JOIN priors USING (fold)
    LEFT JOIN {melt_sql(FIT_ROWS, CATEGORICAL_FEATURES, "fold, target")} USING (fold, feature, value)
GROUP BY fold, feature, value, prior"""

OOF_TARGET_ENCODE = f"""
WITH priors AS (SELECT fold, avg(target) AS prior FROM {FIT_ROWS} GROUP BY fold),
rates AS (SELECT fold, feature, level_code AS value, encoded FROM ({FOLD_ENCODING_TABLES}))
SELECT id, fold, {expand_template("max(coalesce(encoded, prior)) FILTER (feature = '#') AS #_avg", CATEGORICAL_FEATURES)}
FROM {melt_sql(TRAIN_WITH_FOLDS, CATEGORICAL_FEATURES, "id, fold")}
    LEFT JOIN priors USING (fold) LEFT JOIN rates USING (fold, feature, value)
GROUP BY id, fold"""
