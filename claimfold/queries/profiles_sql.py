"""DuckDB SQL for the exact data profiling queries."""

from claimfold.queries.sql_parts import ALL_POLICIES, expand_template, melt_sql
from claimfold.schema import CATEGORICAL_FEATURES, FEATURES

_VALUES_WITH_NULLS = melt_sql("policy_train", FEATURES, value="nullif(#, -1)::DOUBLE")
_VALUES_WITH_SENTINELS = melt_sql(
    "policy_train", FEATURES, "target", "coalesce(#, -1)::DOUBLE"
)

COLUMN_PROFILE = f"""
SELECT dataset, feature, count(*) AS n_rows, count(*) - count(value) AS n_nulls,
    count(value) - count(known) AS n_sentinels, count(DISTINCT known) AS n_levels,
    min(known) AS min_value, max(known) AS max_value, avg(known) AS mean_value
FROM (SELECT *, nullif(value, -1) AS known FROM {melt_sql(ALL_POLICIES, FEATURES, "dataset", "#::DOUBLE")})
GROUP BY dataset, feature"""

COLUMN_MEDIANS = f"""
SELECT feature, count(value) AS n_present, median_value,
    count(*) FILTER (value > median_value) AS n_above
FROM (SELECT *, median(value) OVER (PARTITION BY feature) AS median_value FROM {_VALUES_WITH_NULLS})
GROUP BY feature, median_value"""

COLUMN_MEANS = f"SELECT feature, avg(value) AS mean_value FROM {_VALUES_WITH_NULLS} GROUP BY feature"

DISTINCT_LEVELS = f"SELECT feature, count(DISTINCT value) AS n_levels FROM {_VALUES_WITH_SENTINELS} GROUP BY 1"

CATEGORY_TARGET_STATS = f"""
SELECT feature, value AS level_code, count(*) AS n_rows, sum(target)::BIGINT AS n_claims,
    avg(target) AS claim_rate, (SELECT avg(target) FROM policy_train) AS prior
FROM {melt_sql("policy_train", CATEGORICAL_FEATURES, "target")} WHERE value IS NOT NULL GROUP BY 1, 2"""

TARGET_PRIOR = """
SELECT count(*) AS n_rows, sum(target)::BIGINT AS n_claims, avg(target) AS prior
FROM policy_train"""

TABLE_SHAPE = expand_template(
    """
SELECT '#' AS dataset, count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE policy_#))::INT AS n_columns
FROM policy_#""",
    ["train", "test"],
    " UNION ALL ",
)

LEVEL_COVERAGE = f"""
SELECT feature, value AS level_code, count(*) FILTER (dataset = 'train') AS n_train,
    count(*) FILTER (dataset = 'test') AS n_test,
    if(count(DISTINCT dataset) = 2, 'both', min(dataset) || '_only') AS presence
FROM {melt_sql(ALL_POLICIES, CATEGORICAL_FEATURES, "dataset")} WHERE value IS NOT NULL GROUP BY 1, 2"""

CLAIM_RATE_BY_MISSING_COUNT = f"""
SELECT {expand_template("(coalesce(#, -1) = -1)::INT", FEATURES, " + ")} AS n_missing,
    count(target) AS n_train, count(*) - n_train AS n_test,
    count(*) FILTER (target = 1) AS n_claims, avg(target) AS claim_rate
FROM {ALL_POLICIES} GROUP BY 1"""

QUANTILE_BINS = f"""
WITH cells AS (FROM {_VALUES_WITH_SENTINELS}),
deciles AS (
    SELECT feature, list_distinct([ranked[(k * len(ranked) + 9) // 10] FOR k IN range(1, 10)]) edges
    FROM (SELECT feature, list(value ORDER BY value) AS ranked FROM cells GROUP BY feature))
SELECT feature, len([edge FOR edge IN edges IF edge < value])::INT AS bin_no,
    min(value) AS min_value, max(value) AS max_value, count(*) AS n_rows,
    sum(target)::BIGINT AS n_claims
FROM cells JOIN deciles USING (feature) GROUP BY 1, 2"""
