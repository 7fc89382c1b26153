"""DuckDB SQL for the feature screening queries."""

from itertools import combinations

from claimfold.plans.presets import PRODUCT_FACTORS
from claimfold.queries.sql_parts import (
    FIT_ROWS,
    TRAIN_WITH_FOLDS,
    gini_sql,
    log_loss,
    melt_sql,
    smoothed,
)
from claimfold.schema import CATEGORICAL_FEATURES, FEATURES


def _with_out_of_fold_stats(source_sql: str) -> str:
    """Join out-of-fold count ``n``, mean ``m`` and prior to ``(fold, target, feature, value)``."""
    return f"""(
    WITH cells AS (FROM {source_sql}),
    others AS (
        SELECT k AS fold, feature, value, count(*) AS n, sum(target) / n AS m
        FROM cells JOIN range(5) t(k) ON k != fold GROUP BY 1, 2, 3),
    priors AS (SELECT fold, sum(target) / count(*) AS prior FROM {FIT_ROWS} GROUP BY fold)
    FROM cells LEFT JOIN others USING (fold, feature, value) LEFT JOIN priors USING (fold))"""


_NON_MISSING_LEVELS = _with_out_of_fold_stats(
    melt_sql(TRAIN_WITH_FOLDS, CATEGORICAL_FEATURES, "fold, target", "nullif(#, -1)")
)
_ALL_LEVELS = _with_out_of_fold_stats(
    melt_sql(TRAIN_WITH_FOLDS, CATEGORICAL_FEATURES, "fold, target")
)
_SCORE = f"round({smoothed('n', 'm', 'prior')}, 9)"
_CROSS_LEVELS = " UNION ALL ".join(
    f"""SELECT fold, target, '{a},{b}' AS feature,
    concat(coalesce({a}, -1) + 0, ',', coalesce({b}, -1) + 0) AS value FROM folded"""
    for a, b in combinations(sorted(["ps_reg_01", *CATEGORICAL_FEATURES]), 2)
)
_CROSSED = _with_out_of_fold_stats(
    f"(WITH folded AS (FROM {TRAIN_WITH_FOLDS}) {_CROSS_LEVELS})"
)

CATEGORY_GINI_SCREEN = f"""
SELECT feature, fold, n_rows, n_claims, gini FROM {gini_sql(_NON_MISSING_LEVELS, "feature, fold", _SCORE)}"""

CROSS_GINI_SCREEN = f"""
WITH crossed AS (FROM {_CROSSED})
SELECT split_part(feature, ',', 1) AS feature_a, split_part(feature, ',', 2) AS feature_b,
    n_levels, avg(gini) AS mean_gini
FROM {gini_sql("crossed", "feature, fold", _SCORE)}
    JOIN (SELECT feature, count(DISTINCT value) AS n_levels FROM crossed GROUP BY 1) USING (feature)
GROUP BY feature, n_levels"""

PRODUCT_GINI_SCREEN = f"""
WITH cells AS (
    SELECT *, list_position({list(PRODUCT_FACTORS)}, feature) AS place
    FROM {melt_sql("policy_train", PRODUCT_FACTORS, "id, target", "coalesce(#, -1)::DOUBLE")}),
products AS (
    SELECT a.target, a.feature AS feature_a, b.feature AS feature_b, a.value * b.value AS product
    FROM cells a JOIN cells b ON a.id = b.id AND a.place < b.place),
alone AS (FROM {gini_sql("cells", "feature", "value")})
SELECT feature_a, feature_b, together.gini, a.gini AS gini_a, b.gini AS gini_b
FROM {gini_sql("products", "feature_a, feature_b", "product")} together
    JOIN alone a ON a.feature = feature_a JOIN alone b ON b.feature = feature_b"""

SMOOTHING_COMPARISON = f"""
SELECT feature, midpoint, smoothing,
    {log_loss(smoothed("n", "m", "prior", "midpoint", "smoothing"))} AS log_loss
FROM (SELECT *, unnest([1, 100, 200, 500]) AS midpoint, unnest([1, 10, 10, 1]) AS smoothing
      FROM {_NON_MISSING_LEVELS})
GROUP BY feature, midpoint, smoothing"""

ENCODING_LEAKAGE_GAP = f"""
WITH scored AS (
    SELECT feature, fold, target, coalesce(m, prior) AS outside,
        if(value IS NULL, sum(target) OVER whole / count(*) OVER whole,
           sum(target) OVER level / count(*) OVER level) AS inside
    FROM {_ALL_LEVELS}
    WINDOW whole AS (PARTITION BY feature), level AS (PARTITION BY feature, value))
SELECT feature, avg(a.gini) AS gini_in_sample, avg(b.gini) AS gini_out_of_fold
FROM {gini_sql("scored", "feature, fold", "inside")} a
    JOIN {gini_sql("scored", "feature, fold", "outside")} b USING (feature, fold)
GROUP BY feature"""

BEST_SPLIT_PER_FEATURE = f"""
WITH cells AS (FROM {melt_sql("policy_train", FEATURES, "target", "nullif(#, -1)::DOUBLE")}),
wholes AS (
    SELECT feature, avg(target) AS p, count(*) AS n, sum(target) AS c, n - count(value) n_missing,
        count(*) FILTER (value IS NULL AND target = 1) AS c_missing
    FROM cells GROUP BY feature),
thresholds AS (
    SELECT feature, value AS threshold, (sum(count(*)) OVER up_to)::BIGINT AS n_up_to,
        sum(sum(target)) OVER up_to AS c_up_to
    FROM cells WHERE value IS NOT NULL GROUP BY feature, value
    WINDOW up_to AS (PARTITION BY feature ORDER BY value)),
candidates AS (
    SELECT *, n_up_to + if(missing_left, n_missing, 0) AS n_left, n - n_left AS n_right,
        (c_up_to + if(missing_left, c_missing, 0))::BIGINT AS claims_left,
        (n_left * p - claims_left) ** 2 / (n_left * p * (1 - p) + 1.3)
            + (n_right * p - (c - claims_left)) ** 2 / (n_right * p * (1 - p) + 1.3) AS gain
    FROM (SELECT *, unnest([false, true]) AS missing_left FROM thresholds)
        JOIN wholes USING (feature)),
best AS (
    FROM candidates WHERE least(n_left, n_right) * p * (1 - p) >= 6
    QUALIFY row_number() OVER (
        PARTITION BY feature ORDER BY round(gain, 9) DESC, threshold, missing_left) = 1)
SELECT feature, threshold, missing_left, gain, n_left, claims_left
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN best USING (feature)"""
