"""DuckDB SQL for the saved model and feature importance queries."""

from claimfold.queries.sql_parts import (
    ALL_POLICIES,
    log_loss,
    melt_sql,
    model_probabilities_sql,
    leaf_values_sql,
)
from claimfold.schema import FEATURES

SAVED_MODEL_SCORING = f"""
SELECT id, avg(p) AS probability, min(p) AS min_probability, max(p) AS max_probability
FROM {model_probabilities_sql("policy_test")} GROUP BY id"""

SAVED_MODEL_LOSS_CURVE = f"""
WITH staged AS (
    SELECT *, 1 / (1 + exp(-sum(leaf_value) OVER (PARTITION BY id, fold ORDER BY tree_no))) AS p
    FROM {leaf_values_sql("policy_train")})
SELECT fold, tree_no, {log_loss("p")} AS log_loss,
    row_number() OVER (PARTITION BY fold ORDER BY round(log_loss, 9), tree_no) = 1 AS is_best
FROM staged JOIN policy_train USING (id) GROUP BY fold, tree_no"""

GAIN_IMPORTANCE = """
SELECT feature, count(*) AS n_splits, count(DISTINCT fold)::INT AS n_models,
    sum(gain) AS total_gain, total_gain / nullif(sum(total_gain) OVER (), 0) AS gain_share,
    (row_number() OVER (ORDER BY round(total_gain, 6) DESC, feature))::INT AS rank_no
FROM tree_nodes WHERE left_node != -1 GROUP BY feature"""

SELECT_BY_IMPORTANCE = f"""
WITH counts AS (
    SELECT feature, count(value) FILTER (dataset = 'train') AS n_train,
        count(value) FILTER (dataset = 'test') AS n_test
    FROM (SELECT unnest({list(FEATURES)}) AS feature)
        LEFT JOIN {melt_sql(ALL_POLICIES, FEATURES, "dataset", "#::DOUBLE")} USING (feature)
    GROUP BY feature)
SELECT counts.feature, count(rating.feature) > 0 AS listed, max(importance) AS best_importance,
    NOT listed OR coalesce(best_importance > 1e-3, false) AS kept,
    if(kept, n_train, 0) AS n_train_values, if(kept, n_test, 0) AS n_test_values
FROM counts LEFT JOIN feature_ratings rating ON rating.feature = counts.feature
GROUP BY counts.feature, n_train, n_test"""
