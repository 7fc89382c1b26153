"""DuckDB reference SQL for the stacking inputs."""

from claimfold.queries.sql_parts import (
    FOLD_PREDICTIONS,
    HOLDOUT_PREDICTIONS,
    expand_template,
)

_MODELS = ["leafwise", "depthwise", "plain"]

REPEATED_HOLDOUT_PREDICTIONS = """
SELECT id, count(probability)::INT AS n_predictions, count(DISTINCT outer_split)::INT AS n_holdouts,
    avg(probability) AS mean_probability, coalesce(sum(probability) / 3, 0) AS stacking_value
FROM policy_train
    LEFT JOIN (SELECT DISTINCT * FROM nested_scores WHERE probability IS NOT NULL) USING (id)
GROUP BY id"""

STACK_META_FEATURES = f"""
WITH predictions AS (
    SELECT 'train' AS dataset, id, target, model_name, probability FROM {HOLDOUT_PREDICTIONS}
    UNION ALL
    SELECT 'test', id, NULL, model_name, probability
    FROM {FOLD_PREDICTIONS} JOIN policy_test USING (id) WHERE probability IS NOT NULL)
SELECT dataset, id, target, {expand_template("avg(probability) FILTER (model_name = '#') AS p_#", _MODELS)}
FROM predictions WHERE model_name IN {_MODELS} GROUP BY dataset, id, target"""
