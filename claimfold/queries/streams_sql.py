"""DuckDB reference SQL that computes the streaming jobs' final tables in a single batch."""

from claimfold.queries.sql_parts import (
    FOLD_PREDICTIONS,
    HOLDOUT_PREDICTIONS,
    expand_template,
    log_loss,
    melt_sql,
    model_probabilities_sql,
    latest_deliveries_sql,
    smoothed,
)
from claimfold.schema import CATEGORICAL_FEATURES, FEATURES

_LATEST_LABELLED = latest_deliveries_sql("policy_feed WHERE target IS NOT NULL")

LABELLED_UPSERT = f"""
WITH winners AS (FROM {_LATEST_LABELLED})
SELECT id, if(id IN (SELECT id FROM policy_train), 'updated', 'inserted') AS outcome,
    delivery_id, target, {expand_template("#", FEATURES)}
FROM winners
UNION ALL
SELECT id, 'kept', NULL, target, {expand_template("#", FEATURES)}
FROM policy_train ANTI JOIN winners USING (id)"""

STREAM_SCORE_POLICIES = f"""
WITH winners AS (FROM {latest_deliveries_sql("policy_feed")})
SELECT id, delivery_id, avg(p) AS probability
FROM winners JOIN {model_probabilities_sql("winners")} USING (id) GROUP BY id, delivery_id"""

STREAM_TARGET_ENCODING = f"""
WITH winners AS (FROM {_LATEST_LABELLED})
SELECT feature, value AS level_code, count(*) AS n_rows, sum(target)::BIGINT AS n_claims,
    {smoothed("count(*)", "avg(target)", "(SELECT avg(target) FROM winners)")} AS encoded
FROM {melt_sql("winners", CATEGORICAL_FEATURES, "target")} WHERE value != -1 GROUP BY feature, value"""

STREAM_UNSEEN_LEVELS = f"""
SELECT sent_at::DATE AS sent_day, feature, value AS level_code,
    count(DISTINCT delivery_id) AS n_deliveries
FROM {melt_sql("policy_feed", CATEGORICAL_FEATURES, "delivery_id, sent_at")}
    ANTI JOIN {melt_sql("policy_train", CATEGORICAL_FEATURES)} USING (feature, value)
WHERE value != -1 GROUP BY 1, 2, 3"""

STREAM_FOLD_AVERAGE = f"""
SELECT model_name, id, count(probability)::INT AS n_folds, avg(probability) AS probability,
    n_folds >= 3 AS is_complete
FROM {FOLD_PREDICTIONS} GROUP BY model_name, id"""

STREAM_DAILY_LOG_LOSS = f"""
SELECT model_name, scored_at::DATE AS scored_day, count(*) AS n_rows,
    sum(target)::BIGINT AS n_claims, sum(probability) AS expected_claims, {log_loss()} AS log_loss
FROM {HOLDOUT_PREDICTIONS} GROUP BY 1, 2"""
