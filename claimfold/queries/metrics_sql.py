"""DuckDB SQL for the exact evaluation metrics."""

from claimfold.queries.sql_parts import (
    HOLDOUT_PREDICTIONS,
    NESTED_PREDICTIONS,
    gini_sql,
    log_loss,
)

POOLED_GINI = f"""
SELECT model_name, n_rows, n_claims, raw_gini, gini FROM {gini_sql(HOLDOUT_PREDICTIONS, "model_name")}"""

PAIRWISE_AUC = f"""
WITH compared AS (
    SELECT model_name, fold, target,
        sum(1 - target) OVER (PARTITION BY model_name, fold ORDER BY probability DESC) AS not_below,
        sum(1 - target) OVER (PARTITION BY model_name, fold, probability) AS tied
    FROM {HOLDOUT_PREDICTIONS})
SELECT model_name, fold, (sum(target) * sum(1 - target))::BIGINT AS n_pairs,
    sum(target * (not_below - tied))::BIGINT AS n_misordered, sum(target * tied)::BIGINT AS n_tied,
    1 - (n_misordered + n_tied / 2) / nullif(n_pairs, 0) AS auc, 2 * auc - 1 AS gini
FROM compared GROUP BY model_name, fold"""

HOLDOUT_LOG_LOSS = f"""
SELECT model_name, fold, count(*) AS n_rows, {log_loss()} AS log_loss,
    avg(probability) AS mean_probability, avg(target) AS claim_rate
FROM {HOLDOUT_PREDICTIONS} GROUP BY model_name, fold"""

CUMULATIVE_CLAIMS_CURVE = f"""
SELECT model_name, id, target, row_number() OVER rising AS rank_no,
    (sum(target) OVER rising)::BIGINT AS claims_so_far,
    (sum(1 - target) OVER falling - (1 - target))::BIGINT AS non_claims_above,
    claims_so_far / nullif(sum(target) OVER (PARTITION BY model_name), 0) AS claim_share
FROM {HOLDOUT_PREDICTIONS}
WINDOW rising AS (PARTITION BY model_name ORDER BY probability, id),
    falling AS (PARTITION BY model_name ORDER BY probability DESC, id DESC)"""

NESTED_SPLIT_SCORES = f"""
SELECT outer_split, inner_split, n_rows, n_claims, gini,
    avg(gini) OVER (PARTITION BY outer_split) AS outer_mean_gini, avg(gini) OVER () AS mean_gini
FROM {gini_sql(NESTED_PREDICTIONS, "outer_split, inner_split")}"""

CUSTOM_METRIC_RANKING = f"""
WITH scores AS (
    SELECT 'neg_gini' AS metric_name, 1 AS direction, model_name, -gini AS score
    FROM {gini_sql(HOLDOUT_PREDICTIONS, "model_name, fold")}
    UNION ALL
    SELECT 'separation', -1, model_name,
        avg(probability) FILTER (target = 1) - avg(probability) FILTER (target = 0)
    FROM {HOLDOUT_PREDICTIONS} GROUP BY model_name, fold)
SELECT metric_name, model_name, count(*)::INT AS n_folds, avg(score) AS mean_score,
    (rank() OVER (PARTITION BY metric_name ORDER BY direction * round(mean_score, 9)))::INT rank_no
FROM scores WHERE score IS NOT NULL GROUP BY metric_name, direction, model_name"""

EARLY_STOPPING_ROUNDS = """
WITH points AS (
    SELECT DISTINCT *, if(metric_name = 'gini', -score, score) AS loss
    FROM round_metrics WHERE score IS NOT NULL),
marked AS (
    SELECT *, coalesce(loss < min(loss) OVER (
        PARTITION BY run_id, split_no, metric_name ORDER BY round_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_record
    FROM points),
tracked AS (
    SELECT *, max(round_no) FILTER (is_record) OVER so_far AS best_round,
        min(loss) OVER so_far AS best_loss, round_no >= best_round::BIGINT + 5 AS stops
    FROM marked WINDOW so_far AS (PARTITION BY run_id, split_no, metric_name ORDER BY round_no))
SELECT run_id, split_no, metric_name, best_round,
    if(metric_name = 'gini', -best_loss, best_loss) AS best_score,
    round_no AS stop_round, stops AS stopped_early
FROM tracked
QUALIFY row_number() OVER (
    PARTITION BY run_id, split_no, metric_name
    ORDER BY stops DESC, if(stops, round_no, -round_no)) = 1"""
