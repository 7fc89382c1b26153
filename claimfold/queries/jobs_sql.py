"""DuckDB SQL for resumable cross-validation, the only job with an exactly specified result."""

from claimfold.queries.sql_parts import FIT_ROWS, TRAIN_WITH_FOLDS

RESUMABLE_CROSS_VALIDATION = f"""
WITH asked AS (
    SELECT 'train' AS dataset, id, fold, fold AS model, ps_car_11_cat FROM {TRAIN_WITH_FOLDS}
    UNION ALL SELECT 'test', id, NULL, unnest(range(5)), ps_car_11_cat FROM policy_test),
rates AS (SELECT fold AS model, ps_car_11_cat, avg(target) AS rate FROM {FIT_ROWS} GROUP BY 1, 2),
priors AS (SELECT fold AS model, avg(target) AS prior FROM {FIT_ROWS} GROUP BY 1)
SELECT dataset, id, fold, avg(coalesce(rate, prior)) AS probability
FROM asked LEFT JOIN rates USING (model, ps_car_11_cat) LEFT JOIN priors USING (model)
GROUP BY dataset, id, fold"""
