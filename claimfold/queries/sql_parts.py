"""DuckDB SQL fragments shared by the ``_sql`` modules.

The reference SQL computes each result naively, row by row and without regard to scale, so that it
shares no logic with the Spark code that it validates.
"""

from collections.abc import Iterable

from claimfold.schema import CALCULATED_PREFIX, FEATURES

BASE_FEATURES = [name for name in FEATURES if not name.startswith(CALCULATED_PREFIX)]

ALL_POLICIES = """(
    SELECT 'train' AS dataset, * FROM policy_train
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM policy_test)"""

TRAIN_WITH_FOLDS = "(SELECT *, ((id % 5 + 5) % 5)::INT AS fold FROM policy_train)"

# Every labelled row, repeated for each fold whose training set includes it.
FIT_ROWS = f"""(
    SELECT rows.* REPLACE (k::INT AS fold) FROM {TRAIN_WITH_FOLDS} rows JOIN range(5) t(k) ON k != fold)"""

HOLDOUT_PREDICTIONS = """(
    SELECT DISTINCT id, model_name, fold, probability, scored_at, target
    FROM holdout_scores JOIN policy_train USING (id) WHERE probability IS NOT NULL)"""

NESTED_PREDICTIONS = """(
    SELECT DISTINCT id, outer_split, inner_split, probability, target
    FROM nested_scores JOIN policy_train USING (id) WHERE probability IS NOT NULL)"""

FOLD_PREDICTIONS = """(
    SELECT DISTINCT id, model_name, fold, class_probabilities[2] AS probability FROM test_scores)"""


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``#`` in the template and join the results."""
    return separator.join(template.replace("#", name) for name in names)


def melt_sql(
    table: str, value_cols: Iterable[str], id_cols: str = "", value: str = "#"
) -> str:
    """Return a subquery that unpivots ``value_cols`` into ``(id_cols, feature, value)`` rows."""
    template = f"SELECT {id_cols + ',' if id_cols else ''} '#' AS feature, {value} AS value FROM wide"
    return f"(WITH wide AS (FROM {table}) {expand_template(template, value_cols, ' UNION ALL ')})"


def smoothed(
    count: str, rate: str, prior: str, midpoint: object = 200, width: object = 10
) -> str:
    """Return SQL that smooths a level's rate towards the prior; a null rate yields the prior."""
    weight = f"(1 / (1 + exp(({midpoint} - {count}) / {width})))"
    return f"coalesce({weight} * {rate} + (1 - {weight}) * {prior}, {prior})"


def log_loss(probability: str = "probability") -> str:
    """Return the SQL aggregate expression for mean log loss."""
    true_class_prob = f"if(target = 1, {probability}, 1 - {probability})"
    return f"avg(-ln(greatest({true_class_prob}, 1e-15))) FILTER ({probability} IS NOT NULL)"


def gini_sql(table: str, group_cols: str, score: str = "probability") -> str:
    """Return a subquery of row count, claim count and Gini scores per group, using mean ranks."""
    return f"""(
    SELECT {group_cols}, count(*) AS n_rows, sum(target)::BIGINT AS n_claims,
        if(n_claims IN (0, n_rows), NULL, sum(target * mean_rank) / n_claims) AS claim_rank,
        ((n_rows + 1) / 2 - claim_rank) / n_rows AS raw_gini,
        (2 * claim_rank - (n_rows + 1)) / (n_rows - n_claims) AS gini
    FROM (
        SELECT {group_cols}, target, rank() OVER (PARTITION BY {group_cols} ORDER BY {score})
            + (count(*) OVER (PARTITION BY {group_cols}, {score}) - 1) / 2 AS mean_rank
        FROM {table})
    GROUP BY {group_cols})"""


def cross_text_sql(float_col: str, int_col: str) -> str:
    """Return the SQL expression for the string value of a feature cross."""
    return f"coalesce(printf('%.1f', {float_col}), 'nan') || '_' || coalesce(({int_col})::VARCHAR, 'nan')"


def latest_deliveries_sql(feed: str) -> str:
    """Return a subquery that selects the latest delivery for each policy."""
    return f"""(FROM {feed}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, delivery_id DESC) = 1)"""


def leaf_values_sql(policies: str) -> str:
    """Return a subquery of ``(id, fold, tree_no, leaf_value)`` that traverses the saved trees."""
    return f"""(
    WITH RECURSIVE cells AS (FROM {melt_sql(policies, FEATURES, "id", "nullif(#, -1)::DOUBLE")}),
    walk AS (
        SELECT id, fold, tree_no, node_no
        FROM (SELECT id, 0 AS node_no FROM {policies}) JOIN tree_nodes USING (node_no)
        UNION ALL
        SELECT id, fold, tree_no,
            if(coalesce(value < threshold, missing_left), left_node, right_node)
        FROM walk JOIN tree_nodes USING (fold, tree_no, node_no) JOIN cells USING (id, feature))
    SELECT id, fold, tree_no, leaf_value
    FROM walk JOIN tree_nodes USING (fold, tree_no, node_no) WHERE left_node = -1)"""


def model_probabilities_sql(policies: str) -> str:
    """Return a subquery of each saved model's probability ``p`` for each policy."""
    return f"""(
    SELECT id, fold, 1 / (1 + exp(-sum(leaf_value))) AS p
    FROM {leaf_values_sql(policies)} GROUP BY id, fold)"""
