"""Feature screening before model training.

The categorical screens never join encodings back to the rows. All rows with the same level and
fold get the same score, so the metrics only need counts per level and fold.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfold.functions.columns import double_literal, lookup_by_position, quoted
from claimfold.functions.probability import surprise
from claimfold.operators.many_ginis import compute_ginis
from claimfold.operators.metrics import ranking_scores_from_counts
from claimfold.operators.parcels import rebatch
from claimfold.operators.running import running_sums
from claimfold.operators.splits import replicate_rows
from claimfold.operators.statistics import claim_rate, reindex_by_feature, value_counts
from claimfold.operators.target_encoding import (
    Smoothing,
    encoded_rate,
    out_of_fold_counts,
    out_of_fold_level_counts,
    out_of_fold_priors,
)
from claimfold.schema import FOLD, LABEL
from claimfold.storage import materialize

# Encodings and gains that match to this many decimal places are treated as ties.
TIE_DECIMALS = 9

_PRODUCT_BLOCK_ROWS = 2**17


def compute_category_ginis(
    df: DataFrame,
    columns: Sequence[str],
    n_folds: int,
    smoothing: Smoothing,
    label: str = LABEL,
) -> DataFrame:
    """Return the Gini of the out-of-fold target encoding per ``feature`` and ``fold``."""
    counts = _category_counts(df, columns, n_folds, label)
    scored_df = counts.withColumn(
        "score", F.round(_level_score(smoothing), TIE_DECIMALS)
    )
    ginis = ranking_scores_from_counts(scored_df, ["feature", FOLD])
    return ginis.select("feature", FOLD, "n_rows", "n_claims", "gini")


def compute_cross_ginis(
    df: DataFrame,
    columns: Sequence[str],
    n_folds: int,
    smoothing: Smoothing,
    label: str = LABEL,
) -> DataFrame:
    """Return ``n_levels`` and the out-of-fold ``mean_gini`` of each pairwise feature cross.

    Null is treated as a regular level.
    """
    pairs = list(combinations(sorted(columns), 2))
    levels_df = _explode_level_pairs(df, pairs, [FOLD, label])
    level_keys = [name for name in levels_df.columns if name not in (FOLD, label)]
    priors = out_of_fold_priors(df, n_folds, label)
    counts = materialize(
        out_of_fold_counts(levels_df, level_keys, priors, label).drop(*level_keys[1:])
    )

    scored_df = counts.filter("n_rows > 0").withColumn(
        "score", F.round(encoded_rate(smoothing), TIE_DECIMALS)
    )
    ginis = ranking_scores_from_counts(scored_df, ["pair_no", FOLD])
    cardinalities = (
        counts.filter(F.col(FOLD) == 0)
        .groupBy("pair_no")
        .agg(F.count("*").alias("n_levels"))
    )
    return (
        ginis.groupBy("pair_no")
        .agg(F.avg("gini").alias("mean_gini"))
        .join(cardinalities, "pair_no")
        .select(*_pair_names(pairs, F.col("pair_no")), "n_levels", "mean_gini")
    )


def compute_product_ginis(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return the ``gini`` of each pairwise product and its factors' ``gini_a`` and ``gini_b``."""
    pairs = list(combinations(columns, 2))
    factors = [*pairs, *((name,) for name in columns)]

    def compute_products(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rebatch(batches, _PRODUCT_BLOCK_ROWS):
            labels = np.asarray(batch[0])
            values = dict(zip(columns, batch.columns[1:]))
            for score_index, names in enumerate(factors):
                product = reduce(pc.multiply, map(values.get, names))
                if product.null_count < len(product):
                    valid_mask = np.asarray(product.is_valid())
                    yield score_index, labels[
                        valid_mask
                    ], product.drop_null().to_numpy()

    cast_exprs = (
        f"double({quoted(name)}) AS _{index}"
        for index, name in enumerate([label, *columns])
    )
    ginis_by_index = compute_ginis(df.selectExpr(*cast_exprs), compute_products)
    ginis = {factors[score_index]: gini for score_index, gini in ginis_by_index.items()}
    records = [
        (a, b, ginis[a, b], ginis[(a,)], ginis[(b,)])
        for a, b in pairs
        if (a, b) in ginis
    ]
    schema = (
        "feature_a string, feature_b string, gini double, gini_a double, gini_b double"
    )
    return df.sparkSession.createDataFrame(records, schema)


def compute_smoothing_losses(
    df: DataFrame,
    columns: Sequence[str],
    n_folds: int,
    smoothings: Sequence[Smoothing],
    label: str = LABEL,
) -> DataFrame:
    """Return the out-of-fold target encoding ``log_loss`` per feature and smoothing setting."""
    settings = [
        F.struct(
            F.lit(smoothing.midpoint).alias("midpoint"),
            F.lit(smoothing.width).alias("smoothing"),
            _level_score(smoothing).alias("rate"),
        )
        for smoothing in smoothings
    ]
    rate, n_claims = F.col("rate"), F.col("n_claims")
    loss = n_claims * surprise(rate) + (F.col("n_rows") - n_claims) * surprise(1 - rate)
    return (
        _category_counts(df, columns, n_folds, label)
        .select("feature", "n_rows", "n_claims", F.inline(F.array(*settings)))
        .groupBy("feature", "midpoint", "smoothing")
        .agg((F.sum(loss) / F.sum("n_rows")).alias("log_loss"))
    )


def compute_leakage_gaps(
    df: DataFrame, columns: Sequence[str], n_folds: int, label: str = LABEL
) -> DataFrame:
    """Compare the in-sample and out-of-fold Gini of each feature's unsmoothed claim rates."""
    in_sample_rate = F.when(F.col("level").isNull(), claim_rate(df, label)).otherwise(
        F.expr("(n_claims + claims_fit) / (n_rows + n_fit)")
    )
    scores = [
        in_sample_rate.alias("in_sample"),
        _level_score(None).alias("out_of_fold"),
    ]
    scored_df = _category_counts(df, columns, n_folds, label).unpivot(
        ["feature", FOLD, "n_rows", "n_claims"], scores, "fitted", "score"
    )
    return (
        ranking_scores_from_counts(scored_df, ["feature", "fitted", FOLD])
        .groupBy("feature")
        .agg(
            F.expr("avg(gini) FILTER (WHERE fitted = 'in_sample') AS gini_in_sample"),
            F.expr(
                "avg(gini) FILTER (WHERE fitted = 'out_of_fold') AS gini_out_of_fold"
            ),
        )
    )


def find_best_splits(
    df: DataFrame,
    columns: Sequence[str],
    l2: float,
    min_hessian: float,
    label: str = LABEL,
) -> DataFrame:
    """Find each feature's best single split over all thresholds and both directions for nulls.

    Values at or below ``threshold`` go left. ``gain`` is computed for the first boosting step from
    the overall claim rate. Ties are broken by lowest threshold, then by sending nulls right.
    """
    n_rows, n_claims = df.agg(F.count("*"), F.count_if(F.col(label) == 1)).first()
    base_rate = double_literal(n_claims / max(n_rows, 1))

    def hessian_sql(size: str) -> str:
        return f"{size} * {base_rate} * (1 - {base_rate})"

    def score_sql(size: str, claims: str) -> str:
        return f"try_divide(pow({size} * {base_rate} - {claims}, 2), {hessian_sql(size)} + {l2}D)"

    n_right = f"({n_rows} - n_left)"
    claims_right = f"({n_claims} - claims_left)"
    candidates = (
        running_sums(
            value_counts(df, columns, label), ["feature"], ["value"], ["n", "claims"]
        )
        .selectExpr("*", "explode(array(false, true)) AS missing_left")
        .selectExpr(
            "feature",
            "value AS threshold",
            "missing_left",
            f"n_so_far + IF(missing_left, {n_rows} - n_total, 0) AS n_left",
            f"claims_so_far + IF(missing_left, {n_claims} - claims_total, 0) AS claims_left",
        )
        .filter(
            f"least({hessian_sql('n_left')}, {hessian_sql(n_right)}) >= {min_hessian}D"
        )
        .selectExpr(
            "*",
            f"{score_sql('n_left', 'claims_left')} + {score_sql(n_right, claims_right)} gain",
        )
    )
    fields = ["threshold", "missing_left", "gain", "n_left", "claims_left"]
    sort_key = F.struct((-F.round("gain", TIE_DECIMALS)).alias("loss"), *fields)
    best_splits = candidates.groupBy("feature").agg(F.min(sort_key).alias("best"))
    return reindex_by_feature(
        best_splits.select("feature", "best.*").drop("loss"), columns
    )


def _category_counts(
    df: DataFrame, columns: Sequence[str], n_folds: int, label: str
) -> DataFrame:
    priors = out_of_fold_priors(df, n_folds, label)
    return out_of_fold_level_counts(df, columns, priors, label).filter("n_rows > 0")


def _level_score(smoothing: Smoothing | None) -> Column:
    return F.when(F.col("level").isNull(), F.col("prior")).otherwise(
        encoded_rate(smoothing)
    )


def _explode_level_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], keep: Sequence[str]
) -> DataFrame:
    """Replicate each row per ``pair_no``, with the pair's values in type-specific slot columns."""
    dtypes = dict(df.dtypes)
    slots = sorted(
        {(side, dtypes[name]) for pair in pairs for side, name in enumerate(pair)}
    )
    array_exprs = []
    for index, (side, slot_type) in enumerate(slots):
        elements = [
            quoted(pair[side]) if dtypes[pair[side]] == slot_type else "NULL"
            for pair in pairs
        ]
        array_exprs.append(f"array({', '.join(elements)}) AS slot_{index}")
    lookup_exprs = [
        f"slot_{index}[pair_no] AS slot_{index}" for index in range(len(slots))
    ]
    replicated_df = replicate_rows(
        df.selectExpr(*keep, *array_exprs), "pair_no", len(pairs)
    )
    return replicated_df.selectExpr(*keep, "pair_no", *lookup_exprs)


def _pair_names(pairs: Sequence[tuple[str, str]], pair_index: Column) -> list[Column]:
    names_a, names_b = zip(*pairs)
    return [
        lookup_by_position(names_a, pair_index).alias("feature_a"),
        lookup_by_position(names_b, pair_index).alias("feature_b"),
    ]
