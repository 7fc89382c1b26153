"""Reproducible, exact-size splits for cross-validation.

A random split orders the rows by a seeded hash of their key and splits them at exact ranks. Only
the cut points are computed; membership is then an expression on the key and the label, so the
table is never shuffled and its partitioning has no effect. Keys must be unique and labels 0 or 1.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfold.functions.columns import literal
from claimfold.functions.randomness import random_sort_key
from claimfold.operators.cut_points import find_values_at_ranks
from claimfold.schema import FIT, FOLD, HOLDOUT, KEY, LABEL, ROLE, TEST, VALID

SPLIT_NO = "split_no"
OUTER_SPLIT = "outer_split"
INNER_SPLIT = "inner_split"


def kfold(df: DataFrame, n_folds: int, seed: int, key: str = KEY) -> DataFrame:
    """Add a random ``fold``. Fold sizes differ by at most one, with the larger folds first."""

    def get_fold_boundaries(n_rows: int) -> list[int]:
        fold_size, remainder = divmod(n_rows, n_folds)
        return [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]

    return df.withColumn(
        FOLD,
        _bucket_by_rank(df, F.lit(0), random_sort_key(key, seed), get_fold_boundaries),
    )


def stratified_kfold(
    df: DataFrame, n_folds: int, seed: int | None, key: str = KEY, label: str = LABEL
) -> DataFrame:
    """Add a ``fold`` that divides each class evenly.

    Without a seed, each class is split into contiguous ranges of ascending integer keys.
    """

    def get_fold_boundaries(n_rows: int) -> list[int]:
        return [
            math.ceil(Fraction(fold * n_rows, n_folds)) for fold in range(1, n_folds)
        ]

    sort_key = F.col(key) if seed is None else random_sort_key(key, seed)
    return df.withColumn(
        FOLD,
        _bucket_by_rank(df, _validated_label(label), sort_key, get_fold_boundaries),
    )


def assign_folds_by_key(df: DataFrame, n_folds: int, key: str = KEY) -> DataFrame:
    """Add ``fold`` as the integer key modulo ``n_folds``, so it is stable as the table grows."""
    return df.withColumn(FOLD, F.pmod(key, F.lit(n_folds)).cast("int"))


def stratified_shuffle_split(
    df: DataFrame,
    n_splits: int,
    holdout_fraction: float,
    seed: int,
    key: str = KEY,
    label: str = LABEL,
) -> DataFrame:
    """Replicate each row per ``split_no`` and assign a ``split_role`` of fit or holdout.

    The splits are independent, so their holdouts overlap.
    """
    replicated_df = replicate_rows(df, SPLIT_NO, n_splits)
    is_holdout = _in_stratified_sample(
        replicated_df, SPLIT_NO, holdout_fraction, seed, key, label
    )
    return replicated_df.withColumn(ROLE, F.when(is_holdout, HOLDOUT).otherwise(FIT))


def nested_split(
    df: DataFrame,
    n_splits: int,
    holdout_fraction: float,
    outer_seed: int,
    inner_seed: int,
    key: str = KEY,
    label: str = LABEL,
) -> DataFrame:
    """Replicate each row per ``outer_split`` and ``inner_split`` and assign a ``split_role``.

    Each outer split samples a holdout; its inner splits sample validation rows from the
    remainder. ``fold`` indexes the (outer, inner) pairs.
    """
    outer_df = stratified_shuffle_split(
        df, n_splits, holdout_fraction, outer_seed, key, label
    )
    nested_df = replicate_rows(
        outer_df.withColumnRenamed(SPLIT_NO, OUTER_SPLIT), INNER_SPLIT, n_splits
    )
    nested_df = nested_df.withColumn(
        FOLD, F.col(OUTER_SPLIT) * n_splits + F.col(INNER_SPLIT)
    )
    is_fit = F.col(ROLE) == FIT
    is_sampled = _in_stratified_sample(
        nested_df.filter(is_fit), FOLD, holdout_fraction, inner_seed, key, label
    )
    return nested_df.withColumn(
        ROLE, F.when(is_fit & is_sampled, VALID).otherwise(F.col(ROLE))
    )


def ordered_holdout(
    df: DataFrame, fit_size_fn: Callable[[int], int], key: str = KEY
) -> DataFrame:
    """Add ``split_role``: fit for the lowest ``fit_size_fn(n_rows)`` keys, otherwise validation."""
    bucket = _bucket_by_rank(
        df, F.lit(0), F.col(key), lambda n_rows: [fit_size_fn(n_rows)]
    )
    return df.withColumn(ROLE, F.when(bucket == 0, FIT).otherwise(VALID))


def expand_fold_roles(
    df: DataFrame, n_folds: int, holdout_role: str = HOLDOUT
) -> DataFrame:
    """Replicate each row per ``fold``, with ``holdout_role`` in its own fold and fit elsewhere."""
    replicated_df = replicate_rows(
        df.withColumnRenamed(FOLD, "_own_fold"), FOLD, n_folds
    )
    role = F.when(F.col(FOLD) == F.col("_own_fold"), holdout_role).otherwise(FIT)
    return replicated_df.withColumn(ROLE, role).drop("_own_fold")


def append_scoring_rows(
    df: DataFrame, scoring_df: DataFrame, n_folds: int
) -> DataFrame:
    """Append the scoring rows once per fold, with the role ``test``."""
    replicated_df = replicate_rows(scoring_df, FOLD, n_folds).withColumn(
        ROLE, F.lit(TEST)
    )
    return df.unionByName(replicated_df, allowMissingColumns=True)


def filter_by_role(df: DataFrame, *roles: str) -> DataFrame:
    """Return the rows whose ``split_role`` is in ``roles``."""
    return df.filter(F.col(ROLE).isin(*roles))


def replicate_rows(df: DataFrame, index_col: str, n_copies: int) -> DataFrame:
    """Replicate each row ``n_copies`` times, with a 0-based copy index in ``index_col``."""
    return df.withColumn(index_col, F.expr(f"explode(sequence(0, {n_copies - 1}, 1))"))


def _validated_label(label: str) -> Column:
    error = F.raise_error(f"Stratified splits need {label} to be 0 or 1.")
    return F.when(F.col(label).isin(0, 1), F.col(label).cast("int")).otherwise(error)


def _bucket_by_rank(
    df: DataFrame,
    stratum: Column,
    sort_key: Column,
    boundaries_fn: Callable[[int], Sequence[int]],
) -> Column:
    """Return each row's bucket index, splitting each stratum after the given ranks."""
    cut_points = find_values_at_ranks(
        df.select(stratum.alias("stratum"), sort_key.alias("value")),
        lambda sizes: {
            stratum_id: boundaries_fn(n_rows) for stratum_id, n_rows in sizes.items()
        },
    )
    return _count_cuts_below(stratum, sort_key, cut_points)


def _in_stratified_sample(
    df: DataFrame, split_col: str, fraction: float, seed: int, key: str, label: str
) -> Column:
    """Return a predicate selecting a stratified ``fraction`` of each split's rows, rounded up."""
    if not 0 < fraction < 1:
        raise ValueError(
            f"The held-out share must lie between 0 and 1, not {fraction}."
        )

    def get_sample_size(sizes: Mapping[int, int], stratum_id: int) -> int:
        split_index, is_claim = divmod(stratum_id, 2)
        n_claims = sizes.get(2 * split_index + 1, 0)
        n_rows = sizes.get(2 * split_index, 0) + n_claims
        n_sampled = math.ceil(Fraction(str(fraction)) * n_rows)
        n_sampled_claims = round(Fraction(n_sampled * n_claims, n_rows))
        return n_sampled_claims if is_claim else n_sampled - n_sampled_claims

    stratum = 2 * F.col(split_col) + _validated_label(label)
    # Salt the hash with the column name so inner and outer samples are independent for one seed.
    sort_key = random_sort_key(key, seed, split_col, F.col(split_col))
    cut_points = find_values_at_ranks(
        df.select(stratum.alias("stratum"), sort_key.alias("value")),
        lambda sizes: {
            stratum_id: [get_sample_size(sizes, stratum_id)] for stratum_id in sizes
        },
    )
    return _count_cuts_below(stratum, sort_key, cut_points) == 0


def _count_cuts_below(
    stratum: Column, sort_key: Column, cut_points: Mapping[int, Sequence[int | None]]
) -> Column:
    """Count the stratum's cut points below each row's sort key. None counts as below every row."""
    n_below = F.lit(0)
    for cut_values in zip(*cut_points.values()):
        entries = ", ".join(
            f"{stratum_id}, bigint({literal(cut)})"
            for stratum_id, cut in zip(cut_points, cut_values)
        )
        cut = F.try_element_at(F.expr(f"map({entries})"), stratum)
        n_below += F.when(sort_key <= cut, 0).otherwise(1)
    return n_below
