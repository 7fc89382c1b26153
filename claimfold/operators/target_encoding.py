"""Mean and smoothed target encoding of categorical columns, fitted globally or per fold."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfold.functions.columns import (
    melt_indexed,
    restore_feature_names,
    require_columns,
    lookup_by_key,
)
from claimfold.functions.missing import sentinel_to_null
from claimfold.functions.randomness import with_noise
from claimfold.operators.level_lookup import LevelLookup
from claimfold.operators.statistics import level_counts, common_level_type
from claimfold.schema import FOLD, KEY, LABEL
from claimfold.stages import Estimator, Model
from claimfold.storage import materialize


@dataclass(frozen=True)
class Smoothing:
    """Parameters for blending a level's claim rate with the prior (Micci-Barreca, 2001).

    The level's weight is a sigmoid of its row count: 0.5 at ``midpoint`` rows, with a larger
    ``width`` giving a flatter curve. The remaining weight goes to the prior (overall claim rate).
    """

    midpoint: float
    width: float


def encoded_rate(smoothing: Smoothing | None) -> Column:
    """Return a level's encoding from the columns ``n_fit``, ``claims_fit`` and ``prior``."""
    rate = "claims_fit / n_fit"
    if smoothing is not None:
        weight = (
            f"(1 / (1 + exp(({smoothing.midpoint}D - n_fit) / {smoothing.width}D)))"
        )
        rate = f"{weight} * ({rate}) + (1 - {weight}) * prior"
    return F.expr(f"IF(n_fit > 0, {rate}, prior)")


def out_of_fold_priors(
    df: DataFrame, n_folds: int, label: str = LABEL
) -> dict[int, float | None]:
    """Return each ``fold``'s out-of-fold claim rate, or None if the other folds are empty."""
    fold_stats = df.groupBy(FOLD).agg(F.count("*"), F.sum(label)).collect()
    priors = {}
    for fold in range(n_folds):
        n_rows = sum(size for fold_id, size, _ in fold_stats if fold_id != fold)
        n_claims = sum(claims for fold_id, _, claims in fold_stats if fold_id != fold)
        priors[fold] = n_claims / n_rows if n_rows else None
    return priors


def out_of_fold_counts(
    levels: DataFrame,
    level_columns: Sequence[str],
    priors: Mapping[int, float | None],
    label: str = LABEL,
) -> DataFrame:
    """Compute in-fold and out-of-fold level counts for each fold in ``priors`` in one aggregation.

    ``n_rows`` and ``n_claims`` are the in-fold counts. ``n_fit`` and ``claims_fit`` are the
    out-of-fold counts (total minus in-fold), and ``prior`` is the overall out-of-fold claim rate.
    """
    fold_structs = ", ".join(
        f"struct({fold} AS {FOLD}, count_if({FOLD} = {fold}) AS n_rows, "
        f"count_if({FOLD} = {fold} AND {label} = 1) AS n_claims)"
        for fold in priors
    )
    return (
        levels.groupBy(*level_columns)
        .agg(
            F.expr("count(*) AS all_rows"),
            F.expr(f"sum({label}) AS all_claims"),
            F.expr(f"array({fold_structs}) AS folds"),
        )
        .selectExpr(*level_columns, "all_rows", "all_claims", "inline(folds)")
        .selectExpr(
            *level_columns,
            FOLD,
            "n_rows",
            "n_claims",
            "all_rows - n_rows AS n_fit",
            "all_claims - n_claims AS claims_fit",
        )
        .withColumn("prior", lookup_by_key(priors, FOLD))
    )


def out_of_fold_level_counts(
    df: DataFrame,
    columns: Sequence[str],
    priors: Mapping[int, float | None],
    label: str = LABEL,
) -> DataFrame:
    """Compute :func:`out_of_fold_counts` per ``feature`` and ``level``, including null levels."""
    levels = melt_indexed(
        df, columns, [FOLD, label], "level", common_level_type(df, columns)
    )
    return restore_feature_names(
        out_of_fold_counts(levels, ["feature", "level"], priors, label), columns
    )


@dataclass(eq=False)
class TargetEncoder(Estimator):
    """Estimator that computes the claim rate of every level in ``columns``.

    Attributes:
        smoothing: How to shrink rare levels towards the prior; None disables smoothing.
        suffix: Appended to each input column name to form the output column name.
        sentinel: A value to treat as missing. If None, only null is missing.
        fill_with_prior: Fill missing and unseen levels with the prior instead of leaving null.
        per_fold: Fit and apply a separate encoding for each value of the ``fold`` column.
        noise: Relative scale of the deterministic noise applied to each encoded value.
    """

    columns: Sequence[str]
    smoothing: Smoothing | None = None
    suffix: str = "_avg"
    sentinel: int | None = None
    fill_with_prior: bool = True
    per_fold: bool = False
    noise: float = 0.0
    seed: int = 0
    key: str = KEY
    label: str = LABEL

    @property
    def groups(self) -> list[str]:
        """The grouping columns; a separate encoding is fitted for each group."""
        return [FOLD] if self.per_fold else []

    def _fit(self, dataset: DataFrame) -> "TargetEncoding":
        counts = level_counts(
            self._cleaned(dataset), self.columns, self.groups, self.label
        )
        fold = F.col(FOLD) if self.per_fold else F.lit(0).alias(FOLD)
        priors = dict(dataset.groupBy(fold).agg(F.avg(self.label)).collect())
        counts = counts.withColumnsRenamed(
            {"n_rows": "n_fit", "n_claims": "claims_fit"}
        )
        return self._encoding(
            counts.withColumn("prior", self.prior_column(priors)), priors
        )

    def fit_out_of_fold(self, dataset: DataFrame, n_folds: int) -> "TargetEncoding":
        """Fit each ``fold``'s encoding on the other folds, all in one scan.

        When applied to ``dataset`` itself, no row's encoding uses labels from its own fold.
        """
        priors = out_of_fold_priors(dataset, n_folds, self.label)
        counts = out_of_fold_level_counts(
            self._cleaned(dataset), self.columns, priors, self.label
        )
        return replace(self, per_fold=True)._encoding(counts, priors)

    def prior_column(self, priors: Mapping[int, float | None]) -> Column:
        """Return a column expression for each row's prior (overall claim rate)."""
        return (
            lookup_by_key(priors, FOLD)
            if self.per_fold
            else F.lit(priors.get(0)).cast("double")
        )

    def _cleaned(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, [*self.columns, self.label], "the target encoder")
        if self.sentinel is None:
            return dataset
        return sentinel_to_null(dataset, self.columns, self.sentinel)

    def _encoding(
        self, counts: DataFrame, priors: Mapping[int, float | None]
    ) -> "TargetEncoding":
        encoded = encoded_rate(self.smoothing).alias("encoded")
        table = counts.filter("level IS NOT NULL").select(
            *self.groups, "feature", "level", "n_fit", "prior", encoded
        )
        return TargetEncoding(self, materialize(table), priors)


@dataclass(eq=False)
class TargetEncoding(Model):
    """Fitted target encoding: a distributed lookup ``table`` of levels and each fold's prior."""

    encoder: TargetEncoder
    table: DataFrame
    priors: Mapping[int, float | None]

    @property
    def output_columns(self) -> list[str]:
        """The columns that ``transform`` adds."""
        return [name + self.encoder.suffix for name in self.encoder.columns]

    @cached_property
    def _lookup(self) -> LevelLookup:
        return LevelLookup(self.table, "encoded", self.encoder.groups)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoder = self.encoder
        require_columns(
            dataset, [*encoder.columns, *encoder.groups], "the fitted target encoding"
        )
        names = self.output_columns
        encoded = self._lookup.apply(dataset, dict(zip(encoder.columns, names)))
        if encoder.fill_with_prior:
            prior = encoder.prior_column(self.priors)
            encoded = encoded.withColumns(
                {name: F.coalesce(name, prior) for name in names}
            )
        if encoder.noise:
            encoded = encoded.withColumns(
                {
                    name: with_noise(name, encoder.noise, encoder.key, encoder.seed)
                    for name in names
                }
            )
        return encoded
