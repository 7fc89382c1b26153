"""Row-wise transforms wrapped as pipeline stages, so they are saved with encoders and learners."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame

from claimfold.functions import interactions, missing
from claimfold.functions.columns import require_columns
from claimfold.functions.interactions import Pair
from claimfold.operators.splits import replicate_rows
from claimfold.schema import FOLD, MISSING_SENTINEL
from claimfold.stages import Model


@dataclass(eq=False)
class FillMissing(Model):
    """Replaces nulls with the sentinel."""

    columns: Sequence[str]
    sentinel: int = MISSING_SENTINEL

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.columns, "the filling of missing values")
        return missing.fill_missing(dataset, self.columns, self.sentinel)


@dataclass(eq=False)
class SentinelToNull(Model):
    """Replaces the sentinel with null."""

    columns: Sequence[str]
    sentinel: int = MISSING_SENTINEL

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.columns, "the reading of missing values")
        return missing.sentinel_to_null(dataset, self.columns, self.sentinel)


@dataclass(eq=False)
class CountSentinels(Model):
    """Adds ``output``, the per-row count of ``columns`` equal to the sentinel."""

    columns: Sequence[str]
    output: str
    sentinel: int = MISSING_SENTINEL

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.columns, self.output)
        return dataset.withColumn(
            self.output, missing.sentinel_count(self.columns, self.sentinel)
        )


@dataclass(eq=False)
class Scale(Model):
    """Multiplies columns by a constant in place."""

    columns: Sequence[str]
    factor: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.columns, "the scaling")
        return interactions.scale_columns(dataset, self.columns, self.factor)


@dataclass(eq=False)
class Multiply(Model):
    """Adds the product of each column pair."""

    pairs: Sequence[Pair]

    @property
    def output_columns(self) -> list[str]:
        """The columns that ``transform`` adds."""
        return [interactions.product_name(pair) for pair in self.pairs]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, dict.fromkeys(chain(*self.pairs)), "the products")
        return dataset.withColumns(interactions.products(self.pairs))


@dataclass(eq=False)
class Cross(Model):
    """Adds a string feature cross for each column pair, treating ``sentinel`` as null."""

    pairs: Sequence[Pair]
    sentinel: int | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, dict.fromkeys(chain(*self.pairs)), "the crosses")
        return interactions.cross_categories(
            dataset, self.pairs, sentinel=self.sentinel
        )


@dataclass(eq=False)
class RepeatPerFold(Model):
    """Replicates each row per ``fold`` for downstream fold-specific encoders and models."""

    n_folds: int

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return replicate_rows(dataset, FOLD, self.n_folds)
