"""Baseline learner that predicts a policy's claim probability as its category's claim rate."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimfold.operators.target_encoding import Smoothing, TargetEncoder, TargetEncoding
from claimfold.schema import PROBABILITY
from claimfold.stages import Estimator, Model


@dataclass(eq=False)
class CategoryRateBaseline(Estimator):
    """Predicts from one categorical column. Null and unseen values get the overall rate."""

    category: str
    smoothing: Smoothing | None = None

    def _fit(self, dataset: DataFrame) -> "LevelRatesModel":
        return LevelRatesModel(
            TargetEncoder([self.category], self.smoothing).fit(dataset)
        )


@dataclass(eq=False)
class LevelRatesModel(Model):
    """Adds the fitted claim rate for each row's category as ``probability``."""

    encoding: TargetEncoding

    def _transform(self, dataset: DataFrame) -> DataFrame:
        (rate_col,) = self.encoding.output_columns
        return self.encoding.transform(dataset).withColumnRenamed(rate_col, PROBABILITY)
