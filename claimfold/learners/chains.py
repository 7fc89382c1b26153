"""A final pipeline stage for learners whose feature names are determined by upstream stages."""

import re
from dataclasses import dataclass, replace

from pyspark.ml import Model
from pyspark.sql import DataFrame

from claimfold.stages import Estimator


@dataclass(eq=False)
class ColumnSubsetLearner(Estimator):
    """Fits ``learner`` on its configured features plus all columns matching ``pattern``.

    For example, one-hot column names are not known until their encoder is fitted.
    """

    learner: Estimator
    pattern: str

    def _fit(self, dataset: DataFrame) -> Model:
        matched_columns = [
            name for name in dataset.columns if re.search(self.pattern, name)
        ]
        features = list(dict.fromkeys([*self.learner.features, *matched_columns]))
        return replace(self.learner, features=features).fit(dataset)
