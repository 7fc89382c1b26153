"""Shared fixtures for the text operator tests."""

from collections.abc import Callable, Mapping

import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a DataFrame from a mapping or ``(doc_id, text)`` pairs, which allow duplicate IDs."""

    def create_df(texts: Mapping | list, n_partitions: int = 2) -> DataFrame:
        rows = list(texts.items() if isinstance(texts, Mapping) else texts)
        return spark.createDataFrame(rows, "doc_id long, text string").coalesce(
            n_partitions
        )

    return create_df
