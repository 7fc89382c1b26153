"""Read and write a job's named outputs: tables, prediction files, models and reports."""

import logging
from collections.abc import Callable

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfold.functions.numbers import format_fixed_decimals
from claimfold.operators.predictions import MODEL_NAME
from claimfold.schema import KEY, LABEL, PROBABILITY
from claimfold.storage import (
    join_path,
    get_current_version,
    new_version,
    new_scratch_path,
)

# Number of decimal places in stacking files.
STACKING_DECIMALS = 6

_MODEL_FOLDER = "model"

logger = logging.getLogger(__name__)


class OutputFolder:
    """Writes named outputs under a root folder, which defaults to a new shared scratch path.

    Rewriting an output replaces it atomically once the new version is complete, so a rerun never
    duplicates rows and a failed rerun leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self._spark = spark
        self.root = path or new_scratch_path(spark, "output")

    def folder(self, name: str) -> str:
        """Return the folder path for the output ``name``."""
        return join_path(self.root, name)

    def current(self, name: str) -> str:
        """Return the path to the current version of the output ``name``."""
        path = get_current_version(self._spark, self.folder(name))
        if path is None:
            raise FileNotFoundError(f"{self.folder(name)} holds no finished result.")
        return path

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        return self._spark.read.schema(df.schema).parquet(
            self._write(name, df.write.parquet)
        )

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write full-precision CSV files with a header and read them back."""
        path = self._write(name, df.write.option("header", True).csv)
        return self._spark.read.csv(path, df.schema, header=True, mode="FAILFAST")

    def save_model(self, name: str, model: Model) -> str:
        """Save a fitted encoder, learner or pipeline and return its path."""
        return self._write(name, model.save)

    def write_model[M: Model](self, name: str, model: M) -> M:
        """Save a model and return the reloaded copy."""
        return type(model).load(self.save_model(name, model))

    def write_predictions(
        self,
        name: str,
        df: DataFrame,
        value_col: str = PROBABILITY,
        decimals: int | None = None,
    ) -> DataFrame:
        """Write ``value_col`` as CSV with the header ``id,target`` and read it back."""
        return self.write_csv(name, format_predictions(df, value_col, decimals))

    def write_model_predictions(
        self, name: str, df: DataFrame, decimals: int | None = None
    ) -> None:
        """Write ``id,target`` CSV files partitioned by ``model_name``, in a single job."""
        with_partition_col = df.withColumn(_MODEL_FOLDER, F.url_encode(MODEL_NAME))
        output_df = format_predictions(
            with_partition_col, PROBABILITY, decimals, _MODEL_FOLDER
        )
        self._write(
            name, output_df.write.partitionBy(_MODEL_FOLDER).option("header", True).csv
        )

    def read_model_predictions(self, name: str) -> DataFrame:
        """Read the output of :meth:`write_model_predictions` as ``(model_name, id, target)``."""
        return self._read_model_folders(
            name, f"{KEY} bigint, {LABEL} double", separator=","
        )

    def read_model_lines(self, name: str) -> DataFrame:
        """Read the per-model prediction files as ``(model_name, csv_line)``, skipping headers."""
        return self._read_model_folders(name, "csv_line string", separator="\t")

    def write_report(self, name: str, report: DataFrame) -> None:
        """Write a small report as JSON Lines under ``reports`` and log it."""
        writer = report.repartition(1).write.option("ignoreNullFields", False)
        path = self._write(f"reports/{name}", writer.json)
        if logger.isEnabledFor(logging.INFO):
            for line in self._spark.read.text(path).toLocalIterator():
                logger.info("%s: %s", name, line.value)

    def _write(self, name: str, write_fn: Callable[[str], None]) -> str:
        with new_version(self._spark, self.folder(name)) as path:
            write_fn(path)
        logger.info("Wrote %s", path)
        return path

    def _read_model_folders(self, name: str, schema: str, separator: str) -> DataFrame:
        reader = self._spark.read.schema(f"{schema}, {_MODEL_FOLDER} string")
        df = reader.csv(self.current(name), sep=separator, header=True, mode="FAILFAST")
        # Spark reads an empty partition value as null.
        model_name = F.url_decode(F.coalesce(_MODEL_FOLDER, F.lit("")))
        return df.select(model_name.alias(MODEL_NAME), "*").drop(_MODEL_FOLDER)


def format_predictions(
    df: DataFrame,
    value_col: str = PROBABILITY,
    decimals: int | None = None,
    *extra_cols: str,
) -> DataFrame:
    """Select ``id`` and the prediction as ``target``, formatted as text if ``decimals`` is set."""
    target = (
        F.col(value_col)
        if decimals is None
        else format_fixed_decimals(F.col(value_col), decimals)
    )
    return df.select(KEY, target.alias(LABEL), *extra_cols)
