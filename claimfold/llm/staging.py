"""Staging tables that survive executor loss, and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfold.storage import join_path, new_scratch_path

LOAD = "load"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 128


class Staging:
    """Context manager that writes a job's intermediate tables to shared storage.

    Each instance uses its own directory and deletes it on exit, so any result that is read
    afterwards must be checkpointed. While it is active, Spark cleans up a step's shuffle files as
    soon as the step has been written, so only one step's shuffle files are on disk at a time.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "staging")
        self._n_tables = 0

    def __enter__(self) -> "Staging":
        self._cleanup_before = self._spark.conf.get(_SHUFFLE_CLEANUP)
        self._spark.conf.set(_SHUFFLE_CLEANUP, "true")
        return self

    def __exit__(self, *_exc_info) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP, self._cleanup_before)
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        self._n_tables += 1
        path = join_path(self._folder, str(self._n_tables))
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    row_hash: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting hot keys to spread them across tasks.

    ``lookup`` has one row per join key, and its ``load`` column holds the key's row count in
    ``df``. It is read twice, so it should be staged. Only the 10,000 most frequent keys are salted,
    which bounds the broadcast size; every other key has less than 0.01% of the rows. The salt is
    derived from ``row_hash``, so it is deterministic across task retries.
    """
    on = list(on)
    max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked_keys = lookup.filter(F.col(LOAD) > _ROWS_PER_SALT).orderBy(F.desc(LOAD), *on)
    salt_count = F.least(F.ceil(F.col(LOAD) / _ROWS_PER_SALT), F.lit(max_salts)).cast(
        "int"
    )
    hot_keys = F.broadcast(
        ranked_keys.limit(_MAX_HOT_KEYS).select(*on, salt_count.alias("n_salts"))
    )
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted = df.join(hot_keys, on, "left").withColumn("salt", F.pmod(row_hash, n_salts))
    replicated = lookup.join(hot_keys, on, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("n_salts")
        .join(replicated.drop("n_salts"), [*on, "salt"], how)
        .drop("salt")
    )
