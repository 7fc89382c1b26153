"""Many-to-one joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from claimfold.functions.columns import quoted
from claimfold.schema import KEY
from claimfold.storage import materialize

BROADCAST_LIMIT_SETTING = "spark.claimfold.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_CELL = 8


def total_bytes_expr(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of ``table`` in bytes."""
    return F.expr(f"coalesce(sum({_row_bytes_sql(table.schema)}), 0)")


def _row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    terms = [f"{_BYTES_PER_CELL * (len(schema) + 1)}L"]
    for field in schema:
        name = prefix + quoted(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, StructType):
            terms.append(_row_bytes_sql(field.dataType, f"{name}."))
        elif isinstance(field.dataType, ArrayType | MapType):
            terms.append(
                f"coalesce({_BYTES_PER_CELL}L * octet_length(to_json({name})), 0)"
            )
    return " + ".join(terms)


def measure_bytes(table: DataFrame) -> int:
    """Estimate the size of ``table`` in bytes. Triggers a Spark job."""
    return table.agg(total_bytes_expr(table)).first()[0]


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``, which must have at most one row per join key.

    A table within the broadcast limit is broadcast. A larger one uses a shuffle join with the
    hot keys of ``rows`` salted. Pass ``table_bytes``, if known, to skip size estimation.
    """
    if table_bytes is None:
        table = materialize(table)
        table_bytes = measure_bytes(table)
    if table_bytes <= get_broadcast_limit(rows.sparkSession):
        return rows.join(F.broadcast(table), list(on), how)
    return salted_join(rows, table, on, how)


def lookup_with_default(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    value: str,
    default: Column,
) -> DataFrame:
    """Look up column ``value`` for each row, using ``default`` where it is missing or null."""
    return lookup_join(rows, table, on).withColumn(value, F.coalesce(value, default))


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Shuffle-join with salting to spread each hot key across several partitions.

    A key is hot if it has more rows than an average partition. There are fewer hot keys than
    partitions, so they are safe to broadcast. The salt is a row hash, so retries are deterministic.
    """
    on = list(on)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = materialize(rows.groupBy(*on).agg(F.count("*").alias("_load")))
    rows_per_partition = (
        key_counts.agg(F.sum("_load")).first()[0] or 0
    ) // n_partitions + 1
    salt_counts = key_counts.select(
        *on, F.ceil(F.col("_load") / rows_per_partition).alias("_salts")
    )
    hot_keys = F.broadcast(salt_counts.filter("_salts > 1"))
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = rows.join(hot_keys, on, "left").withColumn(
        "_salt", _salt(rows, on, n_salts, n_partitions)
    )
    replicated_table = table.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    joined = salted_rows.join(
        replicated_table.drop("_salts").hint("merge"), [*on, "_salt"], how
    )
    return joined.drop("_salts", "_salt")


def _salt(rows: DataFrame, on: list[str], n_salts: Column, n_partitions: int) -> Column:
    """Return the salt column. Null join keys never match, so their rows may go to any partition."""
    has_null_key = F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in on))
    row_hash = F.expr(f"xxhash64({', '.join(map(quoted, rows.columns))})")
    return F.pmod(row_hash, F.when(has_null_key, n_partitions).otherwise(n_salts))


def exclude_ids(rows: DataFrame, excluded_ids: DataFrame, key: str = KEY) -> DataFrame:
    """Remove the rows whose key occurs in ``excluded_ids``."""
    return rows.join(excluded_ids.select(key).distinct(), key, "left_anti")


def align_by_id(base: DataFrame, *others: DataFrame, key: str = KEY) -> DataFrame:
    """Left-join ``others``, each with one row per key, onto ``base``."""
    return reduce(lambda acc, other: acc.join(other, key, "left"), others, base)
