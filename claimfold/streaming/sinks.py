"""Stream writers that update a keyed table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimfold.session import set_defaults
from claimfold.sources.keyed_table import KeyedTable
from claimfold.storage import materialize

# State is unbounded without a watermark, so use RocksDB to keep it on disk instead of the heap,
# and changelog checkpointing so that each batch writes only its state changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_upsert_writer(
    agg_df: DataFrame, table: KeyedTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Return a writer that upserts the changed groups of a streaming aggregate."""
    return _build_update_writer(agg_df, table.upsert, checkpoint_dir)


def build_incremental_sum_writer(
    stream: DataFrame,
    agg_fn: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Return a writer that aggregates each batch's new rows into the stored running totals.

    ``agg_fn`` must return the table's key columns and additive measures. Duplicate rows are
    counted once, however far apart they arrive.
    """

    def upsert_sums(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            add_stored_sums(materialize(agg_fn(batch_df)), table, batch_id), batch_id
        )

    return _build_update_writer(
        _deduplicate_stream(stream), upsert_sums, checkpoint_dir
    )


def add_stored_sums(
    batch_sums: DataFrame, table: KeyedTable, batch_id: int
) -> DataFrame:
    """Return a batch's sums plus the totals stored for the same keys before that batch."""
    stored_sums = table.read(batch_id, among=batch_sums)
    combined = (
        batch_sums if stored_sums is None else batch_sums.unionByName(stored_sums)
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in batch_sums.columns if name not in table.keys
    ]
    return combined.groupBy(*table.keys).agg(*sum_exprs)


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in the batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not skew one task. In a stream, ``current_timestamp`` is the batch
    timestamp, which stays the same when the batch is retried.
    """
    grouped = stream.withColumn("_arrival", F.current_timestamp()).groupBy(
        *stream.columns
    )
    flagged = grouped.agg(F.expr("min(_arrival) = max(_arrival) AS _is_new"))
    return flagged.filter("_is_new").drop("_is_new")


def _build_update_writer(
    agg_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> DataStreamWriter:
    set_defaults(agg_df.sparkSession, STATE_STORE_DEFAULTS)
    # Spark commits a batch's state by evaluating all its rows. Materialize the batch so that this
    # happens exactly once, even if ``write_batch`` skips it as already written.
    writer = agg_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(
        lambda df, batch_id: write_batch(materialize(df), batch_id)
    )
