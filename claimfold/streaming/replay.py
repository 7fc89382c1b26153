"""Backfill a streaming job's tables by replaying historical data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimfold.storage import join_path


def replay(
    history: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    path: str,
    n_batches: int = 3,
) -> None:
    """Replay a Parquet scan through a streaming job in batches, staged in ``<path>/landing``.

    ``job`` builds a checkpointed writer from the stream. It runs once per batch with an
    ``availableNow`` trigger, as it would under a scheduler, resuming from the checkpoint each time.
    Rerunning a backfill redelivers its rows; the jobs in this package deduplicate them.
    """
    landing_dir = join_path(path, "landing")
    row_batch_id = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), n_batches
    )
    for batch_id in range(n_batches):
        history.filter(row_batch_id == batch_id).write.parquet(
            landing_dir, mode="append"
        )
        stream = history.sparkSession.readStream.schema(history.schema).parquet(
            landing_dir
        )
        job(stream).trigger(availableNow=True).start().awaitTermination()
