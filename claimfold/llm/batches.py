"""Arrow UDF helpers that process text in batches of roughly equal byte size."""

import ctypes
import gc
import platform
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfold.llm.arrays import byte_view
from claimfold.llm.documents import TEXT, text_or_empty, with_struct_fields
from claimfold.session import set_defaults, ship_package

BATCH_BYTES = 2 * 2**20

# A batch of 10,000 documents would need hundreds of megabytes of off-heap buffers.
_TRANSFER_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BATCH_BYTES)
}


def compute_batch_offsets(n_bytes: int, batch_bytes: int) -> np.ndarray:
    """Return offsets that split ``n_bytes`` evenly into batches of about ``batch_bytes``."""
    n_batches = max(1, round(n_bytes / batch_bytes))
    return np.arange(n_batches + 1) * n_bytes // n_batches


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices of about ``batch_bytes`` each. Individual texts are never split."""
    _, offsets = byte_view(texts)
    splits = np.searchsorted(
        offsets, compute_batch_offsets(offsets[-1], batch_bytes)[1:-1]
    )
    return (
        slice(*bounds)
        for bounds in pairwise(np.unique([0, *splits, len(texts)]).tolist())
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable, schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs once per row, even if used in a filter and a projection."""
    _set_transfer_defaults(spark)
    # Spark would inline a deterministic UDF into the filter and rerun it in a second worker.
    return F.arrow_udf(func, schema).asNondeterministic()


def with_text_fields(
    docs: DataFrame, batch_fn: Callable[[pa.Array], pa.Array], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to text batches and add its struct fields as columns, with no shuffle."""

    def compute_text_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _with_memory_cleanup(batches):
            for batch_slice in slice_by_bytes(texts):
                yield batch_fn(texts[batch_slice])

    return with_struct_fields(
        docs,
        make_arrow_udf(docs.sparkSession, compute_text_fields, schema)(text_or_empty()),
    )


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map ``batch_fn`` over record batches of ``df``. The text column must not contain nulls."""
    _set_transfer_defaults(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _with_memory_cleanup(batches):
            for batch_slice in slice_by_bytes(batch[TEXT], batch_bytes):
                yield batch_fn(batch[batch_slice])

    return df.mapInArrow(process_batches, schema)


def _set_transfer_defaults(spark: SparkSession) -> None:
    ship_package(spark)
    set_defaults(spark, _TRANSFER_DEFAULTS)


def _with_memory_cleanup[T](batches: Iterator[T]) -> Iterator[T]:
    """Yield batches, releasing unused memory before each one and after the last.

    Workers are reused across tasks, so each allocator would otherwise retain its peak allocation.
    """
    gc.collect()
    for batch in batches:
        _release_free_memory()
        yield batch
    _release_free_memory()


def _release_free_memory() -> None:
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
