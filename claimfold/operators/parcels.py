"""Shuffle arrays as keyed payloads: rows of a ``number`` key and a pickled ``parcel`` payload.

When each row contributes to hundreds of trees or scores, one Spark row per contribution costs far
more than the computation itself. Tasks batch these values by key, and Spark groups the payloads.
"""

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from pickle import dumps, loads
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from claimfold.session import prepare_worker, ship_package
from claimfold.storage import materialize

KeyedPayloads = Iterable[tuple[int, Any]]

_SCHEMA = "number bigint, parcel binary"
_BATCH_BYTES = 2**22
_TASKS_PER_CORE = 2


def map_partitions(
    df: DataFrame, map_fn: Callable[[Iterable[pa.RecordBatch]], KeyedPayloads]
) -> DataFrame:
    """Apply ``map_fn`` to each partition's Arrow batches and return the keyed payloads."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: _serialize_batches(map_fn(batches)), _SCHEMA)


def flat_map(
    payloads_df: DataFrame, map_fn: Callable[[int, Any], KeyedPayloads]
) -> DataFrame:
    """Apply ``map_fn`` to each key and payload, and flatten the results."""
    return map_partitions(
        payloads_df,
        lambda batches: (
            result
            for batch in batches
            for item in deserialize(batch)
            for result in map_fn(*item)
        ),
    )


def merge(
    payloads_df: DataFrame,
    reduce_fn: Callable[[int, list], KeyedPayloads],
    n_tasks: int = 0,
) -> DataFrame:
    """Group payloads by key and apply ``reduce_fn`` to each key and its payloads."""
    return _reduce_groups(group_by_key(payloads_df, n_tasks), reduce_fn)


def assign_balanced_keys(costs: Sequence[float], n_tasks: int) -> list[int]:
    """Assign keys so that :func:`merge_round_robin` balances ``costs`` across ``n_tasks`` tasks."""
    task_heap = [(0, task) for task in range(n_tasks)]
    keys = [0] * len(costs)
    for index in sorted(range(len(costs)), key=lambda index: -costs[index]):
        task_cost, task = task_heap[0]
        heapq.heapreplace(task_heap, (task_cost + costs[index], task))
        keys[index] = index * n_tasks + task
    return keys


def merge_round_robin(
    payloads_df: DataFrame,
    reduce_fn: Callable[[int, list], KeyedPayloads],
    n_tasks: int,
) -> DataFrame:
    """Like :func:`merge`, but partition keys round-robin; hashing a few heavy keys causes skew."""
    assigned_df = payloads_df.selectExpr("*", f"int(pmod(number, {n_tasks})) AS task")
    return _reduce_groups(
        assigned_df.repartitionById(n_tasks, "task").groupBy("task", "number"),
        reduce_fn,
    )


def group_by_key(df: DataFrame, n_tasks: int = 0) -> GroupedData:
    """Group by ``number`` in at least ``n_tasks`` tasks; Spark's size-based count is too low."""
    min_tasks = _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(min_tasks, n_tasks), "number").groupBy("number")


def collect(payloads_df: DataFrame) -> dict[int, Any]:
    """Collect a few small payloads into a dict by key and clean up their shuffle dependencies."""
    payloads = {key: loads(serialized) for key, serialized in payloads_df.collect()}
    payloads_df.rdd.cleanShuffleDependencies()
    return payloads


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and immediately clean up its shuffle dependencies."""
    materialized_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return materialized_df


def deserialize(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, Any]]:
    """Yield the key and unpickled payload of each row."""
    for key, serialized in zip(batch["number"].to_pylist(), batch["parcel"]):
        yield key, loads(serialized.as_buffer())


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``batch_size`` rows; the last may be smaller."""
    buffer, remaining = [], batch_size
    for batch in batches:
        while len(batch):
            buffer.append(batch[:remaining])
            batch = batch[remaining:]
            remaining = remaining - len(buffer[-1])
            if not remaining:
                full_batch = pa.concat_batches(buffer)
                buffer = []
                remaining = batch_size
                yield full_batch
    if buffer:
        yield pa.concat_batches(buffer)


def _reduce_groups(
    groups: GroupedData, reduce_fn: Callable[[int, list], KeyedPayloads]
) -> DataFrame:
    def reduce_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, payloads = zip(
            *(item for batch in batches for item in deserialize(batch))
        )
        yield from _serialize_batches(reduce_fn(keys[0], list(payloads)))

    return groups.applyInArrow(reduce_group, _SCHEMA)


def _serialize_batches(keyed_payloads: KeyedPayloads) -> Iterator[pa.RecordBatch]:
    prepare_worker()
    keys, serialized, n_bytes = [], [], 0
    for key, payload in keyed_payloads:
        keys.append(int(key))
        serialized.append(dumps(payload, protocol=5))
        n_bytes += len(serialized[-1])
        if n_bytes >= _BATCH_BYTES:
            yield pa.record_batch({"number": keys, "parcel": serialized})
            keys, serialized, n_bytes = [], [], 0
    if keys:
        yield pa.record_batch({"number": keys, "parcel": serialized})
