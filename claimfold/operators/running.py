"""Running aggregates over groups of any size.

A plain window sorts a whole group in one task. This module instead range-partitions the rows into
slices using sampled bounds, with one partition per slice and a single shuffle. Windows run within
each slice, and aggregates from the other slices are joined in as offsets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimfold.functions.columns import quoted
from claimfold.storage import materialize

SLICE = "_slice"

_GROUP = "_group"
_SAMPLES_PER_SLICE = 64


def running_sums(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_so_far`` (the inclusive cumulative sum) and ``<column>_total`` per group.

    ``order_by`` must be unique within each group; aggregate ties first.
    """
    return _running_aggregate(
        materialize(df), by, order_by, columns, F.sum, _add_offset
    )


def running_minimum(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add ``<column>_so_far``, the group's minimum up to and including the current row."""
    return _running_aggregate(
        materialize(df), by, order_by, [column], F.min, F.least
    ).drop(f"{column}_total")


def add_row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within the group, and ``group_rows``, the group size.

    The input is scanned several times, so it is first materialized with ``materialize_fn``.
    """
    numbered_df = _running_aggregate(
        materialize_fn(df.withColumn("_one", F.lit(1))),
        by,
        order_by,
        ["_one"],
        F.sum,
        _add_offset,
    )
    return numbered_df.drop("_one").withColumnsRenamed(
        {"_one_so_far": "row_no", "_one_total": "group_rows"}
    )


def assign_range_slices(
    materialized_df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add a ``_slice`` id for ranges of about equal size; return the DataFrame and slice count.

    The input is scanned twice. The bounds, one per partition, are collected from a sample, so they
    are stable across task retries. Each row is assigned to its slice by binary search.
    """
    max_slices = int(
        materialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key = F.struct(*map(quoted, order_by))
    shuffled_df = materialized_df.select(key.alias("key")).orderBy(F.xxhash64("key"))
    sample_df = shuffled_df.limit(max_slices * _SAMPLES_PER_SLICE)
    sorted_keys = F.sort_array(F.collect_list("key"))
    boundary_keys = F.filter(
        sorted_keys, lambda _, index: (index > 0) & (index % _SAMPLES_PER_SLICE == 0)
    )
    bounds_df = sample_df.agg(boundary_keys.alias("bounds"))
    n_bounds, bounds_json = bounds_df.select(
        F.size("bounds"), F.to_json("bounds")
    ).first()
    # Spark constant-folds this into a literal for any key type.
    bounds = F.sort_array(
        F.from_json(F.lit(bounds_json), bounds_df.schema["bounds"].dataType)
    )

    sliced_df = materialized_df.withColumn(SLICE, F.lit(0))
    for bit in reversed(range(max(n_bounds.bit_length(), 1))):
        candidate = F.col(SLICE) + 2**bit
        meets_bound = key >= F.get(bounds, candidate - 1)
        sliced_df = sliced_df.withColumn(
            SLICE, F.when(meets_bound, candidate).otherwise(F.col(SLICE))
        )
    return sliced_df, n_bounds + 1


def _add_offset(own: Column, other: Column) -> Column:
    return own + F.coalesce(other, F.lit(0))


def _running_aggregate(
    materialized_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    sliced_df, n_slices = assign_range_slices(materialized_df, [*by, *order_by])
    sliced_df = sliced_df.withColumn(_GROUP, F.struct(*by) if by else F.col(SLICE) >= 0)

    slice_window = Window.partitionBy(SLICE, *by).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result_columns = []
    for name in columns:
        running = combine_fn(agg_fn(name).over(running_window), F.col(f"{name}_before"))
        total = F.coalesce(f"{name}_overall", agg_fn(name).over(full_window))
        result_columns += [
            running.alias(f"{name}_so_far"),
            total.alias(f"{name}_total"),
        ]

    offsets_df = F.broadcast(_compute_slice_offsets(sliced_df, columns, agg_fn))
    joined_df = sliced_df.repartitionById(n_slices, SLICE).join(
        offsets_df, [SLICE, _GROUP], "left"
    )
    return joined_df.select(*map(quoted, materialized_df.columns), *result_columns)


def _compute_slice_offsets(
    sliced_df: DataFrame, columns: Sequence[str], agg_fn: Callable[[str], Column]
) -> DataFrame:
    """Compute per-slice offsets and overall aggregates for groups that span multiple slices.

    Only a slice's first and last groups can cross a boundary, giving at most two rows per slice.
    """
    group_window = Window.partitionBy(_GROUP)
    preceding_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sliced_df.groupBy(SLICE, _GROUP)
        .agg(*[agg_fn(name).alias(name) for name in columns])
        .select(
            SLICE,
            _GROUP,
            F.count("*").over(group_window).alias("_n_slices"),
            *[
                agg_fn(name).over(preceding_window).alias(f"{name}_before")
                for name in columns
            ],
            *[
                agg_fn(name).over(group_window).alias(f"{name}_overall")
                for name in columns
            ],
        )
        .filter("_n_slices > 1")
    )
