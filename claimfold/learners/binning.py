"""Feature vector assembly and binning for histogram-based gradient boosting."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfold.functions.columns import quoted
from claimfold.operators.running import running_sums
from claimfold.schema import FOLD, LABEL

FEATURE_VECTOR = "_features"

# Each tree node costs a few array operations, so batches are combined to amortise the overhead.
ARROW_BATCHES_PER_BLOCK = 4


class FeatureBins(NamedTuple):
    """A feature's bin lower bounds in ascending order. Missing values, if any, get an extra bin."""

    lower_bounds: np.ndarray
    has_missing: bool

    @property
    def size(self) -> int:
        """The number of bins."""
        return len(self.lower_bounds) + self.has_missing

    def assign(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, treating NaN as missing."""
        bin_indices = np.searchsorted(self.lower_bounds[1:], values, side="right")
        return np.where(np.isnan(values), len(self.lower_bounds), bin_indices)


def feature_vector(features: Sequence[str], sentinel: int | None = None) -> Column:
    """Assemble the features into an array of doubles, replacing the sentinel with null."""
    # Models with no splits use no features, so fall back to a single placeholder element.
    exprs = [f"double({quoted(name)})" for name in features] or ["0D"]
    if sentinel is not None:
        exprs = [f"IF({expr} = {sentinel}, NULL, {expr})" for expr in exprs]
    return F.expr(f"array({', '.join(exprs)})").alias(FEATURE_VECTOR)


def count_values(df: DataFrame) -> DataFrame:
    """Count rows (``n``), ``claims`` and ``others`` by fold, ``feature`` and nullable ``value``."""
    # The outer variant keeps Spark from inferring a filter on the whole vector, whose constraints
    # would grow exponentially with the number of features.
    exploded_df = df.selectExpr(
        FOLD, LABEL, f"posexplode_outer({FEATURE_VECTOR}) AS (feature, raw)"
    )
    return exploded_df.groupBy(
        FOLD, "feature", F.expr("nanvl(raw, NULL) AS value")
    ).agg(
        F.expr("count(*) AS n"),
        F.expr(f"count_if({LABEL} = 1) AS claims"),
        F.expr(f"count_if({LABEL} = 0) AS others"),
    )


def fit_bins(
    counts_df: DataFrame, bin_limits: Iterable[int | None]
) -> dict[tuple[int, int | None], list[FeatureBins]]:
    """Fit each feature's bins per fold and bin limit from the output of :func:`count_values`.

    Binning depends only on value order. If the distinct values fit within the limit, each gets its
    own bin; otherwise exact ranks define approximately equal-frequency bins. With a limit of None,
    each bin starts just above the previous value; the caller must ensure that cardinality is low.
    """
    limits_sql = ", ".join(
        "int(NULL)" if limit is None else str(limit) for limit in set(bin_limits)
    )
    bin_expr = """
        CASE WHEN value IS NULL THEN NULL
             WHEN values_total > max_bins THEN floor((n_so_far - n / 2) * max_bins / n_total)
             ELSE values_so_far END AS bin_no"""
    non_null_counts_df = counts_df.selectExpr(
        FOLD,
        "feature",
        "value",
        "IF(value IS NULL, 0, n) AS n",
        "int(value IS NOT NULL) AS values",
    )
    bounds_df = (
        running_sums(non_null_counts_df, [FOLD, "feature"], ["value"], ["n", "values"])
        .selectExpr("*", f"explode(array({limits_sql})) AS max_bins")
        .groupBy(FOLD, "feature", "max_bins", F.expr(bin_expr))
        .agg(F.min("value").alias("low"))
        .groupBy(FOLD, "feature", "max_bins")
        .agg(
            F.collect_list("low").alias("lows"),
            F.expr("any(low IS NULL) AS has_missing"),
        )
    )
    bins = defaultdict(list)
    for row in sorted(bounds_df.collect(), key=lambda row: row.feature):
        lower_bounds = np.sort(row.lows)
        if row.max_bins is None:
            lower_bounds[1:] = np.nextafter(lower_bounds[:-1], np.inf)
        bins[row[FOLD], row.max_bins].append(FeatureBins(lower_bounds, row.has_missing))
    return dict(bins)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix; null becomes NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to an Arrow column with one binary value per row."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers).cast(
        "binary"
    )


def from_binary(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow binary column to a byte matrix; the inverse of :func:`to_binary`."""
    raw_bytes = b"".join(column.to_numpy(zero_copy_only=False))
    return np.frombuffer(raw_bytes, np.uint8).reshape(len(column), -1)


def group_rows_by_fold(folds: pa.Array) -> list[tuple[int, np.ndarray]]:
    """Return ``(fold, row_indices)`` for each distinct fold in an Arrow column."""
    values = folds.to_numpy()
    return [(int(fold), np.flatnonzero(values == fold)) for fold in np.unique(values)]
