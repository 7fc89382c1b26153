"""Helpers for selecting, casting and reshaping columns.

Wide projections are written as SQL strings throughout the library: one JVM call per
expression builds a plan many times faster than one call per operator.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfold.schema import DATASET, KEY, LABEL, TEST, TRAIN


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing columns required by a job, encoder or model."""


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Return an exact SQL double literal. A bare ``0.1`` would be parsed as a decimal."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def literal(value: str | int | float | None) -> str:
    """Return an SQL literal for a Python value. Strings are hex-encoded to avoid escaping."""
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return double_literal(value)
    return "NULL" if value is None else str(value)


def require_columns(df: DataFrame, columns: Iterable[str], required_by: str) -> None:
    """Raise :class:`MissingColumnsError` listing any ``columns`` missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise MissingColumnsError(
            f"The table lacks {', '.join(missing)}, needed by {required_by}."
        )


def names_containing(columns: Iterable[str], substring: str) -> list[str]:
    """Return the column names that contain ``substring``."""
    return [name for name in columns if substring in name]


def names_not_containing(columns: Iterable[str], substring: str) -> list[str]:
    """Return the column names that do not contain ``substring``."""
    return [name for name in columns if substring not in name]


def names_without_prefix(columns: Iterable[str], prefix: str) -> list[str]:
    """Return the column names that do not start with ``prefix``."""
    return [name for name in columns if not name.startswith(prefix)]


def get_feature_columns(
    df: DataFrame, exclude: Sequence[str] = (KEY, LABEL)
) -> list[str]:
    """Return the feature column names: every column not listed in ``exclude``."""
    return [name for name in df.columns if name not in exclude]


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, raising :class:`MissingColumnsError` if any is missing."""
    require_columns(df, columns, "the column list")
    return df.selectExpr(*map(quoted, columns))


def drop_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Drop every column whose name starts with ``prefix``, including derived columns."""
    return select_columns(df, names_without_prefix(df.columns, prefix))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast each named column to its SQL type."""
    return df.withColumns(
        {
            name: F.expr(f"CAST({quoted(name)} AS {sql_type})")
            for name, sql_type in types.items()
        }
    )


def map_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Replace each of ``columns`` with the result of applying ``transform`` to it."""
    return df.withColumns({name: transform(F.expr(quoted(name))) for name in columns})


def as_array(columns: Iterable[str], element_type: str = "double") -> Column:
    """Combine ``columns`` into a single array column of ``element_type``."""
    elements = ", ".join(f"CAST({quoted(name)} AS {element_type})" for name in columns)
    return F.expr(
        f"array({elements})" if elements else f"CAST(array() AS ARRAY<{element_type}>)"
    )


def lookup_by_position(values: Sequence, index: Column) -> Column:
    """Return the element of a small constant list at a zero-based index."""
    return F.get(F.expr(f"array({', '.join(map(literal, values))})"), index)


def lookup_by_key(mapping: Mapping[int, float | None], key_col: str) -> Column:
    """Look up ``key_col`` in a small constant mapping, returning null for unmatched keys."""
    cases = " ".join(
        f"WHEN {k} THEN {double_literal(value)}" for k, value in mapping.items()
    )
    return F.expr(
        f"CASE {quoted(key_col)} {cases} END" if cases else double_literal(None)
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    value: str = "value",
    value_type: str = "double",
) -> DataFrame:
    """Unpivot columns to ``(*id_cols, feature, value)`` rows so one aggregation covers them all."""
    return restore_feature_names(
        melt_indexed(df, columns, id_cols, value, value_type), columns
    )


def melt_indexed(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    value: str = "value",
    value_type: str = "double",
) -> DataFrame:
    """Unpivot like :func:`melt`, using the column index as ``feature`` for faster grouping."""
    exploded = F.posexplode_outer(as_array(columns, value_type)).alias("feature", value)
    return df.select(*map(quoted, id_cols), exploded)


def restore_feature_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the feature indices from :func:`melt_indexed` with column names."""
    return df.withColumn("feature", lookup_by_position(columns, F.col("feature")))


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets, adding a leading ``dataset`` column to identify the source."""
    return train_df.select(F.lit(TRAIN).alias(DATASET), "*").unionByName(
        test_df.select(F.lit(TEST).alias(DATASET), "*"), allowMissingColumns=True
    )
