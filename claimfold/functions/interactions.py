"""Row-level feature scaling and pairwise interaction features.

A derived column's name starts with its left operand, so dropping a group of columns by prefix
also drops the features derived from them.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from claimfold.functions.columns import quoted

Pair = tuple[str, str]

MISSING_TEXT = "nan"


def scale_columns(df: DataFrame, columns: Iterable[str], factor: float) -> DataFrame:
    """Multiply columns by a constant, overwriting them. Sentinel values are scaled too."""
    return df.withColumns({name: F.expr(quoted(name)) * factor for name in columns})


def product_name(pair: Pair) -> str:
    """Return the column name for the product of two columns."""
    return "_x_".join(pair)


def products(pairs: Iterable[Pair]) -> dict[str, Column]:
    """Return the product ``a_x_b`` of each pair as a double; null if either factor is null."""
    return {
        product_name((a, b)): F.expr(f"double({quoted(a)}) * {quoted(b)}")
        for a, b in pairs
    }


def pairwise_products(columns: Sequence[str]) -> dict[str, Column]:
    """Return the product of every unordered pair of columns."""
    return products(combinations(columns, 2))


def pairwise_ratios(columns: Sequence[str]) -> dict[str, Column]:
    """Return ``a_div_b`` for each pair where ``a`` precedes ``b``; null on division by zero."""
    return {
        f"{a}_div_{b}": F.expr(
            finite_or_null(f"try_divide(CAST({quoted(a)} AS DOUBLE), {quoted(b)})")
        )
        for a, b in combinations(columns, 2)
    }


def finite_or_null(expression: str) -> str:
    """Wrap an SQL expression so that infinite and NaN results become null."""
    return f"IF(abs({expression}) < CAST('inf' AS DOUBLE), {expression}, NULL)"


def cross_name(pair: Pair) -> str:
    """Return the column name for the feature cross of two columns."""
    return "_plus_".join(pair)


def cross_categories(
    df: DataFrame, pairs: Iterable[Pair], decimals: int = 1, sentinel: int | None = None
) -> DataFrame:
    """Add a string feature cross ``a_plus_b`` for each pair, such as ``0.7_1`` or ``0.7_nan``.

    Fractional values use a fixed number of decimal places, so equal values are formatted
    identically in every table. A ``sentinel`` value is treated as null.
    """

    def to_string_expr(name: str) -> str:
        value = (
            quoted(name) if sentinel is None else f"nullif({quoted(name)}, {sentinel})"
        )
        if isinstance(df.schema[name].dataType, FractionalType):
            value = f"CAST({value} AS DECIMAL(38, {decimals}))"
        return f"coalesce(CAST({value} AS STRING), '{MISSING_TEXT}')"

    return df.withColumns(
        {
            cross_name((a, b)): F.expr(
                f"concat({to_string_expr(a)}, '_', {to_string_expr(b)})"
            )
            for a, b in pairs
        }
    )
