"""Helpers for missing values represented as null or as a numeric sentinel."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfold.functions.columns import quoted
from claimfold.schema import MISSING_SENTINEL


def sentinel_to_null(
    df: DataFrame, columns: Iterable[str], sentinel: int = MISSING_SENTINEL
) -> DataFrame:
    """Replace the sentinel value with null."""
    return df.withColumns(
        {
            name: F.expr(f"IF({quoted(name)} = {sentinel}, NULL, {quoted(name)})")
            for name in columns
        }
    )


def fill_missing(
    df: DataFrame, columns: Iterable[str], sentinel: int = MISSING_SENTINEL
) -> DataFrame:
    """Replace nulls with the sentinel value."""
    return df.withColumns(
        {name: F.expr(f"coalesce({quoted(name)}, {sentinel})") for name in columns}
    )


def sentinel_count(
    columns: Iterable[str], sentinel: int = MISSING_SENTINEL, count_nulls: bool = False
) -> Column:
    """Count the sentinel values in each row, including nulls if ``count_nulls`` is set."""
    terms = [
        f"int(coalesce({quoted(name)} = {sentinel}, {count_nulls}))" for name in columns
    ]
    return F.expr(_balanced_sum(terms or ["0"]))


def _balanced_sum(terms: list[str]) -> str:
    """Sum terms as a balanced tree; chaining hundreds would overflow the analyser's stack."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"
