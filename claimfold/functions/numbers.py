"""Strict parsing and formatting of numeric strings.

Spark's casts accept values that are invalid in a data file (``7d``, ``Infinity``) and round values
that a loader must reject, so strings are validated against a regex before they are cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value, and the padding characters to trim from a cell.
NULL_TEXTS = ("", "NA", "NaN")
PADDING = " \r"

INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_SHORT_WHOLE_NUMBER_PATTERN = r"\A[+-]?[0-9]{1,18}(?:\.0*)?\z"


def clean_cell(cell: Column) -> Column:
    """Trim a cell's padding and convert missing-value markers to null."""
    text = F.btrim(cell, F.lit(PADDING))
    return F.when(~text.isin(*NULL_TEXTS), text)


def parse_real(text: Column) -> Column:
    """Parse a finite decimal number as a double, returning null for any other input."""
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def parse_whole(text: Column) -> Column:
    """Parse a 64-bit integer such as ``3``, ``3.0`` or ``0.3e1``, returning null if invalid.

    The integer check inspects the digits, so even arbitrarily small fractions are rejected.
    """
    digits = F.regexp_replace(text, r"[eE].*|[^0-9]", "")
    significant = F.rtrim(digits, F.lit("0"))
    decimals = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.coalesce(
        F.regexp_extract(text, r"[eE](.*)", 1).try_cast("double"), F.lit(0.0)
    )
    is_integer = exponent + F.length(digits) - F.length(significant) >= decimals
    is_in_range = F.abs(text.try_cast("double")) < 1e19
    return (
        F.when(
            text.rlike(_SHORT_WHOLE_NUMBER_PATTERN),
            F.substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(~text.rlike(NUMBER_PATTERN), None)
        .when(significant == "", 0)
        .when(
            is_integer & is_in_range, text.try_cast("decimal(38,0)").try_cast("bigint")
        )
    )


def format_fixed_decimals(value: Column, decimals: int) -> Column:
    """Format a number in fixed-point notation with ``decimals`` places, preserving nulls."""
    return F.call_function("format_number", value + 0.0, F.lit(f"{0:.{decimals}f}"))
