"""Document column names and helpers for adding results to tables with arbitrary extra columns."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_ID = "doc_id"
TEXT = "text"

# Composite key: the text hash distinguishes rows that share an id.
DOC_KEY = [DOC_ID, "variant"]

ROW = "row"
ROW_TEXT = f"{ROW}.{TEXT}"


def text_or_empty(col_name: str = TEXT) -> Column:
    """Return a column as valid UTF-8 text, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return each document's key columns and ``row``, a struct of all its original columns."""
    variant = F.hash(text_or_empty()).alias("variant")
    return docs.select(F.col(DOC_ID).cast("long"), variant, F.struct("*").alias(ROW))


def unpack_with_results(packed_docs: DataFrame, results: Column) -> DataFrame:
    """Undo :func:`pack_rows` and add the fields of the ``results`` struct as columns."""
    temp_col = _unused_name(packed_docs.schema[ROW].dataType.names)
    return _flatten_struct(
        packed_docs.select(f"{ROW}.*", results.alias(temp_col)), temp_col
    )


def with_struct_fields(docs: DataFrame, results: Column) -> DataFrame:
    """Add the fields of the ``results`` struct as columns."""
    temp_col = _unused_name(docs.columns)
    return _flatten_struct(docs.withColumn(temp_col, results), temp_col)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row.

    A plain alias does not guarantee this: Catalyst may inline its expression into a filter, or
    into a lambda, where it would be re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def _unused_name(names: list[str]) -> str:
    existing_names = {name.lower() for name in names}
    return next(
        name
        for suffix in count()
        if (name := f"results_{suffix}") not in existing_names
    )


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
