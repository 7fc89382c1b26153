"""Load, validate and profile raw CSV deliveries line by line.

The input is a table of ``(file_name, line_no, line_text)``, which :func:`read_lines` builds from
files. Cells are comma-separated and never quoted. Each line is validated in its own partition, so
one large file parallelizes as well as many small ones.
"""

import logging
from collections.abc import Sequence
from functools import reduce
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from claimfold.functions import numbers
from claimfold.functions.columns import lookup_by_position, literal, quoted
from claimfold.operators.joins import lookup_join
from claimfold.operators.running import add_row_numbers
from claimfold.schema import KEY, LABEL
from claimfold.storage import materialize

STATUS_OK = "ok"
SKIPPED_STATUSES = ("blank", "header")

# Inferred types, from narrowest to widest.
_TYPES = ("bigint", "double", "string")

logger = logging.getLogger(__name__)


class HeaderMismatchError(ValueError):
    """Raised when a file's header does not match the expected schema."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line_text)``, numbering each file's lines from 1.

    ``file_name`` is the path relative to the files' common parent directory.
    """
    # Each task reads its file split sequentially, so this id preserves line order within a split.
    raw_lines = materialize(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    numbered = add_row_numbers(
        raw_lines, ["file_path"], ["file_block_start", "position"]
    )
    path_bounds = raw_lines.agg(F.min("file_path"), F.max("file_path")).first()
    prefix_length = commonprefix([bound or "" for bound in path_bounds]).rfind("/") + 1
    # A plus sign is literal in a URI path, so escape it or url_decode would turn it into a space.
    name_expr = f"url_decode(replace(substr(file_path, {prefix_length + 1}), '+', '%2B')) AS file_name"
    return numbered.selectExpr(name_expr, "row_no AS line_no", "line_text")


def check_headers(lines: DataFrame, schema: StructType) -> None:
    """Raise :class:`HeaderMismatchError` if any file's header does not match the schema.

    A file is treated as headerless if it starts with a valid row, or with blank lines followed by
    a line containing no column names. Such files are read by position, with a warning.
    """
    first_line = F.min(F.struct("line_no", "line_text")).alias("first")
    first_per_file = lines.filter(~_is_blank()).groupBy("file_name").agg(first_line)
    first_lines = first_per_file.select("file_name", "first.*")
    expected = F.expr(f"array({', '.join(map(literal, schema.names))})")
    has_column_name = F.arrays_overlap(
        *(F.transform(names, F.lower) for names in (_split_cells(), expected))
    )
    header_status = (
        F.when(_split_cells() == expected, "declared")
        .when(has_column_name, "different")
        .when((F.col("verdict") == STATUS_OK) | (F.col("line_no") > 1), "lost")
        .otherwise("different")
    )
    counts = (
        validate_lines(first_lines, schema)
        .groupBy(header_status)
        .agg(F.count("*"), F.min("file_name"))
    )
    summaries = {
        status: f"{n} file(s), such as {example},"
        for status, n, example in counts.collect()
    }
    if "different" in summaries:
        raise HeaderMismatchError(
            f"{summaries['different']} lack the header {','.join(schema.names)}"
        )
    if "lost" in summaries:
        logger.warning("%s have no header and are read by position.", summaries["lost"])


def parse_cells(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the numeric columns of ``schema``, parsed from the string array ``cells``.

    Cells that are not valid numbers become null and are counted in ``n_invalid``.
    """
    int_cols = [
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    ]
    float_cols = [name for name in schema.names if name not in int_cols]

    def select_cells(columns: Sequence[str]) -> Column:
        cell_exprs = ", ".join(
            f"get(cells, {schema.names.index(name)})" for name in columns
        )
        return F.expr(f"CAST(array({cell_exprs}) AS ARRAY<STRING>)")

    def build_cast_expr(name: str) -> str:
        array_col, columns = (
            ("_wholes", int_cols) if name in int_cols else ("_reals", float_cols)
        )
        sql_type = schema[name].dataType.simpleString()
        return f"try_cast({array_col}[{columns.index(name)}] AS {sql_type}) AS {quoted(name)}"

    parsed = df.withColumns(
        {
            "_wholes": F.transform(select_cells(int_cols), numbers.parse_whole),
            "_reals": F.transform(select_cells(float_cols), numbers.parse_real),
        }
    )
    n_non_null, *valid_counts = (
        f"size(array_compact({name}))" for name in ("cells", "_wholes", "_reals")
    )
    n_invalid = " - ".join([n_non_null, *valid_counts])
    return parsed.selectExpr(
        *df.columns, *map(build_cast_expr, schema.names), f"{n_invalid} AS n_invalid"
    )


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add each line's typed values and its ``verdict``: the first check it fails, or ``ok``."""
    checks = {
        "blank": _is_blank(),
        "header": F.get("cells", 0) == schema.names[0],
        "cell_count": F.size("cells") != len(schema),
        "bad_id": F.col(KEY).isNull(),
    }
    if LABEL in schema.names:
        checks["bad_target"] = F.col(LABEL).isNull() | ~F.col(LABEL).isin(0, 1)
    checks["bad_feature"] = F.col("n_invalid") > 0
    failures = [F.when(condition, status) for status, condition in checks.items()]
    parsed = parse_cells(lines.withColumn("cells", _split_cells()), schema)
    validated = parsed.withColumn("verdict", F.coalesce(*failures, F.lit(STATUS_OK)))
    return validated.drop("cells", "n_invalid")


def load_lines(lines: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Split a delivery into typed rows and quarantined lines, after checking its headers.

    Both outputs keep ``file_name`` and ``line_no``. Blank lines and repeated headers are dropped.
    """
    check_headers(lines, schema)
    validated = materialize(validate_lines(lines, schema))
    status = F.col("verdict")
    accepted = validated.filter(status == STATUS_OK).drop("line_text", "verdict")
    rejected = validated.filter(~status.isin(STATUS_OK, *SKIPPED_STATUSES))
    return accepted, rejected.select(
        "file_name", "line_no", "line_text", status.alias("reason")
    )


def build_validation_report(
    deliveries: Sequence[tuple[DataFrame, StructType]],
) -> DataFrame:
    """Count lines by file and validation status across ``(lines, schema)`` deliveries.

    An otherwise valid line is marked ``repeated_id`` if an earlier valid line in any delivery has
    the same id. Lines are ordered by file name, then line number.
    """
    delivery_dfs = [
        validate_lines(lines, schema).select("file_name", "line_no", "verdict", KEY)
        for lines, schema in deliveries
    ]
    validated = materialize(reduce(DataFrame.unionByName, delivery_dfs))
    is_valid = F.col("verdict") == STATUS_OK
    position = F.struct("file_name", "line_no")
    duplicate_ids = (
        validated.filter(is_valid)
        .groupBy(KEY)
        .agg(F.min(position).alias("first_place"), F.count("*").alias("n_uses"))
        .filter("n_uses > 1")
    )
    is_duplicate = is_valid & (position > F.col("first_place"))
    return (
        lookup_join(validated, duplicate_ids, [KEY])
        .withColumn(
            "verdict", F.when(is_duplicate, "repeated_id").otherwise(F.col("verdict"))
        )
        .groupBy("file_name", "verdict")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def infer_types(lines: DataFrame, key: str = KEY) -> DataFrame:
    """Infer each file's column types from all its lines, plus the common type across files.

    Line 1 is the header. Lines that have a different number of cells or start with the key
    column's name are ignored.
    """
    split_lines = lines.select("file_name", "line_no", _split_cells().alias("cells"))
    header_names = F.transform(
        F.split("line_text", ","), lambda name: F.btrim(name, F.lit(numbers.PADDING))
    )
    headers = (
        lines.filter("line_no = 1")
        .select("file_name", header_names.alias("names"))
        .selectExpr(
            "file_name",
            "size(names) AS n_cells",
            "posexplode(names) (place, column_name)",
        )
    )
    cell = F.col("cell")
    type_index = (
        F.when(cell.rlike(numbers.INTEGER_PATTERN), 0)
        .when(cell.rlike(numbers.NUMBER_PATTERN), 1)
        .when(cell.isNotNull(), 2)
    )
    # Pre-aggregate by cell count so that only the totals are joined to the headers.
    cell_stats = (
        split_lines.filter((F.col("line_no") > 1) & ~F.get("cells", 0).eqNullSafe(key))
        .selectExpr("file_name", "size(cells) AS n_cells", "cells")
        .selectExpr("file_name", "n_cells", "posexplode_outer(cells) AS (place, cell)")
        .groupBy("file_name", "n_cells", "place")
        .agg(
            F.count(cell).alias("n_values"),
            F.count_if(cell.isNull()).alias("n_nulls"),
            F.max(type_index).alias("width"),
        )
    )
    column_stats = materialize(
        headers.join(cell_stats, ["file_name", "n_cells", "place"], "left").fillna(
            0, ["n_values", "n_nulls"]
        )
    )
    common_types = column_stats.groupBy("column_name").agg(
        F.max("width").alias("common_width")
    )
    return lookup_join(column_stats, common_types, ["column_name"]).select(
        "file_name",
        "column_name",
        "n_values",
        "n_nulls",
        lookup_by_position(_TYPES, F.col("width")).alias("inferred_type"),
        lookup_by_position(_TYPES, F.col("common_width")).alias("common_type"),
    )


def _is_blank() -> Column:
    return F.coalesce(F.btrim("line_text", F.lit(numbers.PADDING)), F.lit("")) == ""


def _split_cells() -> Column:
    return F.transform(F.split("line_text", ","), numbers.clean_cell)
