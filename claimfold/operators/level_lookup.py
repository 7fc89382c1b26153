"""Lookup of fitted per-level values for many columns, with a strategy chosen by lookup size."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfold.functions.columns import literal, quoted
from claimfold.operators.joins import get_broadcast_limit, lookup_join, total_bytes_expr

# Spark scans a map literal linearly, so it is faster than a join only for small maps.
_MAX_INLINE_LEVELS = 160
_MAX_INLINE_BYTES = 128 * 2**10


class LevelLookup:
    """Looks up many columns in one materialized table of ``(*by, feature, level, value)``.

    ``by`` lists low-cardinality columns, such as the fold. Each feature's size is estimated first:
    one with few levels is inlined as a map literal, and the rest use a broadcast or salted join.
    """

    def __init__(self, table: DataFrame, value: str, by: Sequence[str] = ()) -> None:
        self._by = by
        self._entries = entries = table.select(
            "feature", *by, "level", F.col(value).alias("value")
        )
        self._n_bytes, n_levels = Counter(), Counter()
        sizes = entries.groupBy("feature", *by).agg(
            total_bytes_expr(entries), F.count("*")
        )
        for feature, *_, n_bytes, count in sizes.collect():
            self._n_bytes[feature] += n_bytes
            n_levels[feature] = max(n_levels[feature], count)
        max_bytes = min(_MAX_INLINE_BYTES, get_broadcast_limit(table.sparkSession))
        inline_features = [
            feature
            for feature, count in n_levels.items()
            if count <= _MAX_INLINE_LEVELS and self._n_bytes[feature] <= max_bytes
        ]
        inline_entries = _group_by_first_field(
            entries.filter(F.col("feature").isin(inline_features)).collect()
        )
        self._constants = {
            feature: _map_literal_sql(records)
            for feature, records in inline_entries.items()
        }

    def apply(self, rows: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
        """Write each feature's lookup value to its column in ``outputs``, or null if unmatched."""
        dtypes, joined = dict(self._entries.dtypes), rows
        select_exprs = {name: quoted(name) for name in rows.columns}
        for index, (feature, output) in enumerate(outputs.items()):
            level_sql = f"CAST({quoted(feature)} AS {dtypes['level']})"
            if feature in self._constants:
                value_sql = self._constants[feature]
                for key in (*self._by, level_sql):
                    value_sql = f"try_element_at({value_sql}, {key})"
            else:
                value_sql = f"_found_{index}"
                joined = self._joined(
                    joined.withColumn("_level", F.expr(level_sql)), feature, value_sql
                )
            select_exprs[output] = (
                f"CAST({value_sql} AS {dtypes['value']}) AS {quoted(output)}"
            )
        return joined.selectExpr(*select_exprs.values())

    def _joined(self, rows: DataFrame, feature: str, value_alias: str) -> DataFrame:
        feature_entries = self._entries.filter(F.col("feature") == feature)
        lookup_table = feature_entries.selectExpr(
            *self._by, "level AS _level", f"value AS {value_alias}"
        )
        return lookup_join(
            rows,
            lookup_table,
            [*self._by, "_level"],
            table_bytes=self._n_bytes[feature],
        )


def _group_by_first_field(records: Sequence[Sequence]) -> dict:
    """Group records by their first field, dropping that field from the grouped records."""
    groups = defaultdict(list)
    for key, *rest in records:
        groups[key].append(rest)
    return groups


def _map_literal_sql(records: Sequence[Sequence]) -> str:
    """Return SQL for nested maps keyed by the records' leading fields, with the last as the value."""
    if len(records[0]) == 1:
        return literal(records[0][0])
    pairs = (
        f"{literal(key)}, {_map_literal_sql(rest)}"
        for key, rest in _group_by_first_field(records).items()
    )
    return f"map({', '.join(pairs)})"
