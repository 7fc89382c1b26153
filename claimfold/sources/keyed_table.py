"""Idempotent upserts into plain Parquet for ``foreachBatch`` sinks."""

from collections.abc import Collection, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimfold.functions.columns import quoted
from claimfold.storage import (
    join_path,
    iter_current_versions,
    materialize,
    list_names,
    new_version,
    read_metadata,
    write_metadata,
)

BUCKETS_SETTING = "spark.claimfold.tableBuckets"

_BUCKET = "bucket_no"
_BATCH = "_batch_no"


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, using map-side aggregation."""
    value_cols = ", ".join(quoted(name) for name in rows.columns if name not in keys)
    latest = F.expr(
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS _newest"
    )
    return rows.groupBy(*keys).agg(latest).select(*keys, "_newest.*")


class _Manifest(NamedTuple):
    """A table snapshot after a batch. Each bucket lists its base folder, then its delta folders."""

    schema: StructType
    folders: list[list[str]]


class KeyedTable:
    """A merge-on-read table with one row per key, updated incrementally by numbered batches.

    Rows are hash-bucketed by key and sorted within each bucket. A batch writes only the rows it
    changes and takes effect once its manifest of live folders is committed; replaying it is then a
    no-op. A bucket with ``max_changes`` delta folders is compacted by the next batch that updates
    it. Superseded folders are not deleted.

    The first batch fixes the number of buckets from ``spark.claimfold.tableBuckets``, falling back
    to the cluster's default parallelism.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 16
    ) -> None:
        self.keys = list(keys)
        self._spark = spark
        self._path = join_path(path)
        self._max_changes = max_changes

    def has_batch(self, batch_no: int) -> bool:
        """Return whether the batch has been committed."""
        committed_batches = (number for number, _ in self._batches())
        return batch_no in takewhile(
            lambda number: number >= batch_no, committed_batches
        )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the table, or None if nothing is stored.

        ``before`` selects the snapshot preceding that batch. ``among`` filters to the keys of
        another DataFrame, which is evaluated twice, and scans only the buckets for those keys.
        """
        if (manifest := self._manifest(before)) is None:
            return None
        buckets = (
            range(len(manifest.folders))
            if among is None
            else self._touched(among, manifest)
        )
        return self._rows(manifest, buckets, among)

    def upsert(self, changes: DataFrame, batch_no: int) -> None:
        """Insert or replace the rows in ``changes``, which must have one row per key."""
        if self.has_batch(batch_no):
            return
        manifest = self._manifest(batch_no) or self._empty_manifest(changes)
        to_compact = {
            i
            for i, folders in enumerate(manifest.folders)
            if len(folders) > self._max_changes
        }
        if to_compact:
            changes = materialize(changes)
            to_compact &= self._touched(changes, manifest)
            unchanged = self._rows(manifest, to_compact).join(
                changes, self.keys, "left_anti"
            )
            changes = changes.unionByName(unchanged)
            for bucket in to_compact:
                manifest.folders[bucket].clear()
        self._write(changes, batch_no, manifest)

    def replace(self, rows: DataFrame, batch_no: int) -> None:
        """Overwrite the table with ``rows``."""
        if not self.has_batch(batch_no):
            self._write(rows, batch_no, self._empty_manifest(rows))

    def _rows(
        self,
        manifest: _Manifest,
        buckets: Collection[int],
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the buckets' deltas into their base rows. Only the deltas are aggregated."""

        def read_folders(folders: list[str]) -> DataFrame:
            reader = self._spark.read.schema(
                StructType([*manifest.schema]).add(_BATCH, "long")
            )
            rows = reader.parquet(
                *(join_path(self._path, folder) for folder in folders)
            )
            return rows if among is None else rows.join(among, self.keys, "left_semi")

        bucket_folders = [manifest.folders[bucket] for bucket in buckets]
        rows = read_folders(
            [folder for folders in bucket_folders for folder in folders[:1]]
        )
        if delta_folders := [
            folder for folders in bucket_folders for folder in folders[1:]
        ]:
            deltas = read_folders(delta_folders)
            unchanged = rows.join(deltas.select(*self.keys), self.keys, "left_anti")
            rows = unchanged.unionByName(
                get_latest_per_key(deltas, self.keys, [_BATCH])
            )
        return rows.select(*map(quoted, manifest.schema.names))

    def _bucket(self, manifest: _Manifest) -> Column:
        keys = [F.col(name).cast(manifest.schema[name].dataType) for name in self.keys]
        return F.pmod(F.xxhash64(*keys), F.lit(len(manifest.folders))).cast("int")

    def _touched(self, rows: DataFrame, manifest: _Manifest) -> set[int]:
        return set(rows.agg(F.collect_set(self._bucket(manifest))).first()[0])

    def _batches(self) -> Iterator[tuple[int, str]]:
        """Yield committed batches, latest first, so lookups stay cheap as the history grows."""
        return (
            (int(name), path)
            for name, path in iter_current_versions(self._spark, self._path)
        )

    def _manifest(self, before: int | None) -> _Manifest | None:
        for batch_no, path in self._batches():
            if before is None or batch_no < before:
                metadata = read_metadata(self._spark, path)
                return _Manifest(
                    StructType.fromJson(metadata["schema"]), metadata["folders"]
                )
        return None

    def _empty_manifest(self, rows: DataFrame) -> _Manifest:
        default_buckets = str(self._spark.sparkContext.defaultParallelism)
        n_buckets = int(self._spark.conf.get(BUCKETS_SETTING, default_buckets))
        return _Manifest(rows.schema, [[] for _ in range(n_buckets)])

    def _write(self, rows: DataFrame, batch_no: int, manifest: _Manifest) -> None:
        latest_batch_no, _ = next(self._batches(), (batch_no, None))
        if latest_batch_no > batch_no:
            raise ValueError(f"Batch {batch_no} cannot follow batch {latest_batch_no}.")
        bucketed = (
            rows.withColumn(_BUCKET, self._bucket(manifest))
            .withColumn(_BATCH, F.lit(batch_no).cast("long"))
            .repartitionById(len(manifest.folders), _BUCKET)
            .sortWithinPartitions(_BUCKET, *self.keys)
        )
        with new_version(
            self._spark, join_path(self._path, f"{batch_no:012d}")
        ) as path:
            bucketed.write.partitionBy(_BUCKET).parquet(path)
            for name in list_names(self._spark, path, f"{_BUCKET}=*"):
                relative_path = join_path(path, name).removeprefix(f"{self._path}/")
                manifest.folders[int(name.partition("=")[2])].append(relative_path)
            metadata = {
                "schema": manifest.schema.jsonValue(),
                "folders": manifest.folders,
            }
            write_metadata(self._spark, path, metadata)
