"""Tables maintained from a policy change feed: labelled policies, scores and encodings.

The feed may contain duplicate and out-of-order deliveries. Each batch is compared with the stored
rows and only newer versions are upserted, so results do not depend on batch boundaries.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimfold.functions.missing import sentinel_to_null
from claimfold.operators.statistics import melt_levels
from claimfold.operators.target_encoding import Smoothing, encoded_rate
from claimfold.schema import KEY, LABEL, PROBABILITY
from claimfold.sources.keyed_table import KeyedTable, get_latest_per_key
from claimfold.storage import join_path, materialize
from claimfold.streaming.sinks import add_stored_sums

# Versions are ordered by these columns; greater values are newer.
VERSION_COLUMNS = ("sent_at", "delivery_id")


class FeedTable(ABC):
    """Base class for persisted tables with one row per policy, updated from feed batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._policies = KeyedTable(spark, join_path(path, "policies"), [KEY])

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one batch idempotently. Batch ids start at 0."""

    def following(self, feed: DataFrame) -> DataStreamWriter:
        """Return a stream writer that applies the feed, resuming from its checkpoint."""
        writer = feed.writeStream.option(
            "checkpointLocation", join_path(self._path, "checkpoint")
        )
        return writer.foreachBatch(self.apply)

    def _newer_versions(self, batch_df: DataFrame, before_batch_id: int) -> DataFrame:
        """Return the latest row per new or updated policy, with its stored row as ``previous``."""
        latest = materialize(get_latest_per_key(batch_df, [KEY], VERSION_COLUMNS))
        stored = self._policies.read(before_batch_id, among=latest.select(KEY))
        stored = latest.limit(0) if stored is None else stored
        previous_version = F.struct(*[f"previous.{name}" for name in VERSION_COLUMNS])
        return latest.join(
            stored.select(KEY, F.struct("*").alias("previous")), KEY, "left"
        ).filter(
            F.col("previous").isNull() | (F.struct(*VERSION_COLUMNS) > previous_version)
        )


class LabelledPolicies(FeedTable):
    """The labelled table, with newly labelled and corrected policies upserted from the feed.

    ``outcome`` is ``kept`` (unchanged since the initial load), ``updated`` or ``inserted``.
    """

    def start_from(self, labelled: DataFrame, feed: DataFrame) -> None:
        """Write the initial snapshot that ``feed`` will update, unless it already exists."""
        null_version = {
            name: F.lit(None).cast(feed.schema[name].dataType)
            for name in VERSION_COLUMNS
        }
        self._policies.replace(
            labelled.withColumns({"outcome": F.lit("kept"), **null_version}), 0
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Offset by one because the initial snapshot is stored as batch 0.
        table_batch_id = batch_id + 1
        if self._policies.has_batch(table_batch_id):
            return
        labelled = batch_df.filter(F.col(LABEL).isNotNull()).withColumn(
            "outcome", F.lit("inserted")
        )
        updates = self._newer_versions(labelled, table_batch_id)
        outcome = F.expr("IF(previous.outcome != 'inserted', 'updated', 'inserted')")
        self._policies.upsert(
            updates.withColumn("outcome", outcome).drop("previous"), table_batch_id
        )

    def read(self) -> DataFrame | None:
        """Return the merged table."""
        return self._policies.read()


class PolicyScores(FeedTable):
    """The claim probability of each policy's latest version. Stale versions are never scored."""

    def __init__(
        self, spark: SparkSession, path: str, score: Callable[[DataFrame], DataFrame]
    ) -> None:
        super().__init__(spark, path)
        self._score = score

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._policies.has_batch(batch_id):
            return
        scored = self._score(self._newer_versions(batch_df, batch_id))
        self._policies.upsert(
            scored.select(KEY, *VERSION_COLUMNS, PROBABILITY), batch_id
        )

    def read(self) -> DataFrame | None:
        """Return each policy's version and probability."""
        return self._policies.read()


class LiveTargetEncoding(FeedTable):
    """Smoothed claim rates over the latest labelled version of each policy.

    An update retracts the previous version from the counts and adds the new one, so a batch
    aggregates only the changed policies and writes only their levels. The prior (the overall claim
    rate) changes with every batch, so it is applied at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        categorical_cols: Sequence[str],
        smoothing: Smoothing,
    ) -> None:
        super().__init__(spark, path)
        self._levels = KeyedTable(
            spark, join_path(path, "levels"), ["feature", "level"]
        )
        self._categories = list(categorical_cols)
        self._smoothing = smoothing

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Both tables are read as they were before this batch, so it is safe to retry the batch
        # after a failure between the two writes.
        if self._policies.has_batch(batch_id):
            return
        labelled = batch_df.filter(F.col(LABEL).isNotNull())
        versions = labelled.select(KEY, *VERSION_COLUMNS, LABEL, *self._categories)
        cleaned = sentinel_to_null(versions, self._categories)
        updates = materialize(self._newer_versions(cleaned, batch_id))
        self._levels.upsert(self._updated_counts(updates, batch_id), batch_id)
        self._policies.upsert(updates.drop("previous"), batch_id)

    def read(self) -> DataFrame | None:
        """Return ``n_fit``, ``claims_fit``, ``prior`` and ``encoded`` per feature and level."""
        levels = self._levels.read()
        if levels is None:
            return None
        # Keys cannot be null, so the overall counts are stored under an empty feature name.
        prior = levels.filter("feature = ''").agg(
            F.try_divide(F.sum("claims_fit"), F.sum("n_fit"))
        )
        observed_levels = levels.filter("feature != '' AND n_fit > 0")
        with_prior = observed_levels.withColumn(
            "prior", F.lit(prior.first()[0]).cast("double")
        )
        return with_prior.withColumn("encoded", encoded_rate(self._smoothing))

    def _updated_counts(self, updates: DataFrame, batch_id: int) -> DataFrame:
        additions = updates.drop("previous").withColumn("sign", F.lit(1))
        retractions = updates.filter("previous IS NOT NULL").selectExpr(
            "previous.*", "-1 AS sign"
        )
        changes = additions.unionByName(retractions)
        levels = melt_levels(changes, self._categories, ["sign", LABEL]).filter(
            "level IS NOT NULL"
        )
        placeholder_level = F.lit(0).cast(levels.schema["level"].dataType)
        deltas = materialize(
            levels.union(changes.select("sign", LABEL, F.lit(""), placeholder_level))
            .groupBy(*self._levels.keys)
            .agg(
                F.expr("sum(sign) AS n_fit"),
                F.expr(f"sum(sign * {LABEL}) AS claims_fit"),
            )
        )
        return add_stored_sums(deltas, self._levels, batch_id)
