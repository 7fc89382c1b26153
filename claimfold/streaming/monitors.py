"""Streaming aggregates over predictions and deliveries, stored in keyed tables.

Late data is never dropped, so there is no watermark and the deduplication state grows with the
stream. State is stored in RocksDB unless the session configures another state store.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimfold.functions.dates import utc_date
from claimfold.functions.missing import sentinel_to_null
from claimfold.operators.metrics import calibration
from claimfold.operators.predictions import MODEL_NAME, join_labels
from claimfold.operators.statistics import level_counts, melt_levels
from claimfold.schema import FOLD, KEY, LABEL, PROBABILITY
from claimfold.sources.keyed_table import KeyedTable
from claimfold.storage import join_path, materialize
from claimfold.streaming.sinks import build_incremental_sum_writer, build_upsert_writer

_LEVEL_KEYS = ["feature", "level"]


class Monitor(ABC):
    """Base class for persisted streaming aggregates grouped by ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self._table = KeyedTable(spark, join_path(path, "table"), keys)
        self._checkpoint = join_path(path, "checkpoint")

    @abstractmethod
    def following(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the aggregate, resuming from its checkpoint."""

    def read(self) -> DataFrame | None:
        """Return the aggregate, or None before the first batch."""
        return self._table.read()


class FoldAverages(Monitor):
    """Mean prediction per model and policy, marked complete once all ``n_folds`` have arrived."""

    def __init__(self, spark: SparkSession, path: str, n_folds: int) -> None:
        super().__init__(spark, path, [MODEL_NAME, KEY])
        self._n_folds = n_folds

    def following(self, stream: DataFrame) -> DataStreamWriter:
        # collect_set deduplicates repeated predictions, leaving one entry per fold.
        prediction = F.when(F.col(PROBABILITY).isNotNull(), F.struct(FOLD, PROBABILITY))
        folds = stream.groupBy(MODEL_NAME, KEY).agg(
            F.collect_set(prediction).alias("folds")
        )
        sum_expr = f"aggregate(sort_array(folds).{PROBABILITY}, 0D, (a, b) -> a + b)"
        averages = folds.selectExpr(
            MODEL_NAME,
            KEY,
            "size(folds) AS n_folds",
            f"try_divide({sum_expr}, size(folds)) AS {PROBABILITY}",
            f"size(folds) >= {self._n_folds} AS is_complete",
        )
        return build_upsert_writer(averages, self._table, self._checkpoint)


class DailyCalibration(Monitor):
    """Log loss, claims and expected claims per model and UTC day of ``scored_at``.

    Labels are written once to a keyed table so that each batch looks up only the keys it needs.
    """

    def __init__(self, spark: SparkSession, path: str, labelled: DataFrame) -> None:
        super().__init__(spark, path, [MODEL_NAME, "scored_day"])
        self._labels = KeyedTable(spark, join_path(path, "labels"), [KEY])
        self._labels.replace(labelled.select(KEY, LABEL), 0)

    def following(self, stream: DataFrame) -> DataStreamWriter:
        scored_day = utc_date(stream, "scored_at").alias("scored_day")
        predictions = stream.select(MODEL_NAME, KEY, PROBABILITY, scored_day)
        return build_incremental_sum_writer(
            predictions, self._sums, self._table, self._checkpoint
        )

    def read(self) -> DataFrame | None:
        sums = super().read()
        return sums and sums.withColumn("log_loss", F.expr("loss / n_rows")).drop(
            "loss"
        )

    def _sums(self, predictions: DataFrame) -> DataFrame:
        labels = self._labels.read(among=predictions.select(KEY))
        metrics = calibration(join_labels(predictions, labels), self._table.keys)
        return metrics.withColumn("loss", F.expr("log_loss * n_rows")).drop("log_loss")


class UnseenLevels(Monitor):
    """Delivery counts per UTC day of ``sent_at`` for category levels not in the labelled data.

    The ``n_common`` most frequent known levels are removed with a broadcast anti join to keep most
    rows out of the state store. The remaining known levels are removed from each batch's counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        labelled: DataFrame,
        categorical_cols: Sequence[str],
        n_common: int = 100_000,
    ) -> None:
        super().__init__(spark, path, ["sent_day", *_LEVEL_KEYS])
        self._categories = categorical_cols
        self._known = materialize(level_counts(labelled, categorical_cols))
        common_levels = self._known.orderBy(F.desc("n_rows"), *_LEVEL_KEYS).limit(
            n_common
        )
        self._common = materialize(common_levels.select(*_LEVEL_KEYS))

    def following(self, stream: DataFrame) -> DataStreamWriter:
        cleaned = sentinel_to_null(stream, self._categories)
        with_day = cleaned.withColumn("sent_day", utc_date(stream, "sent_at"))
        candidates = (
            melt_levels(with_day, self._categories, ["delivery_id", "sent_day"])
            .filter("level IS NOT NULL")
            .join(F.broadcast(self._common), _LEVEL_KEYS, "left_anti")
        )
        return build_incremental_sum_writer(
            candidates, self._counts, self._table, self._checkpoint
        )

    def _counts(self, levels: DataFrame) -> DataFrame:
        counts = levels.groupBy(*self._table.keys).agg(
            F.count("*").alias("n_deliveries")
        )
        return counts.join(self._known, _LEVEL_KEYS, "left_anti")
