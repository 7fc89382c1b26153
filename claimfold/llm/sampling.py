"""Size-limited stratified sampling of labelled texts for classifier training."""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from claimfold.llm.documents import TEXT, text_or_empty
from claimfold.storage import materialize

LABEL = "label"
MAX_LABELS = 256


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of documents and bytes of text to sample per label."""

    documents: int
    n_bytes: int


def text_summary_columns() -> list[Column]:
    """Return the hash and byte length columns that :func:`sample_texts` uses to select texts."""
    text = text_or_empty()
    return [F.xxhash64(text).alias("draw"), F.octet_length(text).alias("n_bytes")]


def sample_texts(
    docs: DataFrame, candidates_df: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Return ``(label, weight, text)`` for a stratified sample of distinct, untruncated texts.

    ``candidates_df`` has a ``label`` and the :func:`text_summary_columns` of each labelled
    document. Texts are selected in hash order, skipping any that would exceed the limit, so the
    sample is independent of ids, row order and duplicates. A text's weight is the number of texts
    with the same label that it represents. Only the sampled texts are shuffled.
    """
    spark = docs.sparkSession
    eligible_df = candidates_df.where(
        F.col(LABEL).isNotNull() & (F.col("n_bytes") <= limit.n_bytes)
    )
    distinct_df = materialize(eligible_df.select(LABEL, "draw", "n_bytes").distinct())
    label_counts = dict(
        distinct_df.groupBy(LABEL).count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} labels.")

    # Order by each text's expected rank within its label, so a single top-k covers all labels.
    map_entries = [F.lit(value) for entry in label_counts.items() for value in entry]
    rank = (F.col("draw") / 2.0**64 + 0.5) * F.create_map(map_entries)[F.col(LABEL)]
    top_k = 2 * limit.documents * len(label_counts)
    top_rows = (
        distinct_df.orderBy(rank, LABEL, "draw").limit(top_k).collect()
        if label_counts
        else []
    )
    sampled_keys = []
    n_sampled = Counter()
    n_bytes = Counter()
    for label, text_hash, size in top_rows:
        if (
            n_sampled[label] < limit.documents
            and n_bytes[label] + size <= limit.n_bytes
        ):
            sampled_keys.append((label, text_hash))
            n_sampled[label] += 1
            n_bytes[label] += size

    # Create the DataFrame from Arrow to avoid starting extra Python workers on the executors.
    schema = to_arrow_schema(
        distinct_df.selectExpr(LABEL, "draw", "1D AS weight").schema
    )
    weighted_rows = [
        {
            LABEL: label,
            "draw": text_hash,
            "weight": label_counts[label] / n_sampled[label],
        }
        for label, text_hash in sampled_keys
    ]
    weights_df = F.broadcast(
        spark.createDataFrame(pa.Table.from_pylist(weighted_rows, schema))
    )
    sampled_df = docs.select(*text_summary_columns(), text_or_empty().alias(TEXT)).join(
        weights_df, "draw"
    )
    return sampled_df.select(LABEL, "weight", TEXT).distinct()
