"""Prefix filtering, with each document's shingles sorted by ascending document frequency.

Under a global shingle ordering, the prefixes of two similar sets must overlap (Chaudhuri et al.,
2006). With the rarest shingles first, most prefixes contain only shingles unique to their
document, and boilerplate sorts last.

The corpus is hash-partitioned into blocks. Each block pre-aggregates its shingle counts and sends
frequency requests to their hash buckets, which respond with the totals across all blocks. Even a
very frequent shingle costs only one entry per block, and entries are shuffled as packed arrays.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from claimfold.llm.arrays import (
    byte_view,
    to_list_array,
    lengths_to_offsets,
    find_run_boundaries,
    run_sums,
    to_varlen_array,
)
from claimfold.llm.documents import DOC_KEY, TEXT
from claimfold.llm.shingles import build_shingle_sets
from claimfold.session import ship_package

_BLOCK_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 64
_MAX_COUNT_PER_BLOCK = 255
# Counts are log-quantised to one byte with this many steps per doubling; 0 means one document.
_STEPS_PER_DOUBLING = 6

_PROFILE_SCHEMA = """
    doc_id long, variant int,
    size long, digest long, shared binary, n_unique long, prefix array<long>"""


def build_shingle_profiles(
    texts_df: DataFrame,
    width: int,
    threshold: Fraction,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Build a shingle set profile for each input row, given its document key and ``text``.

    Columns:
        size: The number of distinct shingles.
        digest: A hash of the whole set.
        n_unique: The number of shingles unique to this row. These sort first.
        prefix: The remaining prefix shingles, in order. If empty, no other set can reach a
            similarity of ``threshold`` with this one.
        shared: All shingles that also occur in another row, as sorted 64-bit integers, if
            ``prefix`` is non-empty. These are sufficient to compute intersections.
    """
    spark = texts_df.sparkSession
    ship_package(spark)
    n_bytes = (
        texts_df.agg(F.sum(F.octet_length(TEXT) + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    n_blocks = max(
        math.ceil(n_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    n_partitions = min(n_blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    n_blocks = n_partitions * math.ceil(n_blocks / n_partitions)

    def repartition_and_group(df: DataFrame, id_column: str) -> GroupedData:
        """Partition by id, as hashing a few large groups would double the load on some tasks."""
        return df.repartitionById(n_partitions, id_column).groupBy(id_column)

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_frequency_requests(block, width, n_blocks)

    def build_profiles(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_block_profiles(block, responses, width, threshold)

    block_id = F.pmod(F.xxhash64(*DOC_KEY), F.lit(n_blocks)).cast("int")
    blocks = repartition_and_group(texts_df.withColumn("block", block_id), "block")
    requests_df = blocks.applyInArrow(
        build_requests, "asker int, bucket int, tails binary, counts binary"
    )
    buckets = repartition_and_group(requests_df, "bucket")
    responses_df = buckets.applyInArrow(
        _resolve_frequency_requests, "asker int, bucket int, commonness binary"
    )
    return blocks.cogroup(repartition_and_group(responses_df, "asker")).applyInArrow(
        build_profiles, _PROFILE_SCHEMA
    )


def _build_frequency_requests(block: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Count a block's shingles, bucketing by the high 32 hash bits and sending the low 32 bits.

    Shingles that collide within a bucket are counted together, which only affects their ordering.
    """
    hashes = np.sort(build_shingle_sets(block[TEXT], width).values)
    bounds = find_run_boundaries(hashes)
    hashes = hashes[bounds[:-1]]
    counts = np.diff(bounds).clip(max=_MAX_COUNT_PER_BLOCK).astype(np.uint8)
    buckets = ((hashes >> 32) * n_buckets >> 32).astype(np.int32)
    bounds = find_run_boundaries(buckets)
    columns = {
        "asker": pa.repeat(block["block"][0], len(bounds) - 1),
        "bucket": buckets[bounds[:-1]],
        "tails": to_varlen_array(
            hashes.astype("<u4").view(np.uint8), 4 * bounds, pa.binary()
        ),
        "counts": to_varlen_array(counts, bounds, pa.binary()),
    }
    return pa.table(columns)


def _resolve_frequency_requests(questions: pa.Table) -> pa.Table:
    """Sum one bucket's shingle counts and return quantised frequencies to each requesting block."""
    low_bits, (counts, offsets) = byte_view(questions["tails"])[0], byte_view(
        questions["counts"]
    )
    _, shingle_ids = np.unique(low_bits.view("<u4"), return_inverse=True)
    log_counts = np.log2(np.bincount(shingle_ids, counts)) * _STEPS_PER_DOUBLING
    frequencies = to_varlen_array(
        log_counts.clip(max=255).astype(np.uint8)[shingle_ids], offsets, pa.binary()
    )
    return questions.select(["asker", "bucket"]).append_column(
        "commonness", frequencies
    )


def _build_block_profiles(
    block: pa.Table, responses: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    hashes, offsets = build_shingle_sets(block[TEXT], width)
    # Buckets are hash ranges, so sorting by bucket aligns the responses with the sorted shingles.
    frequency_lookup, _ = byte_view(responses.sort_by("bucket")["commonness"])
    frequencies = frequency_lookup[np.unique(hashes, return_inverse=True)[1]]

    sizes = np.diff(offsets)
    n_unique = run_sums(frequencies == 0, offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = (np.minimum(sizes - min_overlap + 1, sizes) - n_unique).clip(min=0)
    keep_mask = (frequencies > 0) & (prefix_lengths > 0).repeat(sizes)
    shared, frequencies = hashes[keep_mask], frequencies[keep_mask]
    shared_offsets = lengths_to_offsets(run_sums(keep_mask, offsets))
    prefixes = [
        shared[start:end][frequencies[start:end].argsort(kind="stable")[:length]]
        for (start, end), length in zip(pairwise(shared_offsets), prefix_lengths)
    ]
    columns = {
        **{name: block[name] for name in DOC_KEY},
        "size": sizes,
        "digest": np.diff(np.append(np.uint64(0), hashes.cumsum())[offsets]).view(
            np.int64
        ),
        "shared": to_varlen_array(
            shared.view(np.uint8), 8 * shared_offsets, pa.binary()
        ),
        "n_unique": n_unique,
        "prefix": to_list_array(
            np.concatenate(prefixes).view(np.int64), lengths_to_offsets(prefix_lengths)
        ),
    }
    return pa.table(columns)
