"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

The suffix array of a whole corpus does not fit on one machine, and sharding by document would miss
duplicates across shards. Instead, texts are split into segments that are partitioned by content:

1. Each window gets an anchor (minimizer) that depends only on its bytes. Windows with a unique
   anchor cannot be duplicates and are filtered out.
2. Each remaining anchor picks one of the regions it occurs in as its partition key (``home``).
   Consecutive windows with the same key form one segment, so a copied passage is shuffled once
   and as a whole.
3. Identical segments are deduplicated, keeping the earliest. Partitions that are still oversized
   are split by longer anchors, and finally by the whole window, to eliminate hot keys.
4. Each shard builds a suffix array and reports the first occurrence of every window. Equal windows
   share a partition key, so the shard's result holds for the whole corpus.

Hashes are used only for routing. Window equality is decided by comparing bytes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfold.llm.arrays import (
    byte_view,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_run_boundaries,
    run_sums,
    to_varlen_array,
    to_struct_array,
)
from claimfold.llm.batches import slice_by_bytes, map_text_batches, make_arrow_udf
from claimfold.llm.documents import (
    DOC_ID,
    DOC_KEY,
    ROW_TEXT,
    TEXT,
    pack_rows,
    evaluate_once,
    unpack_with_results,
)
from claimfold.llm.minimizers import find_anchor_runs
from claimfold.llm.staging import LOAD, Staging, salted_join
from claimfold.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from claimfold.storage import materialize

_REGION_BYTES = 2**16
_SPLIT_BATCH_BYTES = 2**17
# Induced sorting is dominated by random access, so it is fastest when its arrays fit in CPU cache.
_CACHED_BYTES = 3 * 2**18

_POSITION_SCHEMA = "doc_id long, variant int, start long"
_RUN_SCHEMA = f"{_POSITION_SCHEMA}, n_windows long"
_SEGMENT_SCHEMA = f"{_POSITION_SCHEMA}, home long, text binary"
_RESULT_SCHEMA = """
    kept_bytes binary, removed_spans array<struct<start: long, length: long>>,
    n_bytes long, n_removed long"""


def remove_repeated_strings(
    docs: DataFrame, window: int = 100, shard_bytes: int = 2 * 2**20
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a lower id, or starts at a lower offset in
    the same text, even if the two overlap. Substrings never span documents, and are matched
    against the original input rather than the deduplicated output.

    Adds ``kept_bytes``, ``removed_spans`` (0-based ``start`` and ``length``, in bytes), ``n_bytes``
    and ``n_removed``. A span may end inside a multi-byte character; use ``make_valid_utf8`` to
    convert ``kept_bytes`` to a string. Null texts are treated as empty, and texts shorter than the
    window are left unchanged.

    Args:
        shard_bytes: Approximate number of bytes a task sorts at a time. Does not affect the result.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("The window and the shards need at least one byte.")
    rows = pack_rows(docs)
    text = F.coalesce(F.col(ROW_TEXT).cast("string"), F.lit("")).cast("binary")
    texts = rows.filter(F.col(DOC_ID).isNotNull()).select(*DOC_KEY, text.alias(TEXT))
    with Staging(docs.sparkSession) as staging:
        candidates = staging.table(_find_candidate_runs(texts, window, staging))
        segments = staging.table(
            _deduplicate_segments(
                _extract_segments(texts.join(candidates, DOC_KEY), window)
            )
        )
        first_runs = (
            _assign_shards(segments, window, shard_bytes, staging)
            .groupBy("shard")
            .applyInArrow(
                lambda shard: find_first_windows_in_shard(shard, window), _RUN_SCHEMA
            )
            .groupBy(*DOC_KEY)
            .agg(F.collect_list(F.struct("start", "n_windows")).alias("firsts"))
        )
        runs_by_doc = materialize(candidates.join(first_runs, DOC_KEY, "left"))

    def deduplicate(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for row_slice in slice_by_bytes(columns[0]):
                yield _remove_repeats(
                    *(column[row_slice] for column in columns), window
                )

    results = make_arrow_udf(docs.sparkSession, deduplicate, _RESULT_SCHEMA)(
        text, "runs", "firsts"
    )
    return unpack_with_results(rows.join(runs_by_doc, DOC_KEY, "left"), results)


def find_first_windows_in_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the runs of windows in a shard's segments that are first occurrences."""
    chunk_ids = shard["home"].to_numpy() % math.ceil(shard[TEXT].nbytes / _CACHED_BYTES)
    chunks = (shard.filter(chunk_ids == chunk_id) for chunk_id in np.unique(chunk_ids))
    return pa.concat_tables(_find_first_windows(chunk, window) for chunk in chunks)


def find_repeated_windows(
    data: np.ndarray, is_window_start: np.ndarray, window: int
) -> np.ndarray:
    """Return the flagged positions whose window also occurs at an earlier flagged position."""
    sa = build_suffix_array(data)
    # Suffixes that start with the same window are adjacent in the suffix array.
    group_ids = np.cumsum(compute_permuted_lcp(data, sa)[sa] < window)[
        is_window_start[sa]
    ]
    positions = sa[is_window_start[sa]]
    bounds = find_run_boundaries(group_ids)
    earliest = np.minimum.reduceat(positions, bounds[:-1])
    return positions[positions > earliest.repeat(np.diff(bounds))]


def _find_first_windows(segments: pa.Table, window: int) -> pa.Table:
    segments = segments.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
    data, offsets = byte_view(segments[TEXT])
    is_first = _coverage_mask(offsets[:-1], offsets[1:] - window + 1, len(data))

    # Many segments only share a substring shorter than a window, so filter them out before sorting.
    runs = find_anchor_runs(data, offsets, window, _long_anchor_bytes(window))
    _, anchor_ids, counts = np.unique(
        runs.anchor, return_inverse=True, return_counts=True
    )
    is_candidate = runs.recurs | (counts[anchor_ids] > 1)
    if is_candidate.any():
        start = (offsets[runs.text_no] + runs.start)[is_candidate]
        end = start + runs.n_windows[is_candidate]
        covered = np.flatnonzero(_coverage_mask(start, end + window - 1, len(data)))
        is_window_start = _coverage_mask(start, end, len(data))[covered]
        is_first[
            covered[find_repeated_windows(data[covered], is_window_start, window)]
        ] = False

    first_positions = np.flatnonzero(is_first)
    segment_ids = np.searchsorted(offsets, first_positions, side="right") - 1
    bounds = find_run_boundaries(
        segment_ids, first_positions - np.arange(len(first_positions))
    )
    first_positions = first_positions[bounds[:-1]]
    segment_ids = segment_ids[bounds[:-1]]
    start = (
        segments["start"].to_numpy()[segment_ids]
        + first_positions
        - offsets[segment_ids]
    )
    return _take_document_keys(
        segments, segment_ids, start=start, n_windows=np.diff(bounds)
    )


def _find_candidate_runs(texts: DataFrame, window: int, staging: Staging) -> DataFrame:
    """Return each document's ``runs`` of windows with repeated anchors and their partition keys."""

    def extract_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = find_anchor_runs(
            *byte_view(batch[TEXT]), window, math.ceil(window / 3)
        )._asdict()
        return _take_document_keys(batch, runs.pop("text_no"), **runs)

    runs = staging.table(
        map_text_batches(
            texts, extract_runs, f"{_RUN_SCHEMA}, anchor long, recurs boolean"
        )
    )
    region_hash = F.xxhash64(*DOC_KEY, F.expr(f"start div {_REGION_BYTES}"))
    anchors = runs.groupBy("anchor").agg(
        F.sum(1 + F.col("recurs").cast("int")).alias(LOAD),
        F.min(region_hash).alias("home"),
    )
    repeated_anchors = staging.table(anchors.filter(F.col(LOAD) > 1))
    sorted_runs = F.sort_array(F.collect_set(F.struct("start", "n_windows", "home")))
    merge_udf = F.arrow_udf(
        _merge_adjacent_runs, "array<struct<start: long, n_windows: long, home: long>>"
    )
    return (
        salted_join(runs, repeated_anchors, ["anchor"], F.hash(DOC_ID, "start"))
        .groupBy(*DOC_KEY)
        .agg(sorted_runs.alias("runs"))
        .withColumn("runs", merge_udf("runs"))
    )


def _merge_adjacent_runs(runs: pa.Array) -> pa.Array:
    """Merge adjacent runs with the same partition key, then split them at region boundaries."""
    row_indices, (start, n_windows, partition_key) = _flatten_runs(runs)
    bounds = find_run_boundaries(
        row_indices, partition_key, start - lengths_to_offsets(n_windows)[:-1]
    )
    start, end = start[bounds[:-1]], (start + n_windows)[bounds[1:] - 1]
    n_regions = (end - 1) // _REGION_BYTES - start // _REGION_BYTES + 1
    region_start = concat_ranges(start // _REGION_BYTES, n_regions) * _REGION_BYTES
    start = np.maximum(start.repeat(n_regions), region_start)
    end = np.minimum(end.repeat(n_regions), region_start + _REGION_BYTES)
    source_runs = bounds[:-1].repeat(n_regions)
    merged = to_struct_array(
        start=start, n_windows=end - start, home=partition_key[source_runs]
    )
    return to_list_array(
        merged, np.searchsorted(row_indices[source_runs], np.arange(len(runs) + 1))
    )


def _extract_segments(candidates: DataFrame, window: int) -> DataFrame:
    """Return one row per run, with the segment of text that the run covers."""

    def to_segment(text: Column, run: Column) -> Column:
        segment_text = text.substr(run["start"] + 1, run["n_windows"] + window - 1)
        return run.dropFields("n_windows").withField(TEXT, segment_text)

    segments = evaluate_once(
        F.col(TEXT), lambda text: F.transform("runs", lambda run: to_segment(text, run))
    )
    return candidates.select(*DOC_KEY, F.inline(segments))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest copy of each segment; later copies cannot contain a first occurrence."""
    earliest = segments.groupBy("home", TEXT).agg(
        F.min(F.struct(*DOC_KEY, "start")).alias("place")
    )
    return earliest.select("place.*", "home", TEXT, F.length(TEXT).alias("n_bytes"))


def _assign_shards(
    segments: DataFrame, window: int, shard_bytes: int, staging: Staging
) -> DataFrame:
    """Split partitions larger than ``shard_bytes``, then add the ``shard`` column."""
    finalized, n_bytes = segments.limit(0), 0
    for anchor_bytes in _long_anchor_bytes(window), window, None:
        key_stats = segments.groupBy("home").agg(
            F.count("*").alias(LOAD), F.sum("n_bytes").alias("total")
        )
        is_oversized = (F.col("total") > shard_bytes) & F.lit(anchor_bytes is not None)
        finalized_bytes, any_oversized = key_stats.agg(
            F.sum(F.when(~is_oversized, F.col("total"))), F.bool_or(is_oversized)
        ).first()
        n_bytes += finalized_bytes or 0
        if not any_oversized:
            break
        oversized_keys = staging.table(
            key_stats.filter(is_oversized).select("home", LOAD)
        )
        flagged = salted_join(
            segments, oversized_keys, ["home"], F.hash(DOC_ID, "start"), "left"
        )
        finalized = finalized.unionByName(flagged.filter(F.isnull(LOAD)).drop(LOAD))
        subsegments = _split_segments(
            flagged.filter(F.isnotnull(LOAD)), window, anchor_bytes
        )
        segments = staging.table(_deduplicate_segments(subsegments))

    n_cores = segments.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_bytes / shard_bytes), n_cores)
    shard = F.pmod(F.xxhash64("home"), F.lit(n_shards))
    return finalized.unionByName(segments).withColumn("shard", shard)


def _split_segments(segments: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Split segments into runs by longer anchors, which become the new partition keys."""

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = byte_view(batch[TEXT])
        runs = find_anchor_runs(data, offsets, window, anchor_bytes)
        lengths = runs.n_windows + window - 1
        run_data = data[concat_ranges(offsets[runs.text_no] + runs.start, lengths)]
        start = batch["start"].to_numpy()[runs.text_no] + runs.start
        text = to_varlen_array(run_data, lengths_to_offsets(lengths), pa.binary())
        return _take_document_keys(
            batch, runs.text_no, start=start, home=runs.anchor, text=text
        )

    return map_text_batches(segments, split_batch, _SEGMENT_SCHEMA, _SPLIT_BATCH_BYTES)


def _remove_repeats(
    texts: pa.Array, candidate_runs: pa.Array, first_runs: pa.Array, window: int
) -> pa.Array:
    """Remove the bytes covered by candidate windows that are not first occurrences."""
    data, offsets = byte_view(texts)

    def runs_to_mask(runs: pa.Array) -> np.ndarray:
        row_indices, (start, n_windows, *_) = _flatten_runs(runs)
        return _coverage_mask(
            offsets[row_indices] + start,
            offsets[row_indices] + start + n_windows,
            len(data),
        )

    start, end = _find_true_runs(
        runs_to_mask(candidate_runs) & ~runs_to_mask(first_runs), offsets
    )
    is_removed = _coverage_mask(start, end + window - 1, len(data))
    start, end = _find_true_runs(is_removed, offsets)
    span_offsets = np.searchsorted(start, offsets)
    spans = to_struct_array(
        start=start - offsets[:-1].repeat(np.diff(span_offsets)), length=end - start
    )
    n_removed = run_sums(end - start, span_offsets)
    return to_struct_array(
        kept_bytes=to_varlen_array(
            data[~is_removed], offsets - lengths_to_offsets(n_removed), pa.binary()
        ),
        removed_spans=to_list_array(spans, span_offsets),
        n_bytes=np.diff(offsets),
        n_removed=n_removed,
    )


def _long_anchor_bytes(window: int) -> int:
    return window - window // 8


def _coverage_mask(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any ``[start, end)`` range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, start, np.int32(1))
    np.add.at(deltas, end, np.int32(-1))
    return deltas.cumsum(dtype=np.int32)[:-1] > 0


def _find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values, split at text boundaries."""
    bounds = np.union1d(find_run_boundaries(mask), offsets)
    is_true = mask[bounds[:-1]]
    return bounds[:-1][is_true], bounds[1:][is_true]


def _flatten_runs(runs: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per field."""
    row_indices = lengths_to_run_ids(runs.value_lengths().fill_null(0).to_numpy())
    return row_indices, [field.to_numpy() for field in runs.flatten().flatten()]


def _take_document_keys[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows, row_indices: np.ndarray, **columns
) -> Rows:
    """Return the document keys at ``row_indices``, with ``columns`` appended."""
    keys = {name: rows[name].take(row_indices) for name in DOC_KEY}
    return type(rows).from_pydict({**keys, **columns})
