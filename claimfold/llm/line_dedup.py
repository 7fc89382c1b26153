"""Hash-based passage deduplication at the paragraph, line or sentence level.

Each unit is normalised and hashed, the digests are grouped across the corpus, and every occurrence
after the first is marked as a duplicate (Wenzek et al., 2020; Raffel et al., 2020). Detection
shuffles only digests and positions; the texts are shuffled once, to remove the duplicate spans.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimfold.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    to_struct_array,
)
from claimfold.llm.batches import make_arrow_udf
from claimfold.llm.documents import (
    DOC_ID,
    DOC_KEY,
    ROW,
    ROW_TEXT,
    pack_rows,
    evaluate_once,
    text_or_empty,
    unpack_with_results,
)
from claimfold.llm.staging import LOAD, Staging, salted_join
from claimfold.storage import materialize

# Delimiter pattern for each unit type. Sentences never span multiple lines.
UNIT_DELIMITERS = {
    "paragraph": r"\n\h*\r?\n",
    "line": r"\n",
    "sentence": r"[\n。！？]|[.!?]\s",
}

# Shorter units, such as "Yes.", repeat by chance and do not indicate copying, unless they are
# part of a passage-length run of duplicates.
_MIN_INFORMATIVE_WORDS = 3
_PASSAGE_WORDS = 50

# Minimum document frequency for a full line to count as boilerplate. Lines under three words reach
# it by chance in a large corpus, so they must also appear in a minimum fraction of documents.
_BOILERPLATE_DOCUMENTS = 10
_BOILERPLATE_SHARE = 0.01

_RESULT_SCHEMA = """
    kept_text string, removed_spans array<struct<start: long, length: long>>, n_removed long"""


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "sentence",
    min_words: int = 16,
    rank_by: str | None = None,
) -> DataFrame:
    """Deduplicate passages, adding ``kept_text``, ``removed_spans`` and ``n_removed``.

    Units are lowercased and compared word by word on their letters and digits. A unit is a
    duplicate if an equal one precedes it, ordered by document rank, document id and position in
    the text. Consecutive duplicates are removed, along with trailing whitespace, if they total at
    least ``min_words`` words. Spans have a zero-based ``start`` and a ``length``; both, like
    ``n_removed``, are measured in code points of the original text.

    Boilerplate is removed regardless of length, except for its first occurrence. A full line is
    boilerplate if it matches unit for unit in at least ten documents and, if it has fewer than
    three words, in at least 1% of documents.

    Null texts stay null. A fully removed text becomes an empty string and its row is retained.

    Args:
        unit: ``paragraph``, ``line``, or ``sentence``, which splits lines further and so also
            detects passages pasted into the middle of a line.
        min_words: If 1, every duplicate containing a word is removed. Otherwise units of fewer
            than three words are removed with their run, but count towards this minimum only in
            runs of 50 words or more, such as a copied list or menu.
        rank_by: Column to rank documents by, in ascending order with nulls last.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"The unit must be one of {list(UNIT_DELIMITERS)}.")
    packed_df = pack_rows(docs)
    pattern = rf"(?s)(?=.).*?(?:{UNIT_DELIMITERS[unit]}|\z)\s*"
    units = F.regexp_extract_all(text_or_empty(ROW_TEXT), F.lit(pattern), 0)
    with Staging(docs.sparkSession) as staging:
        digests_df = staging.table(_hash_units(packed_df, units, rank_by))
        duplicates_df = staging.table(_find_duplicate_units(digests_df, staging))
        n_documents = (
            digests_df.filter("place.unit_no = 0").select("place").distinct().count()
        )
        boilerplate_df = _find_boilerplate(
            staging.table(_find_fully_shared_lines(duplicates_df)), n_documents, staging
        )
        runs_df = materialize(
            _merge_ranges(
                _find_long_duplicate_runs(duplicates_df, min_words).unionByName(
                    boilerplate_df
                )
            )
        )
    unsplit_text = F.array(F.col(ROW_TEXT).cast("string"))
    remove_runs_udf = make_arrow_udf(docs.sparkSession, _remove_runs, _RESULT_SCHEMA)
    results = remove_runs_udf(
        F.when(F.isnull("runs"), unsplit_text).otherwise(units), "runs"
    )
    return unpack_with_results(packed_df.join(runs_df, DOC_KEY, "left"), results)


def _hash_units(packed_df: DataFrame, units: Column, rank_by: str | None) -> DataFrame:
    """Return each unit's ``digest``, ``n_words`` and ``place``, a struct that sorts by rank.

    ``starts_line`` and ``ends_line`` flag the first and last unit of each line.
    """

    def add_line_flags(units: Column) -> Column:
        def build_unit_struct(unit: Column, index: Column) -> Column:
            return F.struct(
                index.alias("unit_no"),
                unit.alias("unit"),
                ((index == 0) | F.get(units, index - 1).contains("\n")).alias(
                    "starts_line"
                ),
                ((index == F.size(units) - 1) | unit.contains("\n")).alias("ends_line"),
            )

        return F.transform(units, build_unit_struct)

    rank_columns = []
    if rank_by:
        rank = F.col(ROW)[rank_by]
        rank_columns = [rank.isNull().alias("is_unranked"), rank.alias("rank")]
    doc_sort_key = F.struct(*rank_columns, *DOC_KEY).alias("document")
    words = F.trim(F.regexp_replace(F.lower("unit"), r"[^\p{L}\p{M}\p{N}]+", " "))
    n_spaces = F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" ")))
    return (
        packed_df.filter(F.col(DOC_ID).isNotNull())
        .select(doc_sort_key, F.inline(evaluate_once(units, add_line_flags)))
        .select("document", "unit_no", "starts_line", "ends_line", words.alias("words"))
        .select(
            F.xxhash64("words").alias("digest"),
            F.when(F.col("words") == "", 0).otherwise(n_spaces + 1).alias("n_words"),
            F.struct("document.*", "unit_no").alias("place"),
            "starts_line",
            "ends_line",
        )
    )


def _find_duplicate_units(digests_df: DataFrame, staging: Staging) -> DataFrame:
    """Return units with a non-unique digest, setting ``is_repeat`` on all but the first."""
    counts_df = digests_df.groupBy("digest").agg(
        F.count("*").alias(LOAD), F.min("place").alias("first")
    )
    duplicate_keys_df = staging.table(counts_df.filter(F.col(LOAD) > 1))
    occurrences_df = salted_join(
        digests_df, duplicate_keys_df, ["digest"], F.hash("place")
    )
    return occurrences_df.select(
        *digests_df.columns, F.expr("place != first").alias("is_repeat")
    )


def _assign_run_numbers(units: DataFrame) -> DataFrame:
    """Deduplicate by position and assign one ``run_no`` to consecutive units of a document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("unit_no")
    return (
        units.select("*", *(f"place.{name}" for name in (*DOC_KEY, "unit_no")))
        .withColumn("previous", F.lag("unit_no", default=-1).over(doc_window))
        .withColumn("run_no", F.col("unit_no") - F.dense_rank().over(doc_window))
        .filter("unit_no != previous")
    )


def _find_long_duplicate_runs(duplicates_df: DataFrame, min_words: int) -> DataFrame:
    """Return the runs of consecutive duplicates to remove, as unit ranges ``[first, end)``."""
    is_informative = F.col("n_words") >= min(_MIN_INFORMATIVE_WORDS, min_words)
    total_words = F.sum("n_words")
    informative_words = F.sum(F.when(is_informative, F.col("n_words")))
    n_words = F.when(total_words >= _PASSAGE_WORDS, total_words).otherwise(
        informative_words
    )
    return (
        _assign_run_numbers(duplicates_df.filter("is_repeat"))
        .groupBy(*DOC_KEY, "run_no")
        .agg(*_unit_range_aggregates(), n_words.alias("n_words"))
        .filter(F.col("n_words") >= min_words)
        .select(*DOC_KEY, "first", "end")
    )


def _find_fully_shared_lines(duplicates_df: DataFrame) -> DataFrame:
    """Return lines with at least one word and only non-unique units, each with a ``digest``."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("unit_no")
    digests = F.sort_array(F.collect_list(F.struct("unit_no", "digest")))["digest"]
    return (
        _assign_run_numbers(duplicates_df)
        .withColumn("line_no", F.count_if("starts_line").over(doc_window))
        .groupBy(*DOC_KEY, "run_no", "line_no")
        .agg(
            *_unit_range_aggregates(),
            F.xxhash64(digests).alias("digest"),
            F.sum("n_words").alias("n_words"),
            F.min("place").alias("place"),
            (F.bool_or("starts_line") & F.bool_or("ends_line")).alias("is_whole"),
        )
        .filter("is_whole AND n_words > 0")
        .select("digest", "n_words", "place", "first", "end")
    )


def _find_boilerplate(
    lines_df: DataFrame, n_documents: int, staging: Staging
) -> DataFrame:
    """Return the unit ranges of boilerplate lines, excluding each line's first occurrence."""
    doc_key_columns = [f"place.{name}" for name in DOC_KEY]
    counts_df = lines_df.groupBy("digest", "n_words").agg(
        F.count("*").alias(LOAD),
        F.count_distinct(*doc_key_columns).alias("n_documents"),
        F.min("place").alias("earliest"),
    )
    is_informative = F.col("n_words") >= _MIN_INFORMATIVE_WORDS
    is_boilerplate = (F.col("n_documents") >= _BOILERPLATE_DOCUMENTS) & (
        is_informative | (F.col("n_documents") >= _BOILERPLATE_SHARE * n_documents)
    )
    boilerplate_df = staging.table(
        counts_df.filter(is_boilerplate).select("digest", LOAD, "earliest")
    )
    occurrences_df = salted_join(lines_df, boilerplate_df, ["digest"], F.hash("place"))
    return occurrences_df.filter("place != earliest").select(
        *doc_key_columns, "first", "end"
    )


def _unit_range_aggregates() -> list[Column]:
    return [F.min("unit_no").alias("first"), (F.max("unit_no") + 1).alias("end")]


def _merge_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ranges into a sorted ``runs`` array per document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("first", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.withColumn("after_gap", F.col("first") > previous_max_end)
        .withColumn("run_no", F.count_if("after_gap").over(doc_window))
        .groupBy(*DOC_KEY, "run_no")
        .agg(
            F.struct(F.min("first").alias("first"), F.max("end").alias("end")).alias(
                "run"
            )
        )
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list("run")).alias("runs"))
    )


def _remove_runs(units: pa.Array, runs: pa.Array) -> pa.Array:
    """Rebuild each text from the units outside its runs, and compute the removed spans."""
    flat_units = units.flatten()
    flat_runs = runs.flatten()
    unit_offsets = lengths_to_offsets(units.value_lengths().to_numpy())
    run_offsets = lengths_to_offsets(runs.value_lengths().fill_null(0).to_numpy())
    text_start = np.repeat(unit_offsets[:-1], np.diff(run_offsets))
    first, end = (
        text_start + flat_runs.field(name).to_numpy() for name in ("first", "end")
    )

    keep_mask = np.ones(len(flat_units), bool)
    keep_mask[concat_ranges(first, end - first)] = False
    retained_units = to_list_array(
        flat_units.filter(keep_mask), lengths_to_offsets(keep_mask)[unit_offsets]
    )
    char_offsets = lengths_to_offsets(
        pc.utf8_length(flat_units).fill_null(0).to_numpy()
    )
    lengths = char_offsets[end] - char_offsets[first]
    spans = to_struct_array(
        start=char_offsets[first] - char_offsets[text_start], length=lengths
    )
    return to_struct_array(
        kept_text=pc.binary_join(retained_units, ""),
        removed_spans=to_list_array(spans, run_offsets),
        n_removed=run_sums(lengths, run_offsets),
    )
