"""Predefined queries that apply each operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfold.llm.byte_bpe import encode_texts
from claimfold.llm.decontamination import detect_contamination
from claimfold.llm.documents import DOC_ID, TEXT
from claimfold.llm.jaccard_join import group_near_duplicates
from claimfold.llm.language_id import fit_language_model
from claimfold.llm.line_dedup import remove_repeated_units
from claimfold.llm.quality_rules import apply_quality_rules
from claimfold.llm.suffix_dedup import remove_repeated_strings
from claimfold.llm.token_counts import count_tokens
from claimfold.llm.tokenizing import resolve_tokenizer_path
from claimfold.llm.toxicity import fit_toxicity_model
from claimfold.sources.tables import read_table, repartition_if_small

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is small."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), DOC_ID)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = documents(spark, data_dir).withColumn("held_out", _assign_fold(5) == 0)
    predictions_df = fit_language_model(docs.filter("NOT held_out")).transform(docs)
    return predictions_df.select(DOC_ID, "held_out", "lang_pred", "score", "lang_spans")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings and return per-document statistics and checksums."""
    return remove_repeated_strings(documents(spark, data_dir)).select(
        DOC_ID,
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates."""
    components_df = group_near_duplicates(documents(spark, data_dir))
    return components_df.select(DOC_ID, "n_shingles", "component_id")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents with more than 1,024."""
    counts_df = count_tokens(
        documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    return counts_df.select(DOC_ID, "n_bytes", "n_tokens", "over_limit")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    contamination_df = detect_contamination(
        documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(DOC_ID, "contaminated", "item_ids", "similarity")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(RANK_FILE, tokenizer_dir)
    ids_string = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encode_texts(
        documents(spark, data_dir), ranks_path, with_decoded=True
    ).select(
        DOC_ID,
        "n_tokens",
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    held_out = _assign_fold(3) == 1
    docs = documents(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels")
    scored_df = fit_toxicity_model(docs, labels_df.filter(~held_out)).transform(docs)
    return scored_df.select(
        DOC_ID, held_out.alias("held_out"), "score", "predicted", "toxic_sentences"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages and return each document's remaining text and removed spans."""
    deduplicated_df = remove_repeated_units(documents(spark, data_dir))
    return deduplicated_df.select(
        DOC_ID, F.col("kept_text").alias(TEXT), "n_removed", "removed_spans"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default quality rules. ``base_failed`` covers word count and word repetition."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["words", "repeated_word_share"])
    )
    return apply_quality_rules(documents(spark, data_dir)).select(
        DOC_ID,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col(DOC_ID).cast("string")) % n_folds
