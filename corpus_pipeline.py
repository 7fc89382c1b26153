"""From raw documents to the token ids of a clean, deduplicated training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the previous stage's full output. Outputs are written to Parquet and read back to truncate lineage
between stages. Every stage except the last preserves the document columns.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfold.llm.byte_bpe import encode_texts
from claimfold.llm.decontamination import detect_contamination
from claimfold.llm.documents import DOC_ID, TEXT, text_or_empty
from claimfold.llm.jaccard_join import group_near_duplicates
from claimfold.llm.language_id import fit_language_model, is_identified
from claimfold.llm.line_dedup import remove_repeated_units
from claimfold.llm.queries import RANK_FILE
from claimfold.llm.tokenizing import resolve_tokenizer_path
from claimfold.session import build_session
from claimfold.sources.tables import read_table, repartition_if_small
from claimfold.storage import join_path, new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang`` and drop texts where no language has half the words.

    Null texts and texts without letters are also dropped. A null ``lang`` only excludes a row from
    training; if all are null, the model is untrained and every text containing a letter is kept.
    """
    model = fit_language_model(repartition_if_small(docs, DOC_ID))
    keep_condition = is_identified() if model.is_trained else F.size("lang_spans") > 0
    return _filter_and_unnest(model.transform(_nest_document(docs)), keep_condition)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates.

    Texts without words and rows without an id are not grouped and are kept. Exact duplicates
    are reduced to one row.
    """
    grouped = group_near_duplicates(_nest_document(docs))
    duplicate_ids = grouped.filter(F.col("component_id") != F.col(DOC_ID)).select(
        DOC_ID
    )
    canonical_docs = (
        _nest_document(docs).drop(TEXT).join(duplicate_ids, DOC_ID, "left_anti")
    )
    with_digest = canonical_docs.withColumn("digest", F.xxhash64(f"document.{TEXT}"))
    return with_digest.dropDuplicates([DOC_ID, "digest"]).select("document.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages and drop documents that become empty as a result.

    ``n_chars`` is recomputed for shortened texts. Null and empty input texts are left unchanged.
    """
    has_removals = F.col("n_removed") > 0
    document = F.col("document").withField(TEXT, F.col("kept_text"))
    if "n_chars" in docs.columns:
        new_length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(has_removals, new_length).otherwise(F.col("document.n_chars"))
        document = document.withField("n_chars", n_chars)
    deduplicated = remove_repeated_units(_nest_document(docs)).withColumn(
        "document", document
    )
    return _filter_and_unnest(deduplicated, ~has_removals | (F.col("kept_text") != ""))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null texts are kept."""
    flagged = detect_contamination(
        _nest_document(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _filter_and_unnest(flagged, ~F.col("contaminated"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to its text. Null texts have no tokens."""
    encoded = encode_texts(
        _nest_document(docs), resolve_tokenizer_path(RANK_FILE), with_decoded=True
    )
    round_trip = F.col("decoded") == text_or_empty().cast("binary")
    return encoded.select(
        DOC_ID, "token_ids", "n_tokens", round_trip.alias("round_trip")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to ``<output_dir>/<stage name>``, which must not already exist.
    ``output_dir`` defaults to a new path under the cluster's shared directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = join_path(output_dir, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def _nest_document(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct so that output columns cannot overwrite its fields."""
    return repartition_if_small(docs, DOC_ID).select(
        DOC_ID, TEXT, F.struct("*").alias("document")
    )


def _filter_and_unnest(nested_docs: DataFrame, condition: Column) -> DataFrame:
    return nested_docs.filter(condition).select("document.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
