"""Test the predefined text queries and the pipeline on a Parquet dataset and synthetic rows."""

import re
import zlib

import pandas as pd
import pytest

import corpus_pipeline
from claimfold.llm import queries
from claimfold.llm.tokenizing import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    check_passthrough_and_collect,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def table(medium_dir):
    return lambda name: pd.read_parquet(f"{medium_dir}/{name}.parquet").pipe(
        lambda df: df.set_index(df.columns[0]).sort_index()
    )


@pytest.fixture(scope="module")
def texts(table) -> dict[int, str]:
    return table("documents").text.to_dict()


@pytest.fixture(scope="module")
def result(spark, medium_dir, texts):
    def run_query(query) -> pd.DataFrame:
        df = (
            query(spark, medium_dir)
            .toArrow()
            .to_pandas()
            .set_index("doc_id")
            .sort_index()
        )
        assert df.index.tolist() == list(texts)
        return df

    return run_query


@pytest.fixture(scope="module")
def library():
    return brute_force.load_tiktoken_encoding(resolve_tokenizer_path(queries.RANK_FILE))


def test_language_id(result, table):
    df = result(queries.language_id)
    assert df.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in df.index
    ]
    assert (df.lang_pred == table("documents").lang)[df.held_out].mean() > 0.98


def test_toxicity(result, table):
    df = result(queries.toxicity)
    assert df.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in df.index
    ]
    labelled_df = df[df.held_out].join(table("labels"), how="inner")
    positive_rates = labelled_df.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.85


def test_quality_rules(result, table, texts):
    df = result(queries.quality_rules)
    expected_counts = pd.DataFrame(
        map(brute_force.quality_counts, texts.values()), df.index
    )
    assert df[expected_counts.columns].equals(expected_counts)
    base_failed = (df.n_words < 20) | (100 * df.n_repeat_words > 30 * df.n_words)
    assert df.base_failed.equals(base_failed) and not df.kept[base_failed].any()
    pass_rates = (
        df[~base_failed]
        .join(table("labels"), how="inner")
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.99


def test_suffix_array_dedup(result, texts):
    expected = brute_force.deduplicate_substrings(texts, 100).values()
    actual = result(queries.suffix_array_dedup)[
        ["kept_sha256", "n_spans"]
    ].values.tolist()
    assert actual == [
        [brute_force.sha256(kept_bytes), len(spans)] for kept_bytes, spans in expected
    ]


def test_ngram_jaccard_join(result, texts):
    actual = result(queries.ngram_jaccard_join).apply(tuple, axis=1).to_dict()
    assert actual == brute_force.find_near_duplicates(texts)


def test_substring_dedup(result, texts):
    for row in result(queries.substring_dedup).itertuples():
        text = texts[row.Index]
        for span in reversed(row.removed_spans):
            text = text[: span["start"]] + text[span["start"] + span["length"] :]
        assert text == row.text


def test_benchmark_decontamination(result, table, texts):
    def normalize_text(text: str) -> str:
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    items = table("benchmark").text.map(normalize_text).to_dict()
    expected = [
        [item_id for item_id in items if items[item_id] in text]
        for text in map(normalize_text, texts.values())
    ]
    assert (
        list(map(list, result(queries.benchmark_decontamination).item_ids)) == expected
    )


def test_token_counts_and_round_trip(result, texts, library):
    expected_ids = library.encode_ordinary_batch(list(texts.values()))
    encoded_df = result(queries.byte_bpe_round_trip)
    assert result(queries.token_counts).n_tokens.tolist() == list(
        map(len, expected_ids)
    )
    assert encoded_df.ids_sha256.tolist() == [
        brute_force.sha256(" ".join(map(str, token_ids))) for token_ids in expected_ids
    ]
    assert encoded_df.decoded_sha256.tolist() == list(
        map(brute_force.sha256, texts.values())
    )


def write_folder(spark, data_dir, rows, benchmark_item: str) -> str:
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(1)
    docs = add_conflicting_columns(
        docs.selectExpr("*", "bigint(length(text)) n_chars"), "score", "document"
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    pd.DataFrame({"item_id": [1], "text": [benchmark_item]}).to_parquet(
        data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, library):
    passage = generate_text("passage", 56)
    benchmark_item = generate_text("item", 14)
    clean_texts = {i: generate_text(i, 100, ["aa", "bb"][i % 2]) for i in range(40)}
    clean_texts |= {
        40: generate_text(40, 50_000),
        42: f"{generate_text(42, 80)} {passage}",
    }
    dirty_texts = {
        100: clean_texts[0],
        102: apply_random_edits(clean_texts[2], 1, 0),
        104: f"{generate_text(104, 80)} {passage}",
        106: f"{generate_text(106, 80)} {benchmark_item}",
        108: passage,
    }
    rows = [
        (doc_id, text, ["aa", "bb"][doc_id % 2])
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    rows += [
        (doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS[:4], 200)
    ]
    rows += [rows[1], (None, generate_text("no id", 50), None)]
    output_dir = tmp_path / "output"
    encoded_df = corpus_pipeline.run(
        spark, write_folder(spark, tmp_path, rows, benchmark_item), str(output_dir)
    )

    remaining_ids = {row[0] for row in rows}
    dropped_ids_by_stage = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_rows = check_passthrough_and_collect(
            spark.read.parquet(str(output_dir / name))
        )
        assert all(
            (row.n_chars, row.score) == (len(row.text), "score") for row in stage_rows
        )
        dropped_ids_by_stage.append(remaining_ids - {row.doc_id for row in stage_rows})
        remaining_ids -= dropped_ids_by_stage[-1]
    assert dropped_ids_by_stage == [{200, 201, 202, 203}, {100, 102}, {108}, {106}]
    decoded = {
        row.doc_id: library.decode(row.token_ids) for row in encoded_df.collect()
    }
    assert decoded == clean_texts | {
        104: f"{generate_text(104, 80)} ",
        None: generate_text("no id", 50),
    }
    assert encoded_df.where("round_trip").count() == len(decoded)


def test_pipeline_handles_empty_input(spark, tmp_path):
    data_dir = write_folder(spark, tmp_path, [], generate_text(1, 20))
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_language_stage_keeps_texts_with_letters_when_all_labels_are_null(
    spark, documents
):
    docs = documents({1: "some words", 2: "123"}).selectExpr(
        "*", "string(NULL) AS lang"
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, "").collect() == [
        docs.first()
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[1:]).values())
def test_downstream_stages_keep_texts_without_words(spark, documents, small_dir, stage):
    assert stage(
        spark, documents(list(enumerate(EDGE_CASE_TEXTS))), small_dir
    ).count() == len(EDGE_CASE_TEXTS)
