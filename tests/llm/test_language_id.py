"""Test the CRF against exhaustive enumeration, and language identification on held-out texts."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimfold.llm import crf
from claimfold.llm.language_id import fit_language_model, is_identified
from claimfold.llm.sampling import SampleLimit, sample_texts, text_summary_columns
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    check_passthrough_and_collect,
    generate_text,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 60, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 15)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "", "bb"),
        (2, generate_text(2, 500, "cc"), None),
        rows[0],
        rows[0],
    ]
    return fit_language_model(
        spark.createDataFrame(rows + edge_case_rows, SCHEMA).coalesce(2)
    )


@pytest.mark.parametrize("lane_length", [1, 3, 128])
def test_forward_backward_matches_exhaustive_enumeration(monkeypatch, lane_length):
    monkeypatch.setattr(crf, "_LANE_LENGTH", lane_length)
    rng = np.random.default_rng(0)
    bounds = [0, 1, 7, 9, 14]
    scores = rng.normal(size=(3, 14))
    transitions = 3 * rng.normal(size=(3, 3))
    marginals = np.zeros((3, 14))
    counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        weights = np.exp(
            scores[paths, positions].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, positions] += probability
            np.add.at(counts, (path[:-1], path[1:]), probability)
    actual = crf.forward_backward(scores, transitions, np.isin(np.arange(14), bounds))
    np.testing.assert_allclose(actual.marginals, marginals)
    np.testing.assert_allclose(actual.transitions, counts)


def test_predicts_language_of_held_out_texts(model, documents):
    languages = list(SYLLABLES) * 20
    texts = {
        i: generate_text(f"new {i}", 5 + i, lang) for i, lang in enumerate(languages)
    }
    rows = model.transform(documents(texts)).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == languages
    assert all(0.9 < row.score <= 1 for row in rows)


def test_detects_language_spans_and_rejects_mixed_text(model, documents):
    parts = [
        generate_text("mixed", 30 + i, lang) + " " for i, lang in enumerate(SYLLABLES)
    ]
    row = (
        model.transform(documents({1: "".join(parts)}))
        .withColumn("ok", is_identified())
        .first()
    )
    assert [span.lang for span in row.lang_spans] == list(SYLLABLES)
    for span, part in zip(row.lang_spans, parts):
        assert (
            abs(span.start - row.text.index(part)) < 15
            and abs(span.length - len(part)) < 30
        )
    assert row.score == pytest.approx(1 / 3, abs=0.05) and not row.ok


def test_scores_long_text_without_truncation(model, documents):
    text = generate_text(1, 60_000, "aa") + " " + generate_text(2, 140_000, "bb")
    row = model.transform(documents({1: text})).drop("text").first()
    assert (row.lang_pred, round(row.score, 2)) == ("bb", 0.7)


def test_handles_edge_cases_and_conflicting_columns(model, documents):
    docs = documents(
        [*enumerate(EDGE_CASE_TEXTS), (None, "kalo"), (4, "x"), (20, "a" * 100_000)]
    )
    rows = check_passthrough_and_collect(
        model.transform(add_conflicting_columns(docs, "score", "lang_pred"))
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])
    assert model.transform(documents({1: None})).first().lang_pred == "und"
    assert model.transform(documents({})).collect() == []


def test_predicts_undetermined_without_training_data(spark, documents):
    untrained = fit_language_model(spark.createDataFrame([], SCHEMA).coalesce(1))
    row = untrained.transform(documents({1: "some words"})).first()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_sampling_respects_limits_and_deduplicates(spark):
    text = F.expr(
        "IF(id % 3 = 0, 'copy', repeat(string(id), IF(id < 900, 1, 10)))"
    ).alias("text")
    docs = spark.range(1000, numPartitions=2).select(
        text, F.expr("int(id >= 900) AS label")
    )
    limit = SampleLimit(documents=20, n_bytes=100)
    sample = sample_texts(
        docs, docs.select("label", *text_summary_columns()), limit
    ).toPandas()
    sizes = sample.groupby("label").text.agg(
        ["nunique", "size", lambda texts: texts.str.len().sum()]
    )
    assert sizes.values[0, :2].tolist() == [20, 20] and 70 < sizes.values[1, 2] <= 100
