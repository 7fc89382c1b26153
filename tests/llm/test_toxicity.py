"""Tests for the toxicity model: a numerical noisy-OR gradient check and held-out accuracy."""

import random

import numpy as np
import pytest

from claimfold.llm.toxicity import (
    TrainingBags,
    compute_bag_gradient,
    fit_toxicity_model,
)
from claimfold.llm.words import SparseFeatures
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    check_passthrough_and_collect,
    generate_text,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic insults for testing: two stems, each with several suffixes.
INSULTS = [
    stem + suffix
    for stem in ("grobz", "snarf")
    for suffix in ("", "er", "ig", "ulo", "ka")
]


def generate_toxic_text(seed: object, insults: list[str], n_insults: int = 3) -> str:
    rng = random.Random(str(seed))
    words = generate_text(seed, 120).split(" ")
    for _ in range(n_insults):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark, documents):
    texts = {
        i: generate_toxic_text(i, INSULTS) if i % 5 == 0 else generate_text(i, 120)
        for i in range(200)
    }
    labels = [(i, int(i % 5 == 0)) for i in texts]
    edge_case_labels = [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
        (300, 1),
        (301, 0),
    ]
    docs = documents([*texts.items(), (0, texts[0]), (300, None), (301, "")])
    return fit_toxicity_model(
        docs, spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA).coalesce(1)
    )


def test_noisy_or_gradient_matches_finite_differences():
    sentences = [[[0, 1], [1], []], [[2], [], []], [[], []], [[0], [0, 2]]]
    is_toxic = np.array([True, False, True, False])
    weights = np.array([1, 2, 1, 3])
    features = SparseFeatures(
        np.array([0, 0, 1, 2, 3, 4, 4]), np.array([0, 1, 1, 2, 0, 0, 2])
    )
    bags = TrainingBags(
        is_toxic, weights, np.array([1, 2, 2, 0]), np.array([0, 0, 1, 3, 3]), features
    )

    def compute_loss(params: np.ndarray) -> float:
        clean_probs = [
            np.prod(
                [
                    1 / (1 + np.exp(params[feature_ids].sum() + params[-1]))
                    for feature_ids in bag
                ]
            )
            for bag in sentences
        ]
        return -weights @ np.log(
            np.where(is_toxic, 1 - np.array(clean_probs), clean_probs)
        )

    params = np.array([0.5, 2.0, 1.0, -2.0])
    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    np.testing.assert_allclose(
        compute_bag_gradient(bags, params, np.ones(5, bool)),
        numerical_gradient,
        rtol=1e-6,
    )


def test_classifies_held_out_documents(model, documents):
    texts = {
        i: generate_toxic_text(-i, INSULTS) if i % 2 else generate_text(-i, 40 * i)
        for i in range(1, 61)
    }
    for row in model.transform(documents(texts)).collect():
        assert row.predicted == row.doc_id % 2 == (row.score >= 0.7)


def test_locates_toxic_sentence_at_end_of_long_text(model, documents):
    clean_text = generate_text("long", 100_000, "cc")
    toxic_sentence = "Kalo GROBZANTES mi!\n"
    scored_df = model.transform(
        documents(
            {1: clean_text, 2: f"{clean_text} {toxic_sentence}{generate_text(1, 9)}"}
        )
    )
    clean_row, toxic_row = scored_df.orderBy("doc_id").collect()
    assert (clean_row.predicted, clean_row.toxic_sentences, toxic_row.predicted) == (
        0,
        [],
        1,
    )
    assert [
        toxic_row.text[start : start + length]
        for start, length, _ in toxic_row.toxic_sentences
    ] == [toxic_sentence]


def test_transform_handles_edge_cases_and_conflicting_columns(model, documents):
    docs = documents([*enumerate(EDGE_CASE_TEXTS), (None, "kalo"), (4, "x")])
    rows = check_passthrough_and_collect(
        model.transform(add_conflicting_columns(docs, "score"))
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert all(0 <= row.score < 0.1 and row.predicted == 0 for row in rows)
    assert model.transform(documents({1: None})).first().score == 0
    assert model.transform(documents({})).collect() == []


def test_model_fitted_without_labels_scores_near_zero(spark, documents):
    docs = documents({1: generate_toxic_text(1, INSULTS)})
    untrained_model = fit_toxicity_model(
        docs, spark.createDataFrame([], LABEL_SCHEMA).coalesce(1)
    )
    assert untrained_model.transform(docs).first().score < 0.001
