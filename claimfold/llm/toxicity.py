"""Toxicity scoring with noisy-OR multiple-instance learning (Maron and Lozano-Pérez, 1998).

A document is a bag of sentences, and is toxic if any of them is. A logistic model scores each
sentence from its words and their affixes; the document's score is ``1 - prod(1 - p)``. It is
trained on document-level labels only, but also identifies the toxic sentences.

Training uses a bounded sample. Spark counts the sample's features, selects those most associated
with toxic documents and reduces each document to the few sentences with a selected feature. Only
these are collected to the driver for the optimiser.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfold.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_run_boundaries,
    to_struct_array,
)
from claimfold.llm.batches import map_text_batches, with_text_fields
from claimfold.llm.documents import DOC_ID, TEXT
from claimfold.llm.sampling import (
    LABEL,
    SampleLimit,
    sample_texts,
    text_summary_columns,
)
from claimfold.llm.words import SparseFeatures, TokenizedTexts, hash_subword_features
from claimfold.storage import materialize

DEFAULT_SAMPLE = SampleLimit(documents=3000, n_bytes=12 * 2**20)

_AFFIX_SIZES = range(4, 10)
# Cap feature counts per document: repetition beyond a few occurrences adds little signal.
_MAX_COUNT_PER_TEXT = 4
_MIN_TOXIC_TEXTS = 2
_MIN_LOG_LIKELIHOOD_RATIO = 8.0
_COUNTING_BATCH_BYTES = 2**20

_N_STEPS = 400
_LEARNING_RATE = 0.1
_L1_PENALTY = 0.02
_L2_PENALTY = 0.002
# Dropout keeps one toxic sentence from explaining away the others in the same document.
_SENTENCE_DROPOUT = 0.5
_INITIAL_BIAS = -7.0
_BIAS_RANGE = -16.0, 16.0

_RESULT_SCHEMA = """
    score double, predicted int,
    toxic_sentences array<struct<start: long, length: long, score: double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model: sorted feature hashes, their weights and a log-odds bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def transform(
        self, docs: DataFrame, threshold: float = 0.7, sentence_threshold: float = 0.5
    ) -> DataFrame:
        """Add ``score``, ``predicted`` (1 if ``score >= threshold``) and ``toxic_sentences``.

        Sentences that score at least ``sentence_threshold`` are reported by zero-based ``start``
        and ``length`` in code points. Only the text column is read. A text that is null or has no
        words has no sentences and scores 0.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_texts(texts: pa.Array) -> pa.Array:
            words = TokenizedTexts(texts)
            sentence_offsets = words.sentence_offsets()
            margins = broadcast_model.value.sentence_margins(words, sentence_offsets)
            text_offsets = np.searchsorted(sentence_offsets, words.offsets)
            scores = -np.expm1(
                -_compute_bag_hazards(
                    margins, lengths_to_run_ids(np.diff(text_offsets)), len(texts)
                )
            )
            toxic_ids = np.flatnonzero(_sigmoid(margins) >= sentence_threshold)
            start, length = words.locate(
                sentence_offsets[toxic_ids], sentence_offsets[toxic_ids + 1]
            )
            sentences = to_struct_array(
                start=start, length=length, score=_sigmoid(margins[toxic_ids])
            )
            return to_struct_array(
                score=scores,
                predicted=(scores >= threshold).astype(np.int32),
                toxic_sentences=to_list_array(
                    sentences, np.searchsorted(toxic_ids, text_offsets)
                ),
            )

        return with_text_fields(docs, score_texts, _RESULT_SCHEMA)

    def sentence_margins(
        self, words: TokenizedTexts, sentence_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log odds of each sentence."""
        matches = _extract_sentence_features(
            words, sentence_offsets, self.features, self.weights
        )
        return self.bias + np.bincount(
            matches.owners, self.weights[matches.values], len(sentence_offsets) - 1
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample: SampleLimit = DEFAULT_SAMPLE,
    max_features: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in column ``label`` of ``labels``.

    ``sample`` limits the documents per class. Other label values and unknown ids are ignored;
    duplicate labels count once. Without any toxic examples, every text scores near 0.
    """
    doc_labels = labels.select(DOC_ID, F.col(label).try_cast("int").alias(LABEL))
    candidates = docs.select(DOC_ID, *text_summary_columns()).join(
        doc_labels.filter("label IN (0, 1)"), DOC_ID
    )
    n_tasks = docs.sparkSession.sparkContext.defaultParallelism
    sample_df = materialize(
        sample_texts(docs, candidates, sample).repartition(n_tasks, TEXT)
    )
    features, llr_scores = _select_features(sample_df, max_features)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), _BIAS_RANGE[0])
    parameters = _fit_noisy_or(
        _build_bags(sample_df, features, llr_scores),
        llr_scores,
        np.random.default_rng(seed),
    )
    is_active = parameters[:-1] > 0
    return ToxicityModel(
        features[is_active], parameters[:-1][is_active], float(parameters[-1])
    )


class TrainingBags(NamedTuple):
    """Training documents as bags of sentences. Featureless sentences are stored only as counts."""

    is_toxic: np.ndarray
    weights: np.ndarray
    n_plain: np.ndarray
    bag_of_sentence: np.ndarray
    features: SparseFeatures


def compute_bag_gradient(
    bags: TrainingBags, parameters: np.ndarray, keep_mask: np.ndarray
) -> np.ndarray:
    """Return the gradient of the bags' log loss with respect to the weights, then the bias."""
    sentence_ids, feature_ids = bags.features
    bias, n_bags = parameters[-1], len(bags.weights)
    margins = bias + np.bincount(sentence_ids, parameters[feature_ids], len(keep_mask))
    margins = np.where(keep_mask, margins, bias)
    hazards = _compute_bag_hazards(
        margins, bags.bag_of_sentence, n_bags
    ) + bags.n_plain * np.logaddexp(0, bias)
    hazard_grad = bags.weights * np.where(
        bags.is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0
    )
    margin_grad = hazard_grad[bags.bag_of_sentence] * _sigmoid(margins)
    gradient = np.bincount(
        feature_ids, (margin_grad * keep_mask)[sentence_ids], len(parameters)
    )
    gradient[-1] = margin_grad.sum() + hazard_grad @ bags.n_plain * _sigmoid(bias)
    return gradient


def _fit_noisy_or(
    bags: TrainingBags, llr_scores: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Minimise the penalised loss with Adam (Kingma and Ba, 2015), keeping weights non-negative.

    Features with a lower log-likelihood ratio get a larger L1 penalty (adaptive lasso; Zou, 2006).
    """
    parameters = np.append(np.zeros(len(llr_scores)), _INITIAL_BIAS)
    l1_penalties = _L1_PENALTY * (llr_scores.max() / llr_scores) ** 2
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _N_STEPS + 1):
        keep_mask = rng.random(len(bags.bag_of_sentence)) >= _SENTENCE_DROPOUT
        gradient = compute_bag_gradient(bags, parameters, keep_mask)
        gradient[:-1] += l1_penalties + _L2_PENALTY * parameters[:-1]
        # Dropout can leave toxic documents featureless, so compute the bias gradient without it.
        gradient[-1] = compute_bag_gradient(bags, parameters, np.ones_like(keep_mask))[
            -1
        ]
        first_moment += (gradient - first_moment) / min(step, 10)
        second_moment += (gradient**2 - second_moment) / min(step, 20)
        parameters -= _LEARNING_RATE * first_moment / (np.sqrt(second_moment) + 1e-9)
        parameters[:-1] = parameters[:-1].clip(min=0)
        parameters[-1] = parameters[-1].clip(*_BIAS_RANGE)
    return parameters


def _select_features(
    sample_df: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most over-represented in toxic texts, sorted by hash, and their scores.

    The score is the log-likelihood ratio (LLR) of Dunning (1993).
    """

    def count_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch[TEXT])
        subwords = hash_subword_features(words.forms, (), _AFFIX_SIZES)
        hashes, feature_ids = np.unique(subwords.values, return_inverse=True)
        word_features = _expand_word_features(
            words, SparseFeatures(subwords.owners, feature_ids)
        )
        text_ids = lengths_to_run_ids(np.diff(words.offsets))[word_features.owners]
        pair_keys, counts = np.unique(
            word_features.values * len(batch) + text_ids, return_counts=True
        )
        is_toxic = batch[LABEL].to_numpy()[pair_keys % len(batch)]
        counts = counts.clip(max=_MAX_COUNT_PER_TEXT)
        columns = {
            "toxic": counts * is_toxic,
            "clean": counts * (1 - is_toxic),
            "texts": is_toxic,
        }
        sums = {
            name: np.bincount(pair_keys // len(batch), values, len(hashes)).astype(
                np.int64
            )
            for name, values in columns.items()
        }
        return pa.record_batch({"feature": hashes.view(np.int64), **sums})

    bytes_by_label = dict(
        sample_df.groupBy(LABEL).agg(F.sum(F.octet_length(TEXT))).collect()
    )
    toxic_share = (bytes_by_label.get(1, 0) + 1) / (sum(bytes_by_label.values()) + 2)
    schema = "feature long, toxic long, clean long, texts long"
    counts = (
        map_text_batches(sample_df, count_features, schema, _COUNTING_BATCH_BYTES)
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "clean", "texts")))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    llr = sum(
        count * F.log(F.greatest(count, F.lit(1)) / (toxic + clean) / share)
        for count, share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    top_features = (
        counts.filter(
            (F.col("texts") >= _MIN_TOXIC_TEXTS)
            & (toxic > (toxic + clean) * toxic_share)
        )
        .select("feature", llr.alias("evidence"))
        .filter(F.col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    features = top_features["feature"].to_numpy().view(np.uint64)
    order = features.argsort()
    return features[order], top_features["evidence"].to_numpy()[order]


def _build_bags(
    sample_df: DataFrame, features: np.ndarray, llr_scores: np.ndarray
) -> TrainingBags:
    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch[TEXT])
        sentence_offsets = words.sentence_offsets()
        matches = _extract_sentence_features(
            words, sentence_offsets, features, llr_scores
        )
        text_offsets = np.searchsorted(sentence_offsets, words.offsets)
        offsets = np.searchsorted(matches.owners, text_offsets)
        return (
            batch.drop_columns(TEXT)
            .append_column("n_sentences", pa.array(np.diff(text_offsets)))
            .append_column("sentences", to_list_array(matches.owners, offsets))
            .append_column("features", to_list_array(matches.values, offsets))
        )

    schema = """label int, weight double, draw long,
                n_sentences long, sentences array<long>, features array<long>"""
    rows = sample_df.select(
        LABEL, "weight", F.xxhash64(TEXT, LABEL).alias("draw"), TEXT
    )
    bags = (
        map_text_batches(rows, featurize_batch, schema)
        .filter("n_sentences > 0")
        .toArrow()
        .sort_by("draw")
    )
    sentence_ids, feature_ids = (
        bags[name].combine_chunks() for name in ("sentences", "features")
    )
    bag_ids = sentence_ids.value_parent_indices().to_numpy()
    run_boundaries = find_run_boundaries(bag_ids, sentence_ids.flatten().to_numpy())
    bag_of_sentence = bag_ids[run_boundaries[:-1]]
    return TrainingBags(
        is_toxic=bags[LABEL].to_numpy() == 1,
        weights=bags["weight"].to_numpy() / bags["weight"].to_numpy().min(),
        n_plain=bags["n_sentences"].to_numpy()
        - np.bincount(bag_of_sentence, minlength=len(bags)),
        bag_of_sentence=bag_of_sentence,
        features=SparseFeatures(
            lengths_to_run_ids(np.diff(run_boundaries)),
            feature_ids.flatten().to_numpy(),
        ),
    )


def _extract_sentence_features(
    words: TokenizedTexts,
    sentence_offsets: np.ndarray,
    features: np.ndarray,
    feature_scores: np.ndarray,
) -> SparseFeatures:
    """Return the sentence index and the index into ``features`` for each word with a match.

    Each word contributes only its highest-scoring feature. Otherwise a stem would share its weight
    with the suffixes seen in training, and score too low with an unseen suffix.
    """
    subwords = hash_subword_features(words.forms, (), _AFFIX_SIZES)
    feature_ids = np.searchsorted(features, subwords.values)
    matches = np.flatnonzero(
        np.append(features, np.uint64(0))[feature_ids] == subwords.values
    )
    matches = matches[
        np.lexsort((-feature_scores[feature_ids[matches]], subwords.owners[matches]))
    ]
    best_matches = matches[find_run_boundaries(subwords.owners[matches])[:-1]]
    word_features = _expand_word_features(
        words, SparseFeatures(subwords.owners[best_matches], feature_ids[best_matches])
    )
    return SparseFeatures(
        lengths_to_run_ids(np.diff(sentence_offsets))[word_features.owners],
        word_features.values,
    )


def _expand_word_features(
    words: TokenizedTexts, form_features: SparseFeatures
) -> SparseFeatures:
    """Expand the features of each distinct word form to all of its occurrences."""
    counts_per_form = np.bincount(form_features.owners, minlength=len(words.forms))
    values_by_form = form_features.values[form_features.owners.argsort(kind="stable")]
    counts_per_word = counts_per_form[words.codes]
    indices = concat_ranges(
        lengths_to_offsets(counts_per_form)[words.codes], counts_per_word
    )
    return SparseFeatures(lengths_to_run_ids(counts_per_word), values_by_form[indices])


def _compute_bag_hazards(
    margins: np.ndarray, bag_ids: np.ndarray, n_bags: int
) -> np.ndarray:
    """Return, per bag, the negative log probability that none of its sentences is toxic."""
    return np.bincount(bag_ids, np.logaddexp(0, margins), n_bags).astype(float)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
