"""Word-level language identification with a conditional random field (King and Abney, 2013).

A word's features are its character n-grams, its affixes, and its frequency in each language's
lexicon. Learned transition scores add context from neighbouring words and allow a text to switch
language at any word.

The lexicons are aggregated in Spark over all training documents, while the weights are fitted on
a bounded sample. Documents have only one label each, so random runs of their words are
concatenated into synthetic code-switched sequences with word-level labels.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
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
from claimfold.llm.crf import forward_backward
from claimfold.llm.documents import TEXT, text_or_empty
from claimfold.llm.sampling import (
    LABEL,
    SampleLimit,
    sample_texts,
    text_summary_columns,
)
from claimfold.llm.words import SparseFeatures, TokenizedTexts, hash_subword_features
from claimfold.storage import materialize

UNDETERMINED = "und"
DEFAULT_SAMPLE = SampleLimit(documents=200, n_bytes=2**20)

_GRAM_SIZES = range(1, 4)
_AFFIX_SIZES = range(4, 6)
_FEATURE_BITS = 18

# Minimum relative frequency of a lexicon word, which caps each language at 20,000 entries.
_LEXICON_SHARE = 5e-5
_LEXICON_MIN_COUNT = 3
# Each band covers one order of magnitude of relative frequency.
_N_BANDS = 5

_MEAN_RUN_WORDS = 16
_RUNS_PER_SEQUENCE = 3
_WORDS_PER_STEP = 4096
_N_STEPS = 80
_LEARNING_RATE = 0.1

_RESULT_SCHEMA = """
    lang_pred string, score double,
    lang_spans array<struct<start: long, length: long, lang: string>>"""


@dataclass(frozen=True)
class Lexicon:
    """Frequent words and their frequency band per language (-1 if absent)."""

    words: pa.Array
    bands: np.ndarray

    def features(self, forms: pa.Array) -> SparseFeatures:
        """Return one (language, band) feature for each lexicon entry matching a word form."""
        indices = pc.index_in(forms, self.words).fill_null(-1).to_numpy()
        matched = np.flatnonzero(indices >= 0)
        bands = self.bands[indices[matched]]
        rows, languages = np.nonzero(bands >= 0)
        return SparseFeatures(
            matched[rows], languages * _N_BANDS + bands[rows, languages]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. Its size depends on the number of languages, not on the corpus size."""

    languages: Sequence[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @property
    def is_trained(self) -> bool:
        """Whether the model was fitted on at least one language."""
        return self.languages != [UNDETERMINED]

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``lang_spans``, using only the text column.

        The prediction is the language with the highest expected fraction of words, with ties
        broken alphabetically, and the score is that fraction. Spans are runs of words in the same
        language, given as a zero-based ``start`` and a ``length`` in code points. Null texts and
        texts without letters get ``und`` with score 0, as do all texts if the model is untrained.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        return with_text_fields(
            docs, lambda texts: model.value.predict(texts), _RESULT_SCHEMA
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language, score and spans for each text in a batch."""
        words = TokenizedTexts(texts)
        scores = self.form_scores(self.features(words.forms), len(words.forms))[
            :, words.codes
        ]
        marginals = forward_backward(
            scores, self.transitions, words.text_starts()
        ).marginals
        n_words = np.diff(words.offsets)
        text_ids = lengths_to_run_ids(n_words)
        fractions = _sum_by_group(text_ids, marginals, len(texts)) / np.maximum(
            n_words, 1
        )

        names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=0)
        bounds = find_run_boundaries(text_ids, labels)
        start, length = words.locate(bounds[:-1], bounds[1:])
        spans = to_struct_array(
            start=start, length=length, lang=names.take(labels[bounds[:-1]])
        )
        return to_struct_array(
            lang_pred=names.take(
                np.where(n_words, fractions.argmax(axis=0), len(self.languages))
            ),
            score=fractions.max(axis=0).clip(0, 1) * self.is_trained,
            lang_spans=to_list_array(spans, np.searchsorted(bounds, words.offsets)),
        )

    def features(self, forms: pa.Array) -> SparseFeatures:
        """Return the features of distinct word forms as column indices into the weight matrix."""
        subword_features = hash_subword_features(forms, _GRAM_SIZES, _AFFIX_SIZES)
        lexicon_features = self.lexicon.features(forms)
        buckets = (subword_features.values >> (64 - _FEATURE_BITS)).astype(np.int64)
        columns = np.concatenate([buckets, 2**_FEATURE_BITS + lexicon_features.values])
        return SparseFeatures(
            np.concatenate([subword_features.owners, lexicon_features.owners]), columns
        )

    def form_scores(self, features: SparseFeatures, n_forms: int) -> np.ndarray:
        """Return the emission score for each language and distinct word form."""
        return _sum_by_group(
            features.owners, (row[features.values] for row in self.weights), n_forms
        )


def fit_language_model(
    docs: DataFrame,
    label: str = "lang",
    sample: SampleLimit = DEFAULT_SAMPLE,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model to predict the language in column ``label``, ignoring rows with a null label.

    ``sample`` limits the documents per language used to fit the weights.
    """
    labelled_df = docs.select(
        F.col(label).cast("string").alias(LABEL), text_or_empty().alias(TEXT)
    )
    labelled_df = labelled_df.filter(F.col(LABEL).isNotNull())
    sampled = sample_texts(
        labelled_df, labelled_df.select(LABEL, *text_summary_columns()), sample
    ).toArrow()
    sampled = sampled.sort_by([(LABEL, "ascending"), (TEXT, "ascending")])
    encoded_labels = sampled[LABEL].combine_chunks().dictionary_encode()
    languages = encoded_labels.dictionary.to_pylist() or [UNDETERMINED]

    n_languages = len(languages)
    model = LanguageModel(
        languages,
        _build_lexicon(labelled_df, languages),
        weights=np.zeros(
            (n_languages, 2**_FEATURE_BITS + n_languages * _N_BANDS), np.float32
        ),
        transitions=np.eye(n_languages) * math.log(_MEAN_RUN_WORDS),
    )
    words = TokenizedTexts(sampled[TEXT])
    if len(words.codes):
        labels = np.repeat(encoded_labels.indices.to_numpy(), np.diff(words.offsets))
        _fit_weights(model, words, labels, np.random.default_rng(seed))
    return model


def is_identified(min_score: float = 0.5) -> Column:
    """Return a predicate for rows with a predicted language scoring at least ``min_score``."""
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)


def _build_lexicon(labelled_df: DataFrame, languages: Sequence[str]) -> Lexicon:
    """Build the lexicon from per-language word counts. Null-word rows hold language totals."""

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch[TEXT])
        language_ids = np.repeat(
            batch["language_no"].to_numpy(), np.diff(words.offsets)
        )
        forms = pa.concat_arrays([words.forms, pa.nulls(1, pa.string())])
        flat_indices = language_ids * len(forms) + words.codes
        counts = np.bincount(
            flat_indices, minlength=len(languages) * len(forms)
        ).reshape(-1, len(forms))
        counts[:, -1] = counts.sum(axis=1)
        nonzero = np.nonzero(counts)
        columns = {
            "language_no": nonzero[0],
            "word": forms.take(nonzero[1]),
            "n": counts[nonzero],
        }
        return pa.record_batch(columns)

    language_id = F.array_position(F.lit(list(languages)), F.col(LABEL)) - 1
    indexed_df = labelled_df.select(language_id.alias("language_no"), TEXT).filter(
        "language_no >= 0"
    )
    partial_counts_df = map_text_batches(
        indexed_df, count_words, "language_no long, word string, n long"
    )
    counts_df = partial_counts_df.groupBy("language_no", "word").agg(
        F.sum("n").alias("n")
    )
    counts_df = materialize(counts_df.filter(F.col("n") >= _LEXICON_MIN_COUNT))
    totals_df = counts_df.filter("word IS NULL").select(
        "language_no", F.col("n").alias("total")
    )
    band = F.floor(F.log10(F.col("n") / F.col("total") / _LEXICON_SHARE)).alias("band")
    banded_df = counts_df.join(F.broadcast(totals_df), "language_no").select(
        "language_no", "word", band
    )
    entries = banded_df.filter("word IS NOT NULL AND band >= 0").toArrow()

    words = entries["word"].combine_chunks().dictionary_encode()
    bands = np.full((len(words.dictionary), len(languages)), -1, np.int8)
    bands[words.indices.to_numpy(), entries["language_no"].to_numpy()] = entries[
        "band"
    ].to_numpy()
    return Lexicon(words.dictionary, bands)


def _fit_weights(
    model: LanguageModel,
    words: TokenizedTexts,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Fit the model in place with AdaGrad (Duchi et al., 2011), resampling sequences each step."""
    parameters = model.weights, model.transitions
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    for _ in range(_N_STEPS):
        word_indices, is_start = _sample_code_switched_sequences(len(labels), rng)
        form_ids, codes = np.unique(words.codes[word_indices], return_inverse=True)
        features = model.features(words.forms.take(form_ids))
        scores = model.form_scores(features, len(form_ids))[:, codes]
        expected = forward_backward(scores, model.transitions, is_start)

        observed = np.eye(len(model.languages))[:, labels[word_indices]]
        form_gradients = _sum_by_group(
            codes, observed - expected.marginals, len(form_ids)
        )
        gradients = (
            _sum_by_group(
                features.values,
                form_gradients[:, features.owners],
                model.weights.shape[1],
            ),
            (observed[:, :-1] * ~is_start[1:]) @ observed[:, 1:].T
            - expected.transitions,
        )
        for param, gradient, squared_grad_sum in zip(
            parameters, gradients, squared_grad_sums
        ):
            gradient = gradient.astype(param.dtype)
            squared_grad_sum += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)


def _sample_code_switched_sequences(
    n_words: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample random runs of words and return their indices and a mask of sequence starts."""
    n_runs = _WORDS_PER_STEP // _MEAN_RUN_WORDS
    lengths = rng.geometric(1 / _MEAN_RUN_WORDS, n_runs)
    word_indices = concat_ranges(rng.integers(n_words, size=n_runs), lengths) % n_words
    is_start = np.zeros(len(word_indices), bool)
    is_start[lengths_to_offsets(lengths)[:-1:_RUNS_PER_SEQUENCE]] = True
    return word_indices, is_start


def _sum_by_group(
    group_ids: np.ndarray, rows: Sequence[np.ndarray], n_groups: int
) -> np.ndarray:
    """Sum each row's values by group."""
    return np.stack(
        [np.bincount(group_ids, row, n_groups) for row in rows], dtype=float
    )
