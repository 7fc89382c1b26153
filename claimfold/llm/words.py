"""Batch word tokenization and subword feature hashing for the classifiers.

Anything that depends only on a word's spelling is computed once per distinct word in the batch.
"""

from collections.abc import Container, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimfold.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_view,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
    to_varlen_array,
)

_WORD_SEPARATOR = r"^\PL+|[^\pL\pM]\PL*"
_SENTENCE_END = r"[\n。！？]|[.!?]\PL*\s"
_SPACE = ord(" ")


class TokenizedTexts:
    """A batch of texts tokenized into words, defined as lowercased runs of letters.

    Attributes:
        forms: The distinct words (the batch vocabulary).
        codes: The index into ``forms`` of each word occurrence, in text order.
        offsets: The word offset of each text, followed by the total word count.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._data, self._text_starts = byte_view(texts)
        is_start = np.zeros(len(self._data) + 1, bool)
        is_start[1:-1] = (self._data[:-1] <= _SPACE) & (self._data[1:] > _SPACE)
        is_start[self._text_starts] = True
        # A token includes its trailing whitespace and may contain any number of words.
        self._token_starts = np.flatnonzero(is_start)
        self._tokens = to_varlen_array(
            self._data, self._token_starts
        ).dictionary_encode()

        lowercased = pc.utf8_lower(self._tokens.dictionary)
        parts = pc.split_pattern(
            pc.replace_substring_regex(lowercased, _WORD_SEPARATOR, " "), " "
        )
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.filter(is_word).dictionary_encode()
        words_per_code = run_sums(is_word, parts.offsets.to_numpy())
        token_codes = self._tokens.indices.to_numpy()
        n_words = words_per_code[token_codes]

        self.forms = encoded.dictionary
        self.codes = encoded.indices.to_numpy()[
            concat_ranges(lengths_to_offsets(words_per_code)[token_codes], n_words)
        ]
        self.offsets = lengths_to_offsets(n_words)[
            np.searchsorted(self._token_starts, self._text_starts)
        ]
        self._token_nos = lengths_to_run_ids(n_words)

    def text_starts(self) -> np.ndarray:
        """Return a boolean mask marking the first word of each text."""
        is_first = np.zeros(len(self.codes) + 1, bool)
        is_first[self.offsets] = True
        return is_first[:-1]

    def sentence_offsets(self) -> np.ndarray:
        """Return the word offset of each sentence, followed by the total word count."""
        is_end_by_code = pc.match_substring_regex(
            self._tokens.dictionary, _SENTENCE_END
        )
        is_end = is_end_by_code.to_numpy(zero_copy_only=False)[
            self._tokens.indices.to_numpy()
        ]
        follows_end = (
            np.diff(lengths_to_offsets(is_end)[self._token_nos], prepend=0) > 0
        )
        return np.append(
            np.flatnonzero(follows_end | self.text_starts()), len(self.codes)
        )

    def locate(
        self, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each word range within its text, in code points.

        A range includes the punctuation attached to its words and any trailing whitespace.
        """
        continuations = np.flatnonzero(self._data >> 6 == 0b10)
        byte_offsets = (
            self._text_starts[
                np.searchsorted(self.offsets, word_starts, side="right") - 1
            ],
            self._token_starts[self._token_nos[word_starts]],
            self._token_starts[self._token_nos[word_ends - 1] + 1],
        )
        text_start, start, stop = (
            offset - np.searchsorted(continuations, offset) for offset in byte_offsets
        )
        return start - text_start, stop - start


class SparseFeatures(NamedTuple):
    """Parallel arrays pairing a word or sentence index with one of its features."""

    owners: np.ndarray
    values: np.ndarray


def hash_subword_features(
    forms: pa.Array, ngram_sizes: Container[int], affix_sizes: range
) -> SparseFeatures:
    """Hash each word's character n-grams, prefixes and suffixes, and the word itself, to 64 bits.

    Each word is wrapped in boundary markers, which count towards the n-gram and affix sizes.
    """
    marked_words = "".join(f"<{form}>" for form in forms.to_pylist())
    code_points = np.frombuffer(marked_words.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    lengths = pc.utf8_length(forms).to_numpy() + 2
    offsets = lengths_to_offsets(lengths)
    form_ids = lengths_to_run_ids(lengths)
    n_remaining = offsets[1:][form_ids] - np.arange(len(code_points))

    def generate_features() -> Iterator[SparseFeatures]:
        ngram_hashes = np.zeros(len(code_points), np.uint64)
        for size in range(1, affix_sizes.stop):
            ngram_hashes = (
                ngram_hashes + np.roll(code_points, 1 - size)
            ) * GOLDEN_RATIO_64
            if size in ngram_sizes:
                in_bounds = n_remaining >= size
                yield SparseFeatures(form_ids[in_bounds], ngram_hashes[in_bounds])
            elif size in affix_sizes:
                long_form_ids = np.flatnonzero(lengths > size)
                yield SparseFeatures(
                    long_form_ids, ngram_hashes[offsets[long_form_ids]]
                )
                yield SparseFeatures(
                    long_form_ids, ngram_hashes[offsets[long_form_ids + 1] - size]
                )
        positional_hashes = mix64(
            code_points + n_remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )
        yield SparseFeatures(
            np.arange(len(forms)), np.add.reduceat(positional_hashes, offsets[:-1])
        )

    all_form_ids, hashes = map(np.concatenate, zip(*generate_features()))
    return SparseFeatures(all_form_ids, mix64(hashes))
