"""Token counting with a tokenizer library, without holding a whole text's tokens in memory.

Texts are split at boundaries that no token can span, and the segments are encoded in batches of
equal byte size. Only the token counts are retained. Encoding dominates the cost, so each worker
caches the counts of recently seen segments.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimfold.llm.arrays import to_struct_array
from claimfold.llm.batches import slice_by_bytes, with_text_fields
from claimfold.llm.tokenizing import (
    BatchMemoizer,
    iter_segment_batches,
    read_vocabulary,
)

# Encoding a text with these libraries takes roughly 100 times its size in memory.
_ENCODE_BATCH_BYTES = 2**16

# Used to check that splitting a text into segments does not change its token count.
_SPLIT_PROBE_TEXT = (
    "It's one of the  3 ways,\tin the end: \n\n a ( naïve ) 数 '' 10 000 .  x  "
)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Add the columns ``n_bytes``, ``n_tokens`` and ``over_limit`` (``n_tokens > limit``).

    The tokenizer is a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.
    No BOS or EOS token is added, and truncation and padding are disabled. Special tokens in a text
    follow the library's default handling. Null and empty texts have zero tokens. Rows are counted
    independently, so duplicate rows and null ids do not affect the result.
    """
    content = read_vocabulary(docs.sparkSession, tokenizer_path)
    counter_cls = (
        SentencePieceCounter if tokenizer_path.endswith(".model") else TokenizersCounter
    )
    counter = docs.sparkSession.sparkContext.broadcast(counter_cls(content))

    def count_batch(texts: pa.Array) -> pa.Array:
        n_tokens = counter.value.count(texts)
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        return to_struct_array(
            n_bytes=n_bytes, n_tokens=n_tokens, over_limit=n_tokens > limit
        )

    return with_text_fields(
        docs, count_batch, "n_bytes long, n_tokens long, over_limit boolean"
    )


class TokenCounter:
    """Base class for token counters. The tokenizer is initialized lazily on the executors."""

    def __init__(self, content: bytes) -> None:
        self._content = content

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return (
            self._count_pieces(texts)
            if self.may_cut
            else self._lengths(texts).to_numpy()
        )

    @cached_property
    def may_cut(self) -> bool:
        """Whether splitting before spaces preserves counts. If not, texts are encoded whole."""
        probes = pa.array([_SPLIT_PROBE_TEXT, *self._phrases()])
        return np.array_equal(self._count_pieces(probes), self._lengths(probes))

    def _count_pieces(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for segments, row_indices in iter_segment_batches(self._prepared(texts)):
            np.add.at(counts, row_indices, self._piece_lengths(segments).to_numpy())
        return counts

    @cached_property
    def _piece_lengths(self) -> BatchMemoizer:
        return BatchMemoizer(
            lambda segments: self._lengths(segments, are_pieces=True), pa.int64()
        )

    def _lengths(self, texts: pa.Array, are_pieces: bool = False) -> pa.Array:
        batches = (
            texts[row_slice].to_pylist()
            for row_slice in slice_by_bytes(texts, _ENCODE_BATCH_BYTES)
        )
        lengths = [
            len(tokens)
            for batch in batches
            for tokens in self._encode(batch, are_pieces)
        ]
        return pa.array(lengths, pa.int64())

    def _prepared(self, texts: pa.Array) -> pa.Array:
        """Preprocess texts before they are split into segments."""
        return texts

    def _encode(self, texts: list[str], are_pieces: bool) -> list:
        """Return the tokens of each text."""
        raise NotImplementedError

    def _phrases(self) -> list[str]:
        """Return probe texts for vocabulary tokens that contain a space or strip adjacent ones."""
        raise NotImplementedError


class TokenizersCounter(TokenCounter):
    """Token counter backed by the Hugging Face tokenizers library."""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, texts: list[str], are_pieces: bool) -> list:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _phrases(self) -> list[str]:
        tokenizer = self._tokenizer
        decoded = tokenizer.decode_batch(
            [[i] for i in range(tokenizer.get_vocab_size())]
        )
        added_probes = [
            f"a {token.content} a"
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        return added_probes + [token for token in decoded if " " in token.strip()]


class SentencePieceCounter(TokenCounter):
    """Token counter backed by SentencePiece, which prepends a space to every input."""

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def _prepared(self, texts: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )

    def _encode(self, texts: list[str], are_pieces: bool) -> list:
        if not are_pieces:
            return self._processor.encode(texts, num_threads=1)
        # Every segment starts with a space. A segment that is only a space counts as one token.
        encoded = self._processor.encode(
            [segment[1:] for segment in texts], num_threads=1
        )
        return [tokens or [" "] for tokens in encoded]

    def _phrases(self) -> list[str]:
        processor = self._processor
        decoded = (
            processor.id_to_piece(i).replace("▁", " ") for i in range(len(processor))
        )
        return [token for token in decoded if " " in token.lstrip()]
