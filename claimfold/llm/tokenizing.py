"""Shared tokenization utilities: vocabulary loading, token-safe splitting and segment caching."""

import os
from collections import deque
from collections.abc import Callable, Iterator
from itertools import pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from claimfold.llm.arrays import byte_view, to_varlen_array
from claimfold.llm.batches import BATCH_BYTES, compute_batch_offsets
from claimfold.storage import join_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_VOCABULARY_BYTES = 64 * 2**20
_MAX_CACHE_BYTES = 16 * 2**20
_SPACE = ord(" ")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return join_path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from a local path or URI, raising if it is too large to broadcast."""
    if urlparse(path).scheme:
        file = spark.read.format("binaryFile").load(path)
        content = file.selectExpr(
            f"substr(content, 1, {_MAX_VOCABULARY_BYTES + 1})"
        ).first()[0]
    else:
        with open(path, "rb") as file:
            content = file.read(_MAX_VOCABULARY_BYTES + 1)
    if len(content) > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has more than {_MAX_VOCABULARY_BYTES} bytes.")
    return bytes(content)


def iter_segment_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Split texts before each space that follows a word, and yield the segments in batches.

    Each batch is paired with the index of the source text of each segment. Batches are balanced
    by byte size, so a long text can span many of them.
    """
    data, offsets = byte_view(texts)
    start = 0
    for low, high in pairwise(compute_batch_offsets(len(data), batch_bytes)):
        spaces = low + 1 + np.flatnonzero(data[low + 1 : high + 1] == _SPACE)
        is_boundary = np.zeros(high - low + 1, bool)
        is_boundary[spaces[~_may_follow_white_space(data, spaces)] - low] = True
        is_boundary[offsets[(offsets > low) & (offsets <= high)] - low] = True
        bounds = np.concatenate([[start], low + np.flatnonzero(is_boundary)])
        if len(bounds) > 1:
            yield to_varlen_array(data, bounds), np.searchsorted(
                offsets, bounds[:-1], side="right"
            ) - 1
            start = bounds[-1]


def _may_follow_white_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag the positions that may be preceded by whitespace.

    In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    """
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    return (prev1 <= _SPACE) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))


class BatchMemoizer:
    """Memoizes a vectorized function over a string column, calling it only for cache misses.

    Each call's new results are cached as one chunk, without copying. Once the cached keys exceed
    ``max_bytes``, chunks are evicted in FIFO order.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        result_type: pa.DataType,
        max_bytes: int = _MAX_CACHE_BYTES,
    ) -> None:
        self._compute = compute
        self._result_type = result_type
        self._free_bytes = max_bytes
        self._keys: deque[pa.Array] = deque()
        self._values: deque[pa.Array] = deque()

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded = strings.dictionary_encode()
        indices = pc.index_in(
            pa.chunked_array(self._keys, pa.string()), encoded.dictionary
        )
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(encoded.dictionary)), hits)
        chunks = (
            pa.chunked_array(self._values, self._result_type)
            .filter(indices.is_valid())
            .chunks
        )
        if len(misses):
            keys = encoded.dictionary.take(misses)
            chunks.append(self._compute(keys))
            self._remember(keys, chunks[-1])
        values = pa.chunked_array(chunks, self._result_type).combine_chunks()
        return values.take(
            np.concatenate([hits, misses]).argsort()[encoded.indices.to_numpy()]
        )

    def _remember(self, keys: pa.Array, values: pa.Array) -> None:
        self._keys.append(keys)
        self._values.append(values)
        self._free_bytes -= len(byte_view(keys)[0])
        while self._free_bytes < 0:
            self._free_bytes += len(byte_view(self._keys.popleft())[0])
            self._values.popleft()
