"""Byte-level BPE (Sennrich et al., 2016; Radford et al., 2019) as SQL, run by DuckDB in each task.

Encoding is a recursive query over one row per token position. Each iteration joins the rows to the
merge table and merges the leftmost lowest-rank pair in every word, until no mergeable pair remains.
Decoding is an ordered aggregation over the vocabulary. Spark processes each partition without a
shuffle. Workers cache recently encoded words and send only cache misses to DuckDB.
"""

import base64
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfold.llm.arrays import (
    byte_view,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    to_varlen_array,
    to_struct_array,
)
from claimfold.llm.batches import slice_by_bytes, with_text_fields
from claimfold.llm.tokenizing import (
    BatchMemoizer,
    iter_segment_batches,
    read_vocabulary,
)
from claimfold.session import ship_package

# Pre-tokenization pattern used to train the rank files. No match spans a space after a word.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_QUERY_BYTES = 2**17
_QUERY_IDS = 2**17
_LONG_WORD_BYTES = 64

# A token covers the byte range [start, stop). A merge reuses the right token's row, which already
# holds the correct next_id, and drops the left token's row.
_MERGE_LEFTMOST_PAIRS_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, is_final) AS (
    SELECT word, start, start + 1, id, next_id, false FROM symbols
    UNION ALL (
        WITH live AS (SELECT * FROM tokens WHERE NOT is_final),
        least AS (
            SELECT word, min((rank::BIGINT << 16) + (start << 8) + stop) AS packed
            FROM live JOIN merges ON pair = (id::BIGINT << 32) + next_id
            GROUP BY word),
        chosen AS (
            SELECT word, (packed >> 16)::INT AS rank,
                   (packed >> 8 & 255)::INT AS pair_start, (packed & 255)::INT AS middle
            FROM least)
        SELECT word, IF(start = middle, pair_start, start), stop, IF(start = middle, rank, id),
               IF(stop = pair_start, rank, next_id), rank IS NULL
        FROM live LEFT JOIN chosen USING (word)
        WHERE start IS DISTINCT FROM pair_start))
SELECT word, start, id FROM tokens WHERE is_final"""

# One merge per iteration would take quadratic time on long words. In a trained vocabulary a merge
# never creates a lower-rank pair, so all occurrences of the lowest-rank pair can be merged in the
# same iteration. In a run of identical tokens, every other pair is merged.
_MERGE_ALL_OCCURRENCES_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, is_final) AS (
    SELECT word, start, start + 1, id, false FROM symbols
    UNION ALL (
        WITH live AS (SELECT * FROM tokens WHERE NOT is_final),
        pairs AS (
            SELECT l.word, l.start, l.stop AS middle, r.stop, rank
            FROM live l
            JOIN live r ON r.word = l.word AND r.start = l.stop
            JOIN merges ON pair = (l.id::BIGINT << 32) + r.id),
        least AS (SELECT word, min(rank) AS rank FROM pairs GROUP BY word),
        occurrences AS (
            SELECT *, start - (middle - start) * row_number() OVER (ORDER BY word, start) AS chain
            FROM pairs JOIN least USING (word, rank)),
        chosen AS (
            SELECT * FROM occurrences
            QUALIFY row_number() OVER (PARTITION BY word, chain ORDER BY start) % 2 = 1)
        SELECT t.word, t.start, coalesce(c.stop, t.stop), coalesce(c.rank, t.id),
               t.word NOT IN (SELECT word FROM least)
        FROM live t
        LEFT JOIN chosen c ON c.word = t.word AND c.start = t.start
        ANTI JOIN chosen gone ON gone.word = t.word AND gone.middle = t.start))
SELECT word, start, id FROM tokens WHERE is_final"""

_DECODE_IDS_SQL = "SELECT unhex(string_agg(hex, '' ORDER BY place)) FROM ids JOIN vocabulary USING (id)"


def encode_texts(
    docs: DataFrame, ranks_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` using a ``.tiktoken`` rank file, without special tokens.

    ``with_decoded`` also decodes the ids in the same pass, into the binary column ``decoded``.
    Null or empty text produces no ids. Rows are encoded independently, so duplicate rows and null
    document ids do not affect the result.
    """
    codec = _broadcast_codec(docs.sparkSession, ranks_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        decoded = {"decoded": codec.value.decode(ids)} if with_decoded else {}
        return to_struct_array(
            token_ids=ids, n_tokens=ids.value_lengths().cast(pa.int64()), **decoded
        )

    schema = "token_ids array<int>, n_tokens long" + ", decoded binary" * with_decoded
    return with_text_fields(docs, encode_batch, schema)


def decode_ids(df: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add the binary column ``decoded``. Null lists count as empty; unknown ids raise an error."""
    codec = _broadcast_codec(df.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return codec.value.decode(id_lists)

    return df.withColumn("decoded", decode_batch(F.col(ids_col).cast("array<int>")))


def _broadcast_codec(spark: SparkSession, ranks_path: str) -> Broadcast:
    ship_package(spark)
    return spark.sparkContext.broadcast(Codec(read_vocabulary(spark, ranks_path)))


class Codec:
    """Batch BPE encoder and decoder. Its database is initialized lazily on the executors."""

    def __init__(self, rank_file: bytes) -> None:
        self._rank_file = rank_file

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        id_chunks = [pa.array([], pa.int32())]
        counts = np.zeros(len(texts), np.int64)
        for segments, text_indices in iter_segment_batches(texts):
            segment_tokens = self._piece_ids(segments)
            id_chunks.append(segment_tokens.flatten())
            np.add.at(
                counts,
                text_indices,
                segment_tokens.value_lengths().to_numpy().astype(np.int64),
            )
        return to_list_array(pa.concat_arrays(id_chunks), lengths_to_offsets(counts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the bytes for each id list by decoding the flattened ids and splitting by row."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = self._token_lengths.take(ids, mode="clip") * (ids >= 0)
        if not lengths.all():
            raise ValueError(f"Unknown token id {ids[lengths.argmin()]}.")
        chunks = (
            ids[start : start + _QUERY_IDS] for start in range(0, len(ids), _QUERY_IDS)
        )
        tables = (
            pa.table({"place": np.arange(len(chunk), dtype=np.int32), "id": chunk})
            for chunk in chunks
        )
        data = b"".join(
            self._query(_DECODE_IDS_SQL, "ids", table)[0][0].as_py() for table in tables
        )
        offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return to_varlen_array(np.frombuffer(data, np.uint8), offsets, pa.binary())

    @cached_property
    def _piece_ids(self) -> BatchMemoizer:
        encode_words_cached = BatchMemoizer(self._encode_words, pa.list_(pa.int32()))
        pattern = regex.compile(WORD_PATTERN)

        def split_words(segments: pa.Array) -> pa.Array:
            return pa.array(
                map(pattern.findall, segments.to_pylist()), pa.list_(pa.string())
            )

        def encode_segments(segments: pa.Array) -> pa.Array:
            words = pa.concat_arrays(
                [
                    split_words(segments[chunk])
                    for chunk in slice_by_bytes(segments, _QUERY_BYTES)
                ]
            )
            ids = encode_words_cached(words.flatten())
            return to_list_array(
                ids.flatten(), ids.offsets.to_numpy()[words.offsets.to_numpy()]
            )

        return BatchMemoizer(encode_segments, pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(words, _QUERY_BYTES)
        return pa.concat_arrays(
            [self._contract(*byte_view(words[chunk])) for chunk in chunks]
        )

    def _contract(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Apply BPE merges, first splitting words at byte pairs that occur in no token."""
        is_boundary = np.append(~self._is_inside_token[np.roll(data, 1), data], True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_indices = lengths_to_run_ids(np.diff(boundaries)).astype(np.int32)
        ids = np.array([self._ranks[bytes([byte])] for byte in range(256)], np.int32)[
            data
        ]
        starts = (np.arange(len(data)) - boundaries[word_indices]).astype(np.int32)
        next_ids = pa.array(np.roll(ids, -1), mask=is_boundary[1:])
        symbols = pa.table(
            {"word": word_indices, "start": starts, "id": ids, "next_id": next_ids}
        )

        is_long = (np.diff(boundaries) > _LONG_WORD_BYTES)[word_indices]
        id_by_offset = np.full(len(data), -1, np.int32)
        queries = {
            _MERGE_LEFTMOST_PAIRS_SQL: ~is_long,
            _MERGE_ALL_OCCURRENCES_SQL: is_long,
        }
        for query, mask in queries.items():
            if mask.any():
                tokens = self._query(query, "symbols", symbols.filter(mask))
                word_index, start, token_id = (
                    column.to_numpy() for column in tokens.columns
                )
                id_by_offset[boundaries[word_index] + start] = token_id
        return to_list_array(
            id_by_offset[id_by_offset >= 0],
            lengths_to_offsets(id_by_offset >= 0)[offsets],
        )

    def _query(self, sql: str, view_name: str, table: pa.Table) -> pa.Table:
        self._database.register(view_name, table)
        return pa.table(self._database.sql(sql))

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = (line.split() for line in self._rank_file.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        """Byte length by token id; 0 for unknown ids, including a sentinel after the last id."""
        lengths = np.zeros(max(self._ranks.values()) + 2, np.int32)
        lengths[list(self._ranks.values())] = list(map(len, self._ranks))
        return lengths

    @cached_property
    def _is_inside_token(self) -> np.ndarray:
        data, offsets = byte_view(pa.array(self._ranks.keys(), pa.binary()))
        pair_ends = np.setdiff1d(np.arange(len(data)), offsets)
        flags = np.zeros((256, 256), bool)
        flags[data[pair_ends - 1], data[pair_ends]] = True
        return flags

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        """An in-process database with the vocabulary and every mergeable token pair."""
        ranks = self._ranks
        merges = {
            (ranks[token[:split]] << 32) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        tables = {
            "merges": {
                "pair": list(merges),
                "rank": pa.array(merges.values(), pa.int32()),
            },
            "vocabulary": {
                "id": pa.array(ranks.values(), pa.int32()),
                "hex": [token.hex() for token in ranks],
            },
        }
        database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        for name, columns in tables.items():
            database.from_arrow(pa.table(columns)).create(name)
        return database
