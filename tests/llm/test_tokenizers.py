"""Tests for token counting and byte-level BPE against the reference tokenizer libraries."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimfold.llm.byte_bpe import Codec, decode_ids, encode_texts
from claimfold.llm.token_counts import (
    SentencePieceCounter,
    TokenizersCounter,
    count_tokens,
)
from claimfold.llm.tokenizing import (
    BatchMemoizer,
    iter_segment_batches,
    resolve_tokenizer_path,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    check_passthrough_and_collect,
    generate_text,
    add_conflicting_columns,
)

PARTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "'s",
    "'",
    "the",
    "aa",
    "é",
]
PARTS += ["12", "...", "語", "🙂", "▁", "<|endoftext|>", "</s>"]
TEXTS = st.lists(st.lists(st.sampled_from(PARTS), max_size=25).map("".join), max_size=4)


def make_reference_token_counter(name: str):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_segmented_token_counts_match_reference(name):
    counter_cls = SentencePieceCounter if name.endswith(".model") else TokenizersCounter
    counter = counter_cls(Path(resolve_tokenizer_path(name)).read_bytes())
    reference_counter = make_reference_token_counter(name)
    assert counter.may_cut

    @settings(deadline=None, database=None)
    @given(TEXTS)
    def check_counts(texts):
        assert counter.count(pa.array(texts, pa.string())).tolist() == list(
            map(reference_counter, texts)
        )

    check_counts()


def test_multiword_token_disables_segmentation():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(["motor insurance"])
    counter = TokenizersCounter(tokenizer.to_str().encode())
    assert not counter.may_cut and counter.count(
        pa.array(["motor insurance"])
    ).tolist() == [1]


def test_long_text_is_split_into_evenly_sized_batches():
    texts = ["short", generate_text(0, 5000), "", "end"]
    batches = list(iter_segment_batches(pa.array(texts), batch_bytes=1000))
    assert all(
        900 < len("".join(segments.to_pylist())) < 1050 for segments, _ in batches
    )
    reconstructed = [""] * len(texts)
    for segments, text_indices in batches:
        for segment, text_idx in zip(segments.to_pylist(), text_indices):
            reconstructed[text_idx] += segment
    assert reconstructed == texts


def test_memoizer_computes_only_cache_misses_and_evicts_oldest_entries():
    cache_misses = []

    def to_upper(keys: pa.Array) -> pa.Array:
        cache_misses.append("".join(keys.to_pylist()))
        return pa.array([key.upper() for key in keys.to_pylist()])

    memoizer = BatchMemoizer(to_upper, pa.string(), max_bytes=3)
    for text in ("abca", "cdb", "ad"):
        assert "".join(memoizer(pa.array(list(text))).to_pylist()) == text.upper()
    assert cache_misses == ["abc", "d", "a"]


def test_count_tokens_handles_edge_cases_and_conflicting_columns(documents):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    reference_counter = make_reference_token_counter("byte_bpe_50k.json")
    docs = documents(
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "a b c"),
            (4, "x"),
            (20, generate_text(0, 100_000)),
        ]
    )
    rows = check_passthrough_and_collect(
        count_tokens(
            add_conflicting_columns(docs, "n_tokens"), f"file://{path}", limit=3
        )
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    for row in rows:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            reference_counter(text),
        )
        assert row.over_limit == (row.n_tokens > 3)
    assert count_tokens(documents({}), path).collect() == []


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_codec_matches_tiktoken_and_round_trips(name):
    path = resolve_tokenizer_path(name)
    codec = Codec(Path(path).read_bytes())
    reference_encoding = brute_force.load_tiktoken_encoding(path)

    def check_round_trip(texts):
        ids = codec.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == list(map(reference_encoding.encode_ordinary, texts))
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]

    settings(deadline=None, database=None, max_examples=40)(
        given(TEXTS)(check_round_trip)
    )()
    rng = random.Random(0)
    check_round_trip(
        [
            "".join(rng.choices(alphabet, k=n))
            for alphabet in ("ab", "etaoins")
            for n in (64, 65, 300)
        ]
    )
    check_round_trip(
        [" " + "a" * 20_001, "ab" * 9999, "=" * 7777, " " * 5000 + "x", "語" * 3000]
    )


def test_encode_and_decode_handle_edge_cases_and_conflicting_columns(spark, documents):
    path = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    reference_encoding = brute_force.load_tiktoken_encoding(path)
    docs = documents(
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "a b c"),
            (4, "x"),
            (20, generate_text(0, 100_000)),
        ]
    )
    rows = check_passthrough_and_collect(
        decode_ids(encode_texts(add_conflicting_columns(docs, "token_ids"), path), path)
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    for row in rows:
        assert row.token_ids == reference_encoding.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )
    assert encode_texts(documents({}), path, with_decoded=True).collect() == []
    assert (
        decode_ids(spark.sql("SELECT NULL AS token_ids"), path).first().decoded == b""
    )
    with pytest.raises(Exception, match="Unknown token id 50256"):
        decode_ids(spark.sql("SELECT array(5, 50256) AS token_ids"), path).collect()
