"""Test token counting and BPE encoding and decoding against the ``tokenizers`` library."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from headroom.llm.bpe import Codec, Decoder, Encoder, decode_tokens, encode_texts
from headroom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from headroom.llm.token_counts import PrefixCounter, count_tokens, count_prefix_tokens
from headroom.llm.vocabulary import PieceCache, read_vocabulary, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_tuples

BYTES = tokenizer_path(BYTE_TOKENIZER)
WORDS = tokenizer_path(WORD_TOKENIZER)
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(path) for path in (BYTES, WORDS)}

# Contractions, special tokens, whitespace variants, combining marks, Hangul jamo and unusual lowercase mappings.
EDGE_CASE_FRAGMENTS = [
    *"a the ' re r e ll S s 1 23 ! = <| <|endoftext|> <|startoftext|> İ Σ É 中 😀".split(),
    *" \n\t\x1c\x85\u00a0\u2000\u0301\u0323\u0338\u1100\u1161\u11a8\u212b\ua7cb",
]
text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(exclude_categories=["Cs"]),
    max_size=16,
).map("".join)
property_test_settings = settings(max_examples=200, deadline=None, derandomize=True)


def reference_token_ids(path, text):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def codec():
    return Codec(read_vocabulary(BYTES))


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(read_vocabulary(WORDS))


@property_test_settings
@given(text=text_strategy)
def test_prefix_counts_match_encoding_each_prefix_separately(counter, text):
    expected = [
        len(reference_token_ids(WORDS, text[:end])) for end in range(len(text) + 1)
    ]
    assert counter.prefix_counts(text).tolist() == expected


def test_token_counts_and_truncation_offsets_for_edge_case_rows(spark):
    rows = count_tokens(documents(spark, EDGE_CASE_ROWS), WORDS, limit=5).collect()
    for (doc_id, text), row in zip(EDGE_CASE_ROWS, rows, strict=True):
        text, n_tokens = text or "", len(reference_token_ids(WORDS, text))
        assert row[:4] == (doc_id, len(text.encode()), n_tokens, n_tokens > 5)
        offsets_within_limit = [
            end
            for end in range(min(len(text), 200) + 1)
            if len(reference_token_ids(WORDS, text[:end])) <= 5
        ]
        assert row[4:] == (
            offsets_within_limit[-1],
            len(reference_token_ids(WORDS, text[: offsets_within_limit[-1]])),
        )


def test_truncation_does_not_split_special_tokens(spark):
    docs = documents(spark, [(1, "a b <|endoftext|>")])
    assert count_tokens(docs, WORDS, limit=2).first()["fitting_chars"] == 4


def test_count_prefix_tokens_returns_count_for_every_prefix(spark):
    rows = count_prefix_tokens(
        documents(spark, [(1, "we're in"), (2, None)]), WORDS
    ).collect()
    assert [row["prefix_tokens"] for row in rows] == [[0, 1, 1, 2, 3, 2, 2, 3, 3], [0]]


@property_test_settings
@given(text=text_strategy, size=st.integers(1, 9))
def test_encoder_matches_reference_for_any_chunk_size(codec, text, size):
    encoder, text = Encoder(codec), text * 3
    packed = b"".join(
        encoder.feed(text[start : start + size]) for start in range(0, len(text), size)
    ) + encoder.feed("", True)
    ids = np.frombuffer(packed, "<u4")
    assert ids.tolist() == reference_token_ids(BYTES, text)
    assert codec.decode(ids) == text


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoin", "中文字é", " \n", "-='", "0123456789"]
)
def test_encodes_long_piece_in_constant_memory(codec, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=5000)) + "s"
    encoder, packed = Encoder(codec), b""
    for start in range(0, len(text), 97):
        packed += encoder.feed(text[start : start + 97])
        assert len(encoder.held) <= codec.window + codec.piece_lookahead + 1
    assert np.frombuffer(
        packed + encoder.feed("", True), "<u4"
    ).tolist() == reference_token_ids(BYTES, text)


@property_test_settings
@given(ids=st.lists(st.integers(94, 255) | st.integers(0, 50_300), max_size=12))
def test_decoder_matches_reference_for_arbitrary_ids(codec, ids):
    decoder, text = Decoder(codec), ""
    for token_id in ids:
        text += decoder.feed(np.array([token_id]))
        assert len(decoder.pending) <= 3
    assert text + decoder.feed(np.array([], int), True) == REFERENCE_TOKENIZERS[
        BYTES
    ].decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, packed):
    rows = decode_tokens(
        encode_texts(documents(spark, EDGE_CASE_ROWS), BYTES, packed=packed), BYTES
    ).collect()
    actual = [
        (doc_id, n_tokens, np.frombuffer(ids, "<u4").tolist() if packed else ids, text)
        for doc_id, n_tokens, ids, text in rows
    ]
    expected = [
        (doc_id, len(ids := reference_token_ids(BYTES, text)), ids, text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)


def test_null_and_unknown_ids_are_skipped(spark):
    df = spark.createDataFrame(
        [(None,), ([64, None, -1, 99_999, 65],)], "ids array<int>"
    )
    assert [row["decoded"] for row in decode_tokens(df, BYTES).collect()] == ["", "ab"]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        count_tokens(empty_df, WORDS, 5).count()
        == encode_texts(empty_df, BYTES).count()
        == 0
    )


def test_operators_reject_incompatible_tokenizers(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(documents(spark, []), BYTES, 5)
    with pytest.raises(ValueError, match="ByteLevel"):
        encode_texts(documents(spark, []), WORDS)


def test_piece_cache_evicts_entries_when_full():
    cache = PieceCache(str.encode, max_bytes=1000)
    pieces = list(map(str, range(500)))
    assert cache.joined(pieces) == "".join(pieces).encode()
    assert len(cache) < 10
