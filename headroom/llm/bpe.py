"""Streaming byte-level BPE encoder with bounded lookahead, and an incremental decoder.

Later input can change earlier tokens only within a distance determined by the merge list
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder emits each token
once it has read that far past it, so its state does not grow with the input length.
"""

import codecs
import re
import struct
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, lit
from pyspark.sql.types import BinaryType

from headroom.llm.batches import map_each_text
from headroom.llm.vocabulary import (
    NO_MERGE,
    PieceCache,
    Vocabulary,
    build_pretokenizer,
    read_vocabulary,
    shared_vocabulary,
    special_token_pattern,
)
from headroom.llm.words import get_bytes_and_offsets
from headroom.operators.columns import named
from headroom.runtime import distribute_package

# Split pattern of the ByteLevel pre-tokenizer. Merges never cross piece boundaries.
_PRETOKENIZE_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
_PIECE_LOOKAHEAD = 3
_FRAGMENT_SIZE = 1 << 14
_TOKEN_ID_DTYPE = np.dtype("<u4")


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    packed: bool = False,
    decode: bool = False,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text without truncation; return the ``keep`` columns, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, little-endian uint32 bytes as stored in training shards.
    ``decode`` adds a ``decoded`` column with the text decoded from the ids. Special tokens in the text
    are recognized, but none are added. A null or empty text has no tokens. Returns one row per input
    row, including duplicates, so empty input produces empty output. Other columns are ignored,
    regardless of name.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    config = vocabulary.pre_tokenizer
    if (
        vocabulary.normalizer
        or vocabulary.word_ends
        or not config.get("use_regex")
        or config["add_prefix_space"]
    ):
        raise ValueError(
            f"{tokenizer_file} must use the ByteLevel pre-tokenizer alone, without a prefix space"
        )
    broadcast_vocab = shared_vocabulary(docs.sparkSession.sparkContext, tokenizer_file)

    def encode(document: str) -> tuple:
        codec = _codec(broadcast_vocab.value)
        packed_ids = codec.encode(document)
        ids = np.frombuffer(packed_ids, _TOKEN_ID_DTYPE)
        result = len(ids), packed_ids if packed else ids.astype(np.int32)
        return (*result, codec.decode(ids)) if decode else result

    schema = f"n_tokens long, ids {'binary' if packed else 'array<int>'}{', decoded string' if decode else ''}"
    return map_each_text(docs, encode, schema, text, keep)


def decode_tokens(df: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """Decode the ``ids`` column (array or packed, see ``encode_texts``), adding or replacing ``decoded``.

    A null sequence decodes to "". Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    distribute_package(df.sparkSession)
    broadcast_vocab = shared_vocabulary(df.sparkSession.sparkContext, tokenizer_file)
    packed = isinstance(df.schema[ids].dataType, BinaryType)

    @arrow_udf("string")
    def decode_udf(sequences: pa.Array) -> pa.Array:
        arrays = (
            (
                np.frombuffer(row.as_py(), _TOKEN_ID_DTYPE)
                if packed
                else row.values.to_numpy()
            )
            for row in sequences
        )
        return pa.array(map(_codec(broadcast_vocab.value).decode, arrays), pa.string())

    non_null_ids = (
        coalesce(named(ids), lit(b""))
        if packed
        else array_compact(coalesce(named(ids), array()))
    )
    return df.withColumn("decoded", decode_udf(non_null_ids))


def compute_required_lookahead(vocabulary: Vocabulary) -> int:
    """Return the number of trailing bytes whose tokenization can still change with more input.

    The unstable region starts at the end and grows left only when a merge joins a stable token to
    an unstable one. Merges apply in order, so one pass finds how far from the end each token can
    start when it is the leftmost unstable token.
    """
    lookaheads = [0] * len(vocabulary.spellings)
    for merged, (left, right) in vocabulary.parts.items():
        lookaheads[merged] = lookaheads[left] = max(
            lookaheads[left], lookaheads[right] + len(vocabulary.spellings[left])
        )
    return max(lookaheads)


class Codec:
    """Lookup tables and caches shared by all encoders and decoders for a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.lookahead = compute_required_lookahead(vocabulary)
        self.window = 2 * self.lookahead + max(map(len, vocabulary.spellings))
        self.piece_lookahead = _PIECE_LOOKAHEAD + max(
            map(len, vocabulary.specials), default=0
        )
        self.spellings = pa.array(vocabulary.spellings, pa.large_binary()).view(
            pa.large_string()
        )
        self.known_pieces = PieceCache(self.encode_piece)
        # Cache merge results, since long separator lines and padding produce identical windows.
        self._merge_window = lru_cache(maxsize=64)(self._merge)
        self._find_pieces = build_pretokenizer(_PRETOKENIZE_TEMPLATE, vocabulary)
        self._specials = re.compile(f"({special_token_pattern(vocabulary)})")

    def encode(self, text: str) -> bytes:
        """Encode text to packed token ids, one fragment at a time."""
        encoder = Encoder(self)
        starts = range(0, len(text), _FRAGMENT_SIZE)
        return b"".join(
            encoder.feed(
                text[start : start + _FRAGMENT_SIZE], final=start == starts[-1]
            )
            for start in starts
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, one fragment at a time."""
        decoder = Decoder(self)
        starts = range(0, len(ids), _FRAGMENT_SIZE)
        return "".join(
            decoder.feed(ids[start : start + _FRAGMENT_SIZE], final=start == starts[-1])
            for start in starts
        )

    def pieces(self, text: str) -> list[str]:
        """Pre-tokenize text, keeping each special token as a single piece."""
        pieces = []
        for index, part in enumerate(self._specials.split(text)):
            pieces += [part] if index % 2 else self._find_pieces(part)
        return pieces

    def encode_piece(self, piece: str, n_emitted: int = 0) -> bytes:
        """Encode a complete piece to packed token ids, skipping its first ``n_emitted`` bytes."""
        if piece in self.vocabulary.specials:
            return _pack_token_ids([self.vocabulary.specials[piece]])
        data = piece.encode()
        tokens, n_emitted = self.stable_tokens(data, n_emitted)
        return _pack_token_ids(tokens + self._merge(data[n_emitted:]))

    def stable_tokens(self, data: bytes, offset: int) -> tuple[list[int], int]:
        """Encode full sliding windows from ``offset``; return the tokens that cannot change and their end offset."""
        tokens = []
        while len(data) - offset >= self.window:
            stable_end = offset + self.window - self.lookahead
            for token in self._merge_window(data[offset : offset + self.window]):
                end = offset + len(self.vocabulary.spellings[token])
                if end > stable_end:
                    break
                tokens.append(token)
                offset = end
        return tokens, offset

    def _merge(self, data: bytes) -> list[int]:
        """Apply BPE merges to at most one window of bytes, in rank order and leftmost first on ties."""
        merges = self.vocabulary.merges
        byte_ids = self.vocabulary.byte_ids
        tokens = [byte_ids[byte] for byte in data]
        candidates = [
            merges[left].get(right, NO_MERGE) for left, right in pairwise(tokens)
        ]
        while candidates and (merged := min(candidates)) != NO_MERGE:
            index = candidates.index(merged)
            tokens[index] = merged
            del tokens[index + 1], candidates[index]
            if index:
                candidates[index - 1] = merges[tokens[index - 1]].get(merged, NO_MERGE)
            if index < len(candidates):
                candidates[index] = merges[merged].get(tokens[index + 1], NO_MERGE)
        return tokens


class Encoder:
    """Incremental BPE encoder. Buffers at most one window plus a few characters between calls."""

    def __init__(self, codec: Codec):
        self._codec = codec
        self.held = ""
        self._n_emitted = 0

    def feed(self, fragment: str, final: bool = False) -> bytes:
        """Consume the next text fragment and return the packed ids of newly stable tokens."""
        pieces = self._codec.pieces(self.held + fragment)
        self.held = ""
        while pieces and not final and len(self.held) < self._codec.piece_lookahead:
            self.held = pieces.pop() + self.held
        remainder_ids = b""
        if pieces and self._n_emitted:
            remainder_ids, self._n_emitted = (
                self._codec.encode_piece(pieces.pop(0), self._n_emitted),
                0,
            )
        return remainder_ids + self._codec.known_pieces.joined(pieces) + self._drain()

    def _drain(self) -> bytes:
        """Emit the stable prefix of an incomplete piece. It may end inside a multi-byte character."""
        data = self.held[: -self._codec.piece_lookahead].encode()
        tokens, end = self._codec.stable_tokens(data, self._n_emitted)
        emitted, n_bytes = codecs.utf_8_decode(data[:end])
        self.held, self._n_emitted = self.held[len(emitted) :], end - n_bytes
        return _pack_token_ids(tokens)


class Decoder:
    """Incremental BPE decoder. Buffers at most three bytes of an incomplete UTF-8 character."""

    def __init__(self, codec: Codec):
        self._spellings = codec.spellings
        self.pending = b""

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Consume the next token ids and return the fully decoded characters."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        data = (
            self.pending
            + get_bytes_and_offsets(self._spellings.take(valid_ids))[0].tobytes()
        )
        text, n_consumed = codecs.utf_8_decode(data, "replace", final)
        self.pending = data[n_consumed:]
        return text


@lru_cache(maxsize=1)
def _codec(vocabulary: Vocabulary) -> Codec:
    """Return the codec, cached per Python worker so that later tasks reuse its piece cache."""
    return Codec(vocabulary)


def _pack_token_ids(tokens: list[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)
