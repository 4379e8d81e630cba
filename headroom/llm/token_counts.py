"""Exact token counts for every prefix of a text, computed by dynamic programming instead of encoding.

Dropping the last token of a BPE encoding gives the encoding of the remaining text. The last token
of a prefix is therefore the unique token ending there that can follow the last token of the
preceding prefix, and the count is that prefix's count plus one. The resulting table supports any
token budget or truncation query.
"""

import unicodedata
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate
from operator import sub
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import normalizers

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

# The word-level BPE pre-tokenizer pattern from the tokenizer file, and a variant that also matches whitespace.
_TOKENIZER_FILE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRETOKENIZE_TEMPLATE = " ?(?:[{letter}]+|'s|'t|'re|'ve|'m|'ll|'d|[{number}]|[^{space}{letter}{number}]+)|[{space}]"
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
# A digit is always a separate piece and a single token, so it works as a placeholder for a special token.
_SINGLE_TOKEN_PLACEHOLDER = "0"
# The only character that lowercases to two characters.
_DOTTED_I = "\u0130"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Count the tokens in each full text and find the longest prefix that fits in ``limit`` tokens.

    Returns the ``keep`` columns, ``n_bytes``, ``n_tokens`` and ``over_limit``, plus ``fitting_chars``
    and ``fitting_tokens`` for the prefix. The prefix never ends inside a special token or between a
    letter and an accent that it composes with. Null text is treated as empty and has no tokens. The
    output has one row per input row, including duplicates, so empty input gives an empty result. Other
    columns are ignored regardless of their names.
    """
    if limit < 0:
        raise ValueError("The limit must not be negative")
    broadcast_vocabulary = _broadcast_word_vocabulary(docs, tokenizer_file)

    def compute_token_stats(document: str) -> tuple:
        counts = _get_prefix_counter(broadcast_vocabulary.value).prefix_counts(
            document, inside_units=False
        )
        n_tokens = int(counts[-1])
        cutoff = int(np.flatnonzero((counts >= 0) & (counts <= limit))[-1])
        return (
            len(document.encode()),
            n_tokens,
            n_tokens > limit,
            cutoff,
            int(counts[cutoff]),
        )

    schema = "n_bytes long, n_tokens long, over_limit boolean, fitting_chars long, fitting_tokens long"
    return map_each_text(docs, compute_token_stats, schema, text, keep)


def count_prefix_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep`` and ``prefix_tokens``, where element ``k`` is the token count of the first ``k`` characters.

    Store the result to run later token budget queries using only array functions. Counts are not
    monotonic, since a full word often has fewer tokens than its prefix. Null or empty text gives ``[0]``.
    """
    broadcast_vocabulary = _broadcast_word_vocabulary(docs, tokenizer_file)
    return map_each_text(
        docs,
        lambda document: (
            _get_prefix_counter(broadcast_vocabulary.value).prefix_counts(document),
        ),
        "prefix_tokens array<int>",
        text,
        keep,
    )


def _broadcast_word_vocabulary(docs: DataFrame, tokenizer_file: str) -> Broadcast:
    vocabulary = read_vocabulary(tokenizer_file)
    steps = [
        step["type"] for step in (vocabulary.normalizer or {}).get("normalizers", [])
    ]
    patterns = [
        step.get("pattern")
        for step in vocabulary.pre_tokenizer.get("pretokenizers", [])
    ]
    if (
        steps != ["NFC", "Replace", "Lowercase"]
        or {"Regex": _TOKENIZER_FILE_PATTERN} not in patterns
        or not vocabulary.word_ends
    ):
        raise ValueError(f"{tokenizer_file} is not lower-case BPE with word ends")
    return shared_vocabulary(docs.sparkSession.sparkContext, tokenizer_file)


class _ReplacementUnit(NamedTuple):
    """A character span that is replaced as a unit before counting tokens."""

    start: int
    end: int
    replacement: str


class PrefixCounter:
    """Computes prefix token counts for one vocabulary using dynamic programming."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._find_pieces = build_pretokenizer(_PRETOKENIZE_TEMPLATE, vocabulary)
        self._clusters = regex.compile(
            rf"({special_token_pattern(vocabulary)})|(?s:.)[\p{{M}}\u1160-\u11ff]*"
        )
        self._spaces = "".join(
            chr(n)
            for first, last in vocabulary.classes["space"]
            for n in range(first, last + 1)
        )
        self._compose = normalizers.NFC().normalize_str
        self._lower = normalizers.Lowercase().normalize_str
        self._known_steps = PieceCache(self._steps)
        self._can_follow = lru_cache(maxsize=1 << 18)(self._stay_apart)
        self._tokens_ending = self._token_matcher()

    def prefix_counts(self, text: str, inside_units: bool = True) -> np.ndarray:
        """Return the token count of every prefix, from the empty string to the full text.

        Prefixes that end inside a special token or a combining sequence require recounting their
        last piece. Their count is -1 unless ``inside_units`` is set.
        """
        units = self._units(text)
        if not units:
            return self._counts(self._pieces(text))

        parts = []
        widths = np.ones(len(text), np.int64)
        position = 0
        for start, end, replacement in units:
            parts += text[position:start], replacement
            widths[start:end], widths[end - 1], position = 0, len(replacement), end
        normalized = "".join([*parts, text[position:]])
        offset_map = np.cumulative_sum(widths, include_initial=True)
        pieces = self._pieces(normalized)
        normalized_counts = self._counts(pieces)
        piece_starts = np.cumsum([0, *map(len, pieces)])
        counts = normalized_counts[offset_map]
        for start, end, _ in units:
            counts[start + 1 : end] = -1
            for cutoff in range(start + 1, end) if inside_units else ():
                # The truncated unit may complete a contraction that began two characters earlier.
                tail_start = piece_starts[
                    piece_starts.searchsorted(max(offset_map[start] - 2, 0), "right")
                    - 1
                ]
                tail = normalized[tail_start : offset_map[start]] + self._lower(
                    self._compose(text[start:cutoff])
                )
                counts[cutoff] = (
                    normalized_counts[tail_start] + self._counts(self._pieces(tail))[-1]
                )
        return counts

    def _units(self, text: str) -> list[_ReplacementUnit]:
        """Find special tokens and spans that need more normalization than one-to-one lowercasing."""
        special_cases = (_DOTTED_I, *self._vocabulary.specials)
        if unicodedata.is_normalized("NFC", text) and not any(
            string in text for string in special_cases
        ):
            return []
        units = []
        for match in self._clusters.finditer(text):
            composed = match[0] if match[0].isascii() else self._compose(match[0])
            if match[1]:
                units.append(_ReplacementUnit(*match.span(), _SINGLE_TOKEN_PLACEHOLDER))
            elif composed != match[0] or _DOTTED_I in composed:
                units.append(_ReplacementUnit(*match.span(), self._lower(composed)))
        return units

    def _pieces(self, normalized: str) -> list[str]:
        return self._find_pieces(normalized.encode().lower().decode())

    def _counts(self, pieces: list[str]) -> np.ndarray:
        deltas = np.frombuffer(self._known_steps.joined(pieces), np.int16)
        return np.cumulative_sum(deltas, dtype=np.int32, include_initial=True)

    def _steps(self, piece: str) -> bytes:
        """Return the token count delta for each character of a piece, packed as 16-bit integers."""
        word = piece.lstrip(self._spaces)
        if word in _LONG_CONTRACTIONS:
            # A truncated contraction is an apostrophe and a letter, each a separate piece and token.
            counts = [0, 1, 2, self._word_counts(word)[-1]]
        elif word.isascii():
            counts = self._word_counts(word)
        else:
            word = self._lower(word)
            counts_by_byte = self._word_counts(word.encode().decode("latin-1"))
            counts = [
                counts_by_byte[end]
                for end in accumulate(map(len, map(str.encode, word)), initial=0)
            ]
        return (
            bytes(2 * (len(piece) - len(word)))
            + array("h", map(sub, counts[1:], counts)).tobytes()
        )

    def _word_counts(self, data: str) -> list[int]:
        """Return the token count of each byte prefix of a word, treating the prefix as a complete word.

        ``last_tokens`` and ``inner_counts`` hold each prefix's last token and count if the word continues.
        """
        can_follow = self._can_follow
        last_tokens = [0] * (len(data) + 1)
        inner_counts = [0] * (len(data) + 1)
        word_end_counts = [0] * (len(data) + 1)
        for end, (length, token, word_end) in self._tokens_ending(data):
            end += 1
            start = end - length
            if (
                not inner_counts[end]
                and token is not None
                and (not start or can_follow(last_tokens[start], token))
            ):
                last_tokens[end], inner_counts[end] = token, inner_counts[start] + 1
            if (
                not word_end_counts[end]
                and word_end is not None
                and (not start or can_follow(last_tokens[start], word_end))
            ):
                word_end_counts[end] = inner_counts[start] + 1
        return word_end_counts

    def _stay_apart(self, left: int, right: int, rank_limit: int = NO_MERGE) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary while the two tokens are built."""
        merges = self._vocabulary.merges
        parts = self._vocabulary.parts
        while merges[left].get(right, NO_MERGE) >= rank_limit:
            if left not in parts and right not in parts:
                return True
            if left > right:
                rank_limit, left = left, parts[left][1]
            else:
                rank_limit, right = right + 1, parts[right][0]
        return False

    def _token_matcher(self):
        """Build an Aho-Corasick matcher that reports each match's length and word-internal and end-of-word ids."""
        vocabulary = self._vocabulary
        unreachable = set(self._vocabulary.specials.values())
        for token, (left, right) in vocabulary.parts.items():
            if (
                left in unreachable
                or right in unreachable
                or not self._stay_apart(left, right, token)
            ):
                unreachable.add(token)
        automaton = ahocorasick.Automaton()
        for token, token_bytes in enumerate(vocabulary.spellings):
            if token not in unreachable:
                key = token_bytes.decode("latin-1")
                length, inner, word_end = automaton.get(key, (len(key), None, None))
                entry = (
                    (length, inner, token)
                    if token in vocabulary.word_ends
                    else (length, token, word_end)
                )
                automaton.add_word(key, entry)
        automaton.make_automaton()
        return automaton.iter


@lru_cache(maxsize=1)
def _get_prefix_counter(vocabulary: Vocabulary) -> PrefixCounter:
    """Return one counter per Python worker, so that its piece cache is reused across tasks."""
    return PrefixCounter(vocabulary)
