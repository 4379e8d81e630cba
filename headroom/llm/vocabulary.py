"""Pretrained byte-level BPE vocabularies: merge lists and the pre-tokenization rules that split text into pieces."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, lru_cache
from pathlib import Path

from pyspark import Broadcast, SparkContext
from tokenizers import Regex, normalizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
NO_MERGE = 1 << 29

# Tokenizer files map these bytes to the same code points, and all other bytes to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(directory, name)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A BPE vocabulary in which each merge's rank is the id of the token it produces.

    ``spellings`` holds the bytes of each token id, and ``word_ends`` the ids valid only at the end of a piece.
    ``merges[left][right]`` is the merged token id, and ``parts`` maps that id back to ``(left, right)``.
    """

    spellings: list[bytes]
    byte_ids: list[int]
    word_ends: frozenset[int]
    merges: list[dict[int, int]]
    parts: dict[int, tuple[int, int]]
    specials: dict[str, int]
    normalizer: dict | None
    pre_tokenizer: dict
    classes: dict[str, list[tuple[int, int]]]


@lru_cache(maxsize=2)
def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file. Raises ``ValueError`` unless it is plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_options = [
        model.get(name)
        for name in (
            "dropout",
            "ignore_merges",
            "continuing_subword_prefix",
            "byte_fallback",
        )
    ]
    unsupported_options += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    if model["type"] != "BPE" or any(unsupported_options):
        raise ValueError(f"{path} is not plain byte-level BPE")

    non_printable = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    byte_encoder = {byte: chr(byte) for byte in _VISIBLE_BYTES} | {
        byte: chr(256 + n) for n, byte in enumerate(non_printable)
    }
    byte_decoder = {ord(char): byte for byte, char in byte_encoder.items()}
    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    token_bytes = {
        n: token.removesuffix(suffix).translate(byte_decoder).encode("latin-1")
        for token, n in ids.items()
    }
    token_bytes |= {n: token.encode() for token, n in special_tokens.items()}

    merge_list = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    parts = {ids[left + right]: (ids[left], ids[right]) for left, right in merge_list}
    if (
        len(parts) < len(merge_list)
        or list(parts) != sorted(parts)
        or any(max(parts[n]) >= n for n in parts)
    ):
        raise ValueError(f"The ids of {path} do not follow the order of its merges")
    merges: list[dict[int, int]] = [{} for _ in range(max(token_bytes) + 1)]
    for merged, (left, right) in parts.items():
        merges[left][right] = merged
    return Vocabulary(
        spellings=[token_bytes.get(n, b"") for n in range(len(merges))],
        byte_ids=[ids[byte_encoder[byte]] for byte in range(256)],
        word_ends=frozenset(
            n for token, n in ids.items() if suffix and token.endswith(suffix)
        ),
        merges=merges,
        parts=parts,
        specials=special_tokens,
        normalizer=config["normalizer"],
        pre_tokenizer=config["pre_tokenizer"],
        classes=_character_classes(),
    )


@lru_cache(maxsize=2)
def shared_vocabulary(sc: SparkContext, path: str) -> Broadcast:
    """Broadcast the vocabulary at ``path``, so that only the driver needs the file."""
    return sc.broadcast(read_vocabulary(path))


@cache
def _character_classes() -> dict[str, list[tuple[int, int]]]:
    """Return letter, number and space ranges for the Unicode version of ``tokenizers``, which differs from Python's."""
    blocks = (
        range(start, start + 0x800)
        for start in range(0, 0x110000, 0x800)
        if start != 0xD800
    )
    characters = ["".join(map(chr, block)) for block in blocks]
    classes = {}
    for name, negated_pattern in {
        "letter": r"\P{L}+",
        "number": r"\P{N}+",
        "space": r"\S+",
    }.items():
        members = set(
            map(
                ord,
                "".join(
                    map(
                        normalizers.Replace(Regex(negated_pattern), "").normalize_str,
                        characters,
                    )
                ),
            )
        )
        range_starts = sorted(
            codepoint for codepoint in members if codepoint - 1 not in members
        )
        classes[name] = list(
            zip(
                range_starts,
                sorted(
                    codepoint for codepoint in members if codepoint + 1 not in members
                ),
            )
        )
    return classes


def build_pretokenizer(
    template: str, vocabulary: Vocabulary
) -> Callable[[str], list[str]]:
    """Build a ``findall`` function from a regex template with ``{letter}``, ``{number}`` and ``{space}`` classes."""

    def compile_pattern(max_codepoint: int) -> re.Pattern:
        char_classes = {
            name: "".join(
                rf"\U{first:08x}-\U{last:08x}"
                for first, last in spans
                if last <= max_codepoint
            )
            for name, spans in vocabulary.classes.items()
        }
        return re.compile(template.format(**char_classes))

    # Python checks ranges above U+FFFF one at a time, so BMP-only texts use a faster pattern.
    bmp_pattern = compile_pattern(0xFFFF)
    full_pattern = compile_pattern(0x10FFFF)
    return lambda text: (
        bmp_pattern if len(text.encode("utf-16-le")) == 2 * len(text) else full_pattern
    ).findall(text)


def special_token_pattern(vocabulary: Vocabulary) -> str:
    """Return a regex that matches special tokens anywhere in a text."""
    return (
        "|".join(map(re.escape, sorted(vocabulary.specials, key=len, reverse=True)))
        or "(?!)"
    )


class PieceCache(dict):
    """Memoizes a function per piece, clearing the cache once its estimated size exceeds ``max_bytes``."""

    _ENTRY_BYTES = 140

    def __init__(self, function: Callable[[str], bytes], max_bytes: int = 96 << 20):
        super().__init__()
        self._function = function
        self._max_bytes = max_bytes
        self._n_bytes = 0

    def __missing__(self, piece: str) -> bytes:
        if self._n_bytes > self._max_bytes:
            self.clear()
            self._n_bytes = 0
        result = self[piece] = self._function(piece)
        self._n_bytes += self._ENTRY_BYTES + len(piece) + len(result)
        return result

    def joined(self, pieces: list[str]) -> bytes:
        """Return the concatenated results for ``pieces``."""
        return b"".join(map(self.__getitem__, pieces))
