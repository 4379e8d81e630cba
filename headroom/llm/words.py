"""Vectorized word splitting for chunks of texts, and operations on the resulting ragged arrays."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headroom.llm.batches import CHUNK_BYTES, slice_by_size

# Byte translation tables, applied before splitting text on ASCII whitespace.
KEEP_CASE = bytes(range(256))
LOWER_CASE = KEEP_CASE.lower()
LOWER_ALPHANUMERIC = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_lowercase + string.digits else 0x20
    for byte in LOWER_CASE
)


class EncodedWords(NamedTuple):
    """The flattened words of several texts, encoded as indices into ``distinct``, and the word count per text."""

    codes: np.ndarray
    distinct: pa.Array
    lengths: np.ndarray


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings, and their start offsets followed by the final end offset."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array, translation: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split the texts and return a flat array of words and the word count per text."""
    data, offsets = get_bytes_and_offsets(texts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data.tobytes().translate(translation))
    trimmed = pc.ascii_trim_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(pa.string())
    )
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy().astype(
        np.int64
    )


def dictionary_encode_words(texts: pa.Array, translation: bytes) -> EncodedWords:
    """Dictionary-encode the words of the texts, so that each distinct word is processed once per chunk."""
    # Splitting copies its input several times, so process large chunks in small slices.
    slices = [*slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)] or [
        slice(0)
    ]
    words, lengths = zip(
        *(split_words(texts[row_slice], translation) for row_slice in slices)
    )
    encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    return EncodedWords(
        encoded.indices.to_numpy(), encoded.dictionary, np.concatenate(lengths)
    )


def lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 for out-of-vocabulary words."""
    return pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths."""
    return np.cumsum(lengths) - lengths


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def run_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each run of ``values``, or 0 for an empty run."""
    sums = np.zeros(len(lengths), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, run_starts(lengths)[non_empty], dtype=dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - run_starts(lengths), lengths) + np.arange(lengths.sum())
