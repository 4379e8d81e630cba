"""Vectorised XXH64 hashing of buffer slices, avoiding a Python call per slice."""

from itertools import pairwise

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
# For slices at least this long, one xxhash call per slice is faster.
_LONG_INPUT_BYTES = 96


def xxh64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each ``data[start : start + length]``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    capped_lengths = np.minimum(lengths, _LONG_INPUT_BYTES).astype(np.uint8)
    order = capped_lengths.argsort(kind="stable")
    hashes = np.empty(len(starts), np.uint64)
    for length, (group_start, group_stop) in enumerate(
        pairwise([0, *np.bincount(capped_lengths).cumsum()])
    ):
        indices = order[group_start:group_stop]
        if length == _LONG_INPUT_BYTES:
            hashes[indices] = [
                xxhash.xxh64_intdigest(data[starts[i] :][: lengths[i]], seed)
                for i in indices
            ]
        elif len(indices):
            hashes[indices] = _hash_fixed_length(
                uint64_view, starts[indices], length, seed
            )
    return hashes


def avalanche(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 final mix, so that every output bit depends on every input bit."""
    values = (values ^ values >> 33) * _P2
    values = (values ^ values >> 29) * _P3
    return values ^ values >> 32


def _hash_fixed_length(
    uint64_view: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    stripes_end = length - length % 32
    tail_start = length - length % 8
    state = np.full(len(starts), (seed + _P5) % 2**64, np.uint64)
    if stripes_end:
        accumulators = [(seed + delta) % 2**64 for delta in (_P1 + _P2, _P2, 0, -_P1)]
        for offset in range(0, stripes_end, 8):
            accumulators[offset // 8 % 4] = _xxh64_round(
                uint64_view[starts + offset], accumulators[offset // 8 % 4]
            )
        state = sum(map(_rotate_left, accumulators, (1, 7, 12, 18)))
        for acc in accumulators:
            state = (state ^ _xxh64_round(acc)) * _P1 + _P4
    state += length
    for offset in range(stripes_end, tail_start, 8):
        state = (
            _rotate_left(state ^ _xxh64_round(uint64_view[starts + offset]), 27) * _P1
            + _P4
        )
    tail = uint64_view[starts + tail_start]
    if length % 8 >= 4:
        state = _rotate_left(state ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
        tail = tail >> 32
    for _ in range(length % 4):
        state = _rotate_left(state ^ (tail & 0xFF) * _P5, 11) * _P1
        tail = tail >> 8
    return avalanche(state)


def _xxh64_round(values: np.ndarray, acc: np.ndarray | int = 0) -> np.ndarray:
    return _rotate_left(values * _P2 + acc, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
