"""Test SimHash fingerprints and near-duplicate groups against brute-force results."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from headroom.llm.hashing import xxh64
from headroom.llm.simhash import (
    BLOCK_SIZE,
    Ring,
    drop_near_duplicates,
    find_connected_components,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, sorted_tuples

ESSAY = generate_text("essay", 2000)
NEAR_DUPLICATES = [(n, f"{ESSAY} {generate_text(n, n)}") for n in range(5, 25)] + [
    (30, ESSAY.upper()),
    (3, ESSAY.replace(" ", "\n ")),
]


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def pairs_within_hamming_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return component_by_node


def test_xxh64_matches_reference_across_input_lengths():
    data = np.random.default_rng(0).integers(0, 256, 300, np.uint8)
    lengths = np.arange(200)
    expected = [xxhash.xxh64_intdigest(data[300 - n :].tobytes(), 42) for n in lengths]
    assert xxh64(data, 300 - lengths, lengths, 42).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(st.sets(st.integers(0, 63), max_size=8), st.integers(0, 2), st.integers(1, 4))
def test_chain_filter_has_no_false_negatives(flipped_bits, slack, key_segments):
    ring = Ring(len(flipped_bits) + slack, key_segments)
    diff_mask = sum(1 << bit for bit in flipped_bits)
    chains = ring.longer_chains()
    assert any(
        not diff_mask & key_mask
        and all(
            (diff_mask & int(masks[n])).bit_count() <= threshold
            for masks, threshold in chains
        )
        for n, key_mask in enumerate(ring.key_masks())
    )


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**9, 10**10, 10**11])
def test_key_width_scales_to_keep_expected_bucket_size_below_block_size(n_fingerprints):
    ring = Ring.for_corpus(4, n_fingerprints)
    assert all(
        n_fingerprints / 2 ** mask.bit_count() < BLOCK_SIZE for mask in ring.key_masks()
    )
    assert (ring == Ring(4)) == (n_fingerprints <= 10**9)


@pytest.mark.parametrize(
    ("ring", "block_size"),
    [(Ring(4), 512), (Ring(4), 16), (Ring(1), 512), (Ring(1), 4), (Ring(4, 3), 512)],
    ids=str,
)
def test_connected_components_match_brute_force(spark, ring, block_size):
    rng, fingerprints = random.Random(0), set()
    for centre, n_variable_bits in [
        (0, 12),
        (2**64 - 1, 24),
        (rng.getrandbits(64), 64),
    ]:
        bit_flips = (
            rng.sample(range(n_variable_bits), rng.randint(0, 7)) for _ in range(200)
        )
        fingerprints |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    actual = find_connected_components(fingerprints_df, ring, block_size).collect()
    expected = reference_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, ring.max_distance)
    )
    assert reference_components(fingerprints, actual) == expected
    assert len(actual) == sum(len(group) > 1 for group in expected.values())
    assert len({component for _, component in actual}) == len(
        {group for group in expected.values() if len(group) > 1}
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        *NEAR_DUPLICATES,
        *EDGE_CASE_ROWS,
        *((100 + n, generate_text(n, n)) for n in range(1, 12)),
    ]
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {value for _, value in doc_fingerprints}
    components = reference_components(
        distinct_fingerprints, pairs_within_hamming_distance(distinct_fingerprints, 4)
    )
    expected = [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other in doc_fingerprints
                    if other in components[value] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]
    assert max(map(len, components.values())) > 3
    assert sorted_tuples(
        find_near_duplicate_groups(documents(spark, rows), 4, 4).collect()
    ) == sorted_tuples(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark, join_strategy):
    rows = [
        (None, ESSAY),
        (2, ESSAY),
        (1, f"{ESSAY} more"),
        (None, "twice"),
        (None, "twice"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows).withColumn(
        "metadata", create_map(lit("crawl"), "doc_id")
    )
    deduplicated_df = drop_near_duplicates(docs, 4, 4)
    assert deduplicated_df.columns == docs.columns
    expected = {*rows} - {(None, ESSAY), (2, ESSAY), *EDGE_CASE_ROWS[1:3]}
    assert sorted_tuples(row[:2] for row in deduplicated_df.collect()) == sorted_tuples(
        expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, []), 4, 4).count() == 0
