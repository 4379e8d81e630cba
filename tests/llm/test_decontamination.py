"""Tests for suffix-array decontamination against a brute-force reference implementation."""

import random
import re
from os.path import commonprefix

import pyarrow as pa
import pytest

from headroom.llm.decontamination import (
    BLOCK_BYTES,
    SuffixArray,
    find_contamination,
    find_longest_matches,
    remove_contaminated,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sorted_tuples,
)


def generate_repetitive_text(seed, n_words):
    """Generate text from a tiny vocabulary so that overlapping and repeated matches are common."""
    return " ".join(random.Random(seed).choices(["a", "B,", "é", "É"], k=n_words))


DOCS = [(n, generate_repetitive_text(n, 3 * n)) for n in range(20)] + [(20, "a " * 40)]
BENCHMARK_ITEMS = [(n, generate_repetitive_text(-n, n)) for n in range(3, 13)]
BENCHMARK_ITEMS += [
    (2, "a " * 9),
    (2, "ONE row"),
    (50, None),
    (51, "?!"),
    (None, "row without"),
    (52, LONG_TEXT[-200:]),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_all_matches(doc_words, item_words):
    """Return every match as ``(length, document offset, item offset)``."""
    offsets = (
        (doc_pos, item_pos)
        for item_pos, item_word in enumerate(item_words)
        for doc_pos, doc_word in enumerate(doc_words)
        if doc_word == item_word
    )
    matches = (
        (
            len(
                commonprefix(
                    [
                        doc_words[doc_pos : doc_pos + len(item_words)],
                        item_words[item_pos:],
                    ]
                )
            ),
            doc_pos,
            item_pos,
        )
        for doc_pos, item_pos in offsets
    )
    return [match for match in matches if match[0]]


def brute_force_findings(text):
    """Compute the expected contamination results for a four-word window."""
    text = split_words(text)
    items = [(item_id, split_words(item)) for item_id, item in BENCHMARK_ITEMS]
    matches = [
        (item_id, n, start)
        for item_id, item in items
        for n, start, _ in find_all_matches(text, item)
        if n >= min(4, len(item))
    ]
    matched_positions = sorted(
        {pos for _, n, start in matches for pos in range(start, start + n)}
    )
    item_ids = sorted(
        {str(item_id) for item_id, _, _ in matches if item_id is not None}
    )
    return (
        len(text),
        matched_positions,
        item_ids,
        max(((n, start) for _, n, start in matches), default=None),
    )


def test_suffixes_are_sorted():
    suffix_array = SuffixArray(
        pa.array([text for _, text in DOCS] * 2), pa.array(["b", "a", "é"])
    )
    tokens = suffix_array.tokens.tolist()
    suffixes = [tokens[start : tokens.index(-1, start)] for start in suffix_array.order]
    assert suffixes == sorted(suffixes)
    assert sorted(suffix_array.order) == [
        pos for pos, token in enumerate(tokens) if token >= 0
    ]


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 300], ids=["one block", "several blocks"]
)
def test_find_contamination_agrees_with_brute_force(spark, block_bytes):
    rows = DOCS + EDGE_CASE_ROWS
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, BENCHMARK_ITEMS * 2),
        4,
        block_bytes=2 * block_bytes,
    )
    assert sorted_tuples(
        (*row[:-1], row[-1] and tuple(row[-1])) for row in result_df.collect()
    ) == sorted_tuples((doc_id, *brute_force_findings(text)) for doc_id, text in rows)


def test_find_longest_matches_agrees_with_brute_force(spark):
    items = BENCHMARK_ITEMS[:11]
    expected = [
        (
            item_id,
            min(
                (-n, doc_id, doc_pos, item_pos)
                for doc_id, text in DOCS
                for n, doc_pos, item_pos in find_all_matches(
                    split_words(text), split_words(item)
                )
            ),
        )
        for item_id, item in items
    ]
    result_df = find_longest_matches(
        documents(spark, [*DOCS[::-1], (99, None)]),
        benchmark(spark, [*items, (60, "unseen")]),
    )
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        (item_id, -n, *location) for item_id, (n, *location) in expected
    )


def test_long_item_is_matched_in_full(spark):
    passage = generate_text("passage", 3000)
    row = find_contamination(
        documents(spark, [(1, f"x {passage} y")]), benchmark(spark, [(1, passage)]), 10
    ).first()
    assert tuple(row["longest_match"]) == (3000, 1)


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark, [(1, "x one two"), (2, "three four"), (3, "One, two; three."), (4, None)]
    ).coalesce(1)
    clean_df = remove_contaminated(
        docs_df, benchmark(spark, [(1, "one two three four")]), 3
    )
    assert clean_df.collect() == docs_df.filter("doc_id != 3").collect()


def test_handles_empty_inputs(spark):
    assert remove_contaminated(
        documents(spark, DOCS), benchmark(spark, []), 3
    ).count() == len(DOCS)
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS), 3
        ).count()
        == 0
    )
    assert (
        find_longest_matches(documents(spark, DOCS), benchmark(spark, [])).count() == 0
    )
