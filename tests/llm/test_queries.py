"""Test the built-in corpus queries on a full dataset against Python reference implementations and held-out data."""

import hashlib
import html
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from headroom.llm import queries
from tests.llm.test_decontamination import split_words
from tests.llm.test_learned_scores import tokens
from tests.llm.test_neighbours import exact_neighbour_pairs
from tests.llm.test_simhash import (
    pairs_within_hamming_distance,
    fingerprint,
    reference_components,
)
from tests.llm.test_tokenizing import BYTES, WORDS, reference_token_ids
from tests.support import dataset, create_df, collect_sorted_rows


def table(name):
    pdf = pd.read_parquet(f"{dataset('sf0.01')}/{name}.parquet")
    return pdf.set_index(pdf.columns[0]).sort_index()


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def assign_folds(doc_ids, n_folds):
    return np.array([zlib.crc32(str(doc_id).encode()) % n_folds for doc_id in doc_ids])


@pytest.fixture(scope="module")
def texts():
    return table("documents").text


@pytest.fixture
def result(spark):
    def run_query(query):
        pdf = query(spark, dataset("sf0.01")).toPandas()
        return pdf.set_index(pdf.columns[0]).sort_index()

    return run_query


def test_token_counts(result, texts):
    actual = result(queries.token_counts)
    assert actual.n_tokens.tolist() == [
        len(reference_token_ids(WORDS, text)) for text in texts
    ]
    assert actual.over_limit.any() and actual.over_limit.equals(actual.n_tokens > 2048)


def test_bpe_round_trip(result, texts):
    actual = result(queries.bpe_round_trip)
    expected_ids = [reference_token_ids(BYTES, text) for text in texts]
    assert actual.ids_sha256.tolist() == [
        sha256(struct.pack(f"<{len(ids)}I", *ids)) for ids in expected_ids
    ]
    assert actual.decoded_sha256.tolist() == list(map(sha256, texts))


def test_language_model_scores(result, texts):
    actual = result(queries.language_model_scores)
    held_out = assign_folds(texts.index, 7) == 2
    counts = Counter(token for text in texts[~held_out] for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    unigram_scores = [
        np.log10([(counts[token] + 1) / smoothed_total for token in tokens(text)]).sum()
        for text in texts
    ]
    assert (actual.held_out == held_out).all() and set(actual.train_tokens) == {
        counts.total()
    }
    assert actual.base_score.tolist() == pytest.approx(unigram_scores, rel=1e-9)
    assert actual.score[held_out].sum() > actual.base_score[held_out].sum()


def test_main_texts(result):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        cleaned = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, cleaned))

    assert result(queries.main_texts).text.tolist() == list(
        map(extract_article_text, table("pages").html)
    )


def test_secret_spans(result, texts):
    patterns = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]

    def reference_spans(text):
        matches = [
            (kind, *m.span())
            for kind, regex, min_len in patterns
            for m in re.finditer(regex, text)
            if len(m[1]) >= min_len
        ]
        return ",".join(
            "{}:{}:{}".format(*span)
            for span in sorted(matches, key=lambda span: span[1])
        )

    actual = result(queries.secret_spans)
    expected = list(map(reference_spans, texts))
    assert any(expected) and actual.spans.tolist() == expected
    assert actual.base_sha256.tolist() == list(map(sha256, expected))
    assert actual.n_hex.tolist() == [spans.count("hex") for spans in expected]


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    # These credentials are fake test data.
    texts = ["😀 Token = 'madeup'", "password=short", "api_key:" + "a1" * 12, None]
    create_df(spark, "doc_id long, text string", list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (0, 1, 0, 0, "assign:2:17"),
        (1, 0, 0, 0, ""),
        (2, 1, 0, 1, "assign:0:32,hex:8:32"),
        (3, 0, 0, 0, ""),
    ]
    assert collect_sorted_rows(queries.secret_spans(spark, str(tmp_path))) == [
        (*fields, sha256(spans), spans) for *fields, spans in expected
    ]


def test_similar_embeddings(result):
    actual = result(queries.similar_embeddings)
    vectors = np.stack(table("embeddings").embedding).astype(float)
    expected = exact_neighbour_pairs(vectors, np.arange(0, len(vectors), 20), 20)
    assert len(actual) == len(expected) and len(
        set(zip(actual.index, actual.vec_id)) & expected
    ) >= 0.95 * len(expected)


def test_quality_scores(result, texts):
    actual = result(queries.quality_scores)
    assert (actual.held_out == (assign_folds(texts.index, 5) == 0)).all()
    labelled = actual[actual.held_out].join(table("labels"), how="inner")
    assert (labelled.predicted == labelled.quality).mean() >= 0.9


def test_benchmark_overlap(result, texts):
    def extract_ngrams(text):
        words = split_words(text)
        return [tuple(words[start : start + 10]) for start in range(len(words) - 9)]

    item_ngrams = {
        str(item_id): set(extract_ngrams(text))
        for item_id, text in table("benchmark").text.items()
    }
    benchmark_ngrams = set().union(*item_ngrams.values())
    actual = result(queries.benchmark_overlap)
    for doc_ngrams, row in zip(
        map(extract_ngrams, texts), actual.itertuples(), strict=True
    ):
        assert row.n_hit == len(
            {
                start + n
                for start, ngram in enumerate(doc_ngrams)
                if ngram in benchmark_ngrams
                for n in range(10)
            }
        )
        assert row.items_sha256 == sha256(
            ",".join(
                sorted(
                    item_id
                    for item_id in item_ngrams
                    if item_ngrams[item_id].intersection(doc_ngrams)
                )
            )
        )
    assert actual.contaminated.any()


def test_document_languages(result):
    actual = result(queries.document_languages)
    assert (actual.lang_pred == table("documents").lang)[actual.held_out].mean() >= 0.97


def test_near_duplicates(result, texts):
    actual = result(queries.near_duplicates)
    fingerprints = texts.map(fingerprint)
    components = reference_components(
        set(fingerprints), pairs_within_hamming_distance(set(fingerprints), 4)
    )
    assert actual.fingerprint.tolist() == [
        f"{value % 2**64:016x}" for value in fingerprints
    ]
    assert actual.component_id.tolist() == [
        fingerprints.index[fingerprints.isin(components[value])].min()
        for value in fingerprints
    ]
