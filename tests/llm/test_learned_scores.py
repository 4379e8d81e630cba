"""Test the language model, language identifier and quality classifier against brute force and held-out data."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from headroom.llm import gru
from headroom.llm.gru import Layout, Network
from headroom.llm.language_id import (
    PieceTrie,
    fit_languages,
    identify_languages,
    read_pieces,
)
from headroom.llm.lm_scoring import fit_language_model, score_documents
from headroom.llm.quality_classifier import (
    Ftrl,
    fit_quality,
    hash_ngrams,
    score_quality,
)
from headroom.llm.queries import MULTILINGUAL_PIECES
from headroom.llm.training import run_parameter_mixing_step
from headroom.llm.vocabulary import tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text

LANGUAGES = list(SYLLABLES) * 60
MULTILINGUAL_DOCS = [
    (n, generate_text(n, 80, lang), lang) for n, lang in enumerate(LANGUAGES)
]
TRAINING = MULTILINGUAL_DOCS[:200]
HELD_OUT = MULTILINGUAL_DOCS[200:]


def test_parameter_mixing_weights_replicas_by_example_count(spark):
    def train(parameters, batches):
        ids = [value for batch in batches for value in batch["id"].to_pylist()]
        parameters += np.mean(ids or [0])
        return len(ids)

    assert run_parameter_mixing_step(
        spark.range(0, 10, 1, 3), np.arange(21.0), train
    ) == pytest.approx(np.arange(21) + 4.5)


@pytest.fixture
def random_network():
    frequencies = np.array([90, 9, 8, 4, 3, 2, 1])
    layout = Layout.for_frequencies(frequencies, end_symbol=2, n_hidden=3, n_classes=3)
    state = np.random.default_rng(0).normal(size=len(layout.initial_state(frequencies)))
    return Network(layout, state), state


def test_backpropagation_matches_finite_differences(random_network):
    network, state = random_network
    symbols = np.array([0, 5, 2, 1, 6, 6, 3, 2])
    lengths = np.array([3, 5])
    gradient, _ = network.gradient(
        np.roll(symbols, 1)[:, None], symbols[:, None], np.zeros((3, 1))
    )
    baseline = network.log_likelihoods(symbols, lengths).sum()
    for index, derivative in enumerate(gradient):
        state[index] += 1e-6
        assert (
            baseline - network.log_likelihoods(symbols, lengths).sum()
        ) / 1e-6 == pytest.approx(derivative, abs=1e-3)
        state[index] -= 1e-6


def test_factored_softmax_sums_to_one(random_network):
    hidden = np.tile([0.3, -0.8, 0.5, 1.0], (7, 1))
    assert np.exp(
        random_network[0]._predict(hidden, np.arange(7))
    ).sum() == pytest.approx(1)


def test_odds_lookup_table_has_float32_accuracy_and_does_not_underflow():
    gaps = np.linspace(0, 30 / gru._LOGIT_STEP, 100_003)
    np.testing.assert_allclose(
        gru.logit_gaps_to_odds(gaps.astype(np.float32)),
        gru.logit_gaps_to_odds(gaps),
        rtol=2e-6,
    )
    assert all(
        0 < odds < 1e-13 for odds in gru.logit_gaps_to_odds(np.float32([1e5, 1e12]))
    )


def test_float32_network_matches_float64(random_network):
    net64, state = random_network
    net32 = Network(net64._layout, state.astype(np.float32))
    symbols = np.random.default_rng(2).integers(0, 7, 64)
    lengths = np.array([64])
    window = np.roll(symbols, 1).reshape(16, 4), symbols.reshape(16, 4)
    assert net32.log_likelihoods(symbols, lengths) == pytest.approx(
        net64.log_likelihoods(symbols, lengths), rel=1e-5
    )
    expected, _ = net64.gradient(*window, np.zeros((3, 4)))
    actual, _ = net32.gradient(*window, np.zeros((3, 4), np.float32))
    assert np.linalg.norm(actual - expected) < 1e-5 * np.linalg.norm(expected)


def test_scores_are_independent_of_windowing_and_batching(random_network, monkeypatch):
    network = random_network[0]
    rng = np.random.default_rng(1)
    texts = [
        np.append(rng.choice([0, 1, 3, 4, 5, 6], n), 2) for n in (0, 50, 7, 200, 7)
    ]
    unbatched = [
        network.log_likelihoods(text, np.array([len(text)]))[0] for text in texts
    ]
    monkeypatch.setattr(gru, "_MAX_LANES", 2)
    assert network.log_likelihoods(
        np.concatenate(texts), np.array(list(map(len, texts)))
    ) == pytest.approx(unbatched)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_counts_are_exact_and_network_beats_unigram_baseline_on_held_out_text(spark):
    training_rows = [*TRAINING, *EDGE_CASE_ROWS[:3], *EDGE_CASE_ROWS[5:]]
    model = fit_language_model(
        documents(spark, training_rows),
        n_symbols=256,
        max_common_tokens=300,
        n_epochs=2,
    )
    scored = score_documents(
        documents(spark, HELD_OUT + EDGE_CASE_ROWS), model, keep=["doc_id", "text"]
    ).collect()
    counts = Counter(token for row in training_rows for token in tokens(row[1]))
    assert (model.n_tokens, model.n_distinct, len(scored)) == (
        counts.total(),
        len(counts),
        len(HELD_OUT + EDGE_CASE_ROWS),
    )
    smoothed_total = counts.total() + len(counts) + 1
    for row in scored:
        doc_tokens = tokens(row.text)
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
            ),
            rel=1e-9,
        )
        assert -math.inf < row.score < 0
    held_out = [row for row in scored if row.doc_id in range(200, 240)]
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )


def test_language_model_handles_empty_training_set(spark):
    model = fit_language_model(documents(spark, []))
    row = score_documents(documents(spark, [(1, "two words")]), model).first()
    assert row[1:] == (
        3,
        0,
        0.0,
        pytest.approx(-3 * math.log10(model.layout.n_symbols)),
    )
    assert score_documents(documents(spark, []), model).count() == 0


def test_lattice_likelihoods_and_expected_counts_match_brute_force():
    pieces = {b"a": 0.1, b"b": 0.2, b"ab": 0.3, b"bab": 0.15, b"abaa": 0.25}

    def list_segmentations(word):
        prefixes = filter(word.startswith, pieces)
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in list_segmentations(word[len(prefix) :])
            ]
            if word
            else [[]]
        )

    trie = PieceTrie(list(pieces))
    piece_index = dict(
        zip(
            sorted({*pieces, *(bytes([n]) for n in range(256))}),
            np.flatnonzero(trie.is_piece),
        )
    )
    probabilities = np.zeros(len(trie.is_piece))
    expected = np.zeros(len(trie.is_piece))
    likelihoods = []
    probabilities[[piece_index[piece] for piece in pieces]] = list(pieces.values())
    words = ["ab", "ababaab", "b", "babab"]
    counts = np.array([1, 2, 3, 4])
    for word, count in zip(words, counts):
        weighted_paths = [
            (path, math.prod(map(pieces.get, path)))
            for path in list_segmentations(word.encode())
        ]
        likelihoods.append(sum(weight for _, weight in weighted_paths))
        for path, weight in weighted_paths:
            np.add.at(
                expected,
                [piece_index[piece] for piece in path],
                count * weight / likelihoods[-1],
            )
    assert np.exp(
        trie.log_likelihoods(pa.array(words), probabilities[None])[0]
    ) == pytest.approx(likelihoods)
    assert trie.expected_counts(
        pa.array(words), counts, probabilities
    ) == pytest.approx(expected)


def test_identifies_languages_of_held_out_documents(spark):
    training_df = documents(
        spark, [*TRAINING, *EDGE_CASE_ROWS, (1, None, "en"), (2, "", "de")]
    )
    models = fit_languages(
        training_df,
        read_pieces(tokenizer_path(MULTILINGUAL_PIECES)),
        max_rows_per_language=30,
    )
    short_rows = [
        (doc_id, " ".join(text.split()[:8]).upper() + " ### 123", lang)
        for doc_id, text, lang in HELD_OUT
    ]
    mixed_language_row = (
        1,
        f"{generate_text(1, 2000, 'fr')} {generate_text(1, 9000, 'de')}",
        "de",
    )
    docs = documents(spark, [*short_rows, mixed_language_row, *EDGE_CASE_ROWS])
    rows = identify_languages(docs, models, keep=["doc_id", "lang"]).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(row.lang_pred == row.lang for row in rows if row.lang)
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (n, 0) for n in (900, 901, 902, -7)
    }


def test_language_id_handles_ties_and_empty_training_set(spark):
    docs = documents(spark, [(1, "same words", "nl"), (2, "same words", "af")])
    assert identify_languages(docs, fit_languages(docs, [], n_iterations=1)).first()[
        1:
    ] == ("af", 0.5)
    assert identify_languages(docs, fit_languages(documents(spark, []), [])).first()[
        1:
    ] == ("und", 0)


def generate_corrupted_text(seed):
    """Generate deliberately low-quality text with uppercased words, repeated words or inserted symbols."""
    words = generate_text(seed).split()
    return " ".join(
        [[word.upper() + "!!", f"{word} " * 5, f"{word} |"][seed % 3] for word in words]
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def test_held_out_corrupted_text_gets_low_quality_score(spark):
    rows = [
        (
            n,
            (
                generate_corrupted_text(n)
                if n % 5 == 0
                else generate_text(n, 60, LANGUAGES[n])
            ),
        )
        for n in range(240)
    ]
    label_rows = [(n, int(n % 5 > 0)) for n in range(180)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
        (900, 1),
        (999, 0),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    scored = score_quality(
        docs, fit_quality(docs, labels(spark, label_rows), max_training_rows=150)
    ).collect()
    assert len(scored) == docs.count() and all(0 <= score <= 1 for _, score in scored)
    assert all(
        (score > 0.5) == (doc_id % 5 > 0)
        for doc_id, score in scored
        if doc_id in range(180, 240)
    )


def test_quality_score_is_one_half_without_labels(spark):
    weights = fit_quality(documents(spark, []), labels(spark, []))
    assert {
        row.score
        for row in score_quality(
            documents(spark, [(1, None), (2, "text")]), weights
        ).collect()
    } == {0.5}


def test_ngrams_do_not_cross_document_boundaries():
    batch_features, _ = hash_ngrams(pa.array(["a b", "", "b c"]), 1000)
    assert (
        batch_features[:, 2:].tolist()
        == hash_ngrams(pa.array(["b c"]), 1000)[0].tolist()
    )


def test_ftrl_update_matches_hand_computed_weights():
    learner = Ftrl(alpha=1, beta=1, l1=0.1, l2=0)
    state = np.zeros((2, 3))
    learner.update(state, np.array([0, 2]), np.array([1, 0.1]), label=1)
    assert learner.weights(*state) == pytest.approx([(0.5 - 0.1) / 1.5, 0, 0])
