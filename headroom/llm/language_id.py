"""Language identification with subword unigram models, marginalised over all segmentations.

Each language has its own distribution over the subword pieces of a shared, published vocabulary.
The forward algorithm computes a word's likelihood as the sum over all its segmentations, and
expectation maximisation (EM) fits the probabilities. Text is split into words on whitespace, ASCII
digits and ASCII punctuation; each word is lowercased and prefixed with a space.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit

from headroom.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    slice_by_size,
    iter_text_chunks,
    to_valid_utf8,
)
from headroom.llm.training import in_sample
from headroom.llm.words import (
    LOWER_CASE,
    dictionary_encode_words,
    concat_ranges,
    get_bytes_and_offsets,
    run_ids,
    run_starts,
    run_sums,
)
from headroom.runtime import write_scratch_table

UNDETERMINED = "und"
# Longer words are split into chunks of at most this many bytes, which are scored separately.
MAX_WORD_BYTES = 1024

_LOWER_LETTERS = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in LOWER_CASE
)
# Smoothing weights for interpolating each language with the cross-language mean and the uniform distribution.
_POOLED_SHARE, _UNIFORM_SHARE = 0.02, 0.001
_CHUNK_BYTES = 16 << 20
_LATTICE_CELLS = 1 << 19


class _LatticeStep(NamedTuple):
    """The active trie matches after consuming one more byte of each word, and that byte's likelihood scaling factor."""

    word: np.ndarray
    node: np.ndarray
    mass: np.ndarray
    factor: np.ndarray


class PieceTrie:
    """A prefix trie of vocabulary pieces. Probability matrices have one row per model and one column per node."""

    def __init__(self, pieces: Sequence[bytes]):
        pieces = {*pieces, *(bytes([byte]) for byte in range(256))} - {b""}
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self.is_piece = np.array([prefix in pieces for prefix in prefixes])
        self._depths = np.array(list(map(len, prefixes)), np.int16)
        self._edges = pd.Index(
            [-1, *(node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:])]
        )

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each model, marginalised over all segmentations."""
        totals = np.zeros((len(probabilities), len(words)))
        for word_indices, _, steps in self._lattices(words, probabilities):
            log_probs = np.zeros((len(probabilities), len(word_indices)))
            for step in steps:
                log_probs[:, : step.factor.shape[1]] += np.log(step.factor)
            for model_totals, model_log_probs in zip(totals, log_probs):
                np.add.at(model_totals, word_indices, model_log_probs)
        return totals

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Compute one model's expected piece counts by forward-backward, weighting the words by ``counts``."""
        piece_counts = np.zeros(len(probabilities))
        for word_indices, lengths, steps in self._lattices(words, probabilities[None]):
            offsets = run_starts(lengths + 1)
            boundary_counts = np.zeros((lengths + 1).sum())
            boundary_counts[offsets + lengths] = counts[word_indices]
            for end, (word, node, mass, factor) in reversed(list(enumerate(steps, 1))):
                match_counts = (
                    boundary_counts[offsets[word] + end] * mass[0] / factor[0, word]
                )
                np.add.at(
                    boundary_counts,
                    offsets[word] + end - self._depths[node],
                    match_counts,
                )
                np.add.at(piece_counts, node, match_counts)
        return piece_counts

    def _lattices(self, words: pa.Array, probabilities: np.ndarray) -> Iterator[tuple]:
        """Batch words longest first, yielding their indices in ``words``, lengths and forward pass steps."""
        data, offsets = get_bytes_and_offsets(words)
        n_chunks = -(-np.diff(offsets) // MAX_WORD_BYTES)
        word_indices = run_ids(n_chunks)
        starts = offsets[word_indices] + MAX_WORD_BYTES * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        lengths = np.minimum(offsets[word_indices + 1] - starts, MAX_WORD_BYTES)
        order = np.argsort(-lengths.astype(np.int16), kind="stable")
        for batch_slice in slice_by_size(
            lengths[order], max(_LATTICE_CELLS // len(probabilities), 1)
        ):
            batch = order[batch_slice]
            yield word_indices[batch], lengths[batch], self._forward(
                data, starts[batch], lengths[batch], probabilities
            )

    def _forward(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        probabilities: np.ndarray,
    ) -> Iterator[_LatticeStep]:
        """Run the scaled forward algorithm over all words, one byte at a time.

        To avoid underflow, each active match stores the likelihood of the text preceding it divided
        by the likelihood of the text consumed so far.
        """
        word = node = np.empty(0, np.int64)
        weight = np.empty((len(probabilities), 0))
        for position in range(lengths[0]):
            n_words = np.count_nonzero(lengths > position)
            word, node = np.append(word, np.arange(n_words)), np.append(
                node, np.zeros(n_words, np.int64)
            )
            node = self._edges.get_indexer(
                node * 256 + data.take(starts + position, mode="clip")[word]
            )
            active = np.flatnonzero((node > 0) & (word < n_words))
            word, node = word[active], node[active]
            weight = np.hstack([weight, np.ones((len(weight), n_words))]).take(
                active, axis=1
            )
            mass = weight * probabilities.take(node, axis=1)
            factor = np.stack([np.bincount(word, row, n_words) for row in mass])
            weight /= factor.take(word, axis=1)
            yield _LatticeStep(word, node, mass, factor)


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models with one row of piece probabilities per entry in the sorted ``languages`` list."""

    languages: list[str]
    trie: PieceTrie
    probabilities: np.ndarray


def read_pieces(rank_file: str) -> list[bytes]:
    """Read the vocabulary pieces from a ``.tiktoken`` rank file."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(rank_file).read_bytes().splitlines()
    ]


def fit_languages(
    docs_df: DataFrame,
    pieces: Sequence[bytes],
    *,
    max_rows_per_language: int = 1000,
    n_iterations: int = 3
) -> LanguageModels:
    """Fit a model for each non-null ``lang`` on the full ``text`` of its documents.

    Languages with more than ``max_rows_per_language`` documents are downsampled by ``doc_id`` to about
    that many. Null texts contribute no counts, and input without language labels produces no models.
    """
    labelled_df = docs_df.select(
        "doc_id",
        to_valid_utf8("text").alias("text"),
        to_valid_utf8("lang").alias("lang"),
    )
    doc_counts = sorted(
        labelled_df.where(col("lang").isNotNull()).groupBy("lang").count().collect()
    )
    languages = [language for language, _ in doc_counts]
    trie = PieceTrie(pieces)
    models = LanguageModels(
        languages,
        trie,
        np.tile(trie.is_piece / trie.is_piece.sum(), (len(languages), 1)),
    )
    if not languages:
        return models

    language_index = array_position(lit(languages), col("lang")).cast("int") - 1
    sample_fraction = get(
        lit([max_rows_per_language / n_docs for _, n_docs in doc_counts]),
        language_index,
    )
    sample_df = labelled_df.where(in_sample(sample_fraction)).select(
        "text", language_index.alias("language")
    )
    partial_counts_df = map_batches(
        sample_df, _count_words, "language int, word string, n long"
    )
    word_counts_df, _ = write_scratch_table(
        partial_counts_df.groupBy("language", "word").agg(F.sum("n").alias("n")),
        "language-words",
    )
    for _ in range(n_iterations):
        models = LanguageModels(
            languages,
            trie,
            _estimate_smoothed_probabilities(
                _compute_expected_counts(word_counts_df, models), trie
            ),
        )
    return models


def identify_languages(
    docs_df: DataFrame,
    models: LanguageModels,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, each full text's most likely language (``lang_pred``) and its posterior (``score``).

    Ties go to the first language in sorted order. Texts that are null or have no letters get "und" with
    score 0, as do all texts if there are no models. Each input row, including duplicates, produces one
    output row, so empty input gives empty output. Other columns are ignored regardless of their names.
    """
    broadcast_models = docs_df.sparkSession.sparkContext.broadcast(models)

    def identify(texts: pa.Array) -> tuple[Sequence[str], np.ndarray]:
        models = broadcast_models.value
        if not models.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        words = dictionary_encode_words(texts, _LOWER_LETTERS)
        word_log_probs = models.trie.log_likelihoods(
            _normalize_words(words.distinct), models.probabilities
        )
        text_log_probs = np.stack(
            [run_sums(row[words.codes], words.lengths) for row in word_log_probs]
        )
        posterior = 1 / np.exp(text_log_probs - text_log_probs.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = np.array([*models.languages, UNDETERMINED], object)
        return (
            labels[np.where(has_letter, text_log_probs.argmax(axis=0), -1)],
            posterior * has_letter,
        )

    return map_texts(
        docs_df, identify, "lang_pred string, score double", text, keep, _CHUNK_BYTES
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise("", pc.utf8_lower(words), " ")


def _count_words(batches: Batches) -> Batches:
    for texts, chunk in iter_text_chunks(batches):
        for language in chunk["language"].unique():
            words = dictionary_encode_words(
                texts.filter(pc.equal(chunk["language"], language)), _LOWER_LETTERS
            )
            normalized = _normalize_words(words.distinct)
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                [pa.repeat(language, len(counts)), normalized, counts],
                ["language", "word", "n"],
            )


def _compute_expected_counts(
    word_counts_df: DataFrame, models: LanguageModels
) -> np.ndarray:
    """Run the E-step, aggregating in Spark. The result collected to the driver is no larger than the models."""
    broadcast_models = word_counts_df.sparkSession.sparkContext.broadcast(models)

    def compute_partial_counts(batches: Batches) -> Batches:
        trie = broadcast_models.value.trie
        probabilities = broadcast_models.value.probabilities
        piece_counts = np.zeros(probabilities.shape)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["language"], language))
                piece_counts[language] += trie.expected_counts(
                    rows["word"], rows["n"].to_numpy(), probabilities[language]
                )
        flat_indices = np.flatnonzero(piece_counts)
        yield pa.record_batch(
            [flat_indices, piece_counts.flat[flat_indices]], ["cell", "n"]
        )

    totals = (
        map_batches(word_counts_df, compute_partial_counts, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_models.unpersist()
    counts = np.zeros(models.probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _estimate_smoothed_probabilities(counts: np.ndarray, trie: PieceTrie) -> np.ndarray:
    """Run the M-step, with smoothing so that foreign words and unseen pieces do not get zero probability."""
    unsmoothed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (
        unsmoothed
        + _POOLED_SHARE * unsmoothed.mean(axis=0)
        + _UNIFORM_SHARE * trie.is_piece / trie.is_piece.sum()
    )
    return (smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)
