"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction", KDD 2013. Features are the
relative frequencies of unigrams and bigrams, over both surface forms and word shapes.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from headroom.llm.batches import Batches, map_texts, iter_text_chunks, to_valid_utf8
from headroom.llm.hashing import avalanche, xxh64
from headroom.llm.training import in_sample, run_parameter_mixing_step
from headroom.llm.words import (
    KEEP_CASE,
    get_bytes_and_offsets,
    run_starts,
    run_sums,
    split_words,
)
from headroom.operators.joins import lookup_join
from headroom.runtime import write_scratch_table

_ROWS_PER_REPLICA = 2000
_BIAS = -1
# A word's shape is a bitmask of the character classes it contains. Each byte belongs to the first matching class.
_ALL_BYTES = bytes(range(256)).decode("latin-1")
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    string.punctuation,
    _ALL_BYTES,
)
_CHAR_CLASS_BITS = np.array(
    [
        next(1 << i for i, chars in enumerate(_CHAR_CLASSES) if byte in chars)
        for byte in _ALL_BYTES
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with per-coordinate learning rates.

    The state has two rows: ``z``, the adjusted sum of gradients, and ``n``, the sum of squared gradients.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss. Most are exactly zero."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place from one example. The indices in ``features`` must be unique."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[:, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_training_rows: int = 10_000,
    n_buckets: int = 1 << 18,
    n_epochs: int = 3,
    learner: Ftrl = Ftrl(),
) -> np.ndarray:
    """Train on the documents labelled 0 or 1 in ``labels``, and return one weight per hash bucket followed by the bias.

    Labelled ids are downsampled to about ``max_training_rows`` if there are more. Null labels and ids
    are ignored, multiple labels for one id are averaged, and null text is treated as empty.
    With no training examples, all weights are zero and every text scores 0.5.
    """
    valid_labels = labels.filter(col(label).isin(0, 1) & col("doc_id").isNotNull())
    sampled_labels = valid_labels.filter(
        in_sample(max_training_rows / max(valid_labels.count(), 1))
    )
    targets = sampled_labels.groupBy("doc_id").agg(avg(label).alias("label"))
    joined_df = lookup_join(
        docs.select("doc_id", to_valid_utf8("text").alias("text")),
        targets,
        ["doc_id"],
        "inner",
    )
    n_replicas = 1 + sampled_labels.count() // _ROWS_PER_REPLICA
    partitioned_df = (
        joined_df.distinct()
        .repartition(n_replicas)
        .sortWithinPartitions(F.hash("doc_id"))
    )
    train_df, _ = write_scratch_table(
        partitioned_df.select("text", "label"), "quality-examples"
    )

    def train_partition(parameters: np.ndarray, batches: Batches) -> int:
        state, n_examples = parameters.reshape(2, -1), 0
        for texts, chunk in iter_text_chunks(batches):
            buckets, lengths = hash_ngrams(texts, n_buckets)
            for start, length, target in zip(
                run_starts(lengths), lengths, chunk["label"].to_pylist()
            ):
                features, counts = np.unique(
                    buckets[:, start : start + length], return_counts=True
                )
                learner.update(
                    state,
                    np.append(features, _BIAS),
                    np.append(counts / max(length, 1), 1),
                    target,
                )
            n_examples += len(texts)
        return n_examples

    parameters = np.zeros(2 * (n_buckets + 1))
    for _ in range(n_epochs):
        parameters = run_parameter_mixing_step(train_df, parameters, train_partition)
    return learner.weights(*parameters.reshape(2, -1))


def score_quality(
    docs: DataFrame,
    weights: np.ndarray,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``score``, the predicted probability of label 1 for each full text.

    Null or empty text is scored using only the bias. The output has one row per input row, including
    duplicates, so empty input gives empty output. Other columns are ignored regardless of name.
    """
    weights_bc = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        buckets, lengths = hash_ngrams(texts, len(weights_bc.value) - 1)
        dot_products = run_sums(
            weights_bc.value[buckets].sum(axis=0), lengths
        ) / np.maximum(lengths, 1)
        return [_sigmoid(dot_products + weights_bc.value[_BIAS])]

    return map_texts(docs, score_batch, "score double", text, keep)


def hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the four n-grams ending at each word (one column per word) and each text's word count."""
    words, lengths = split_words(texts, KEEP_CASE)
    data, offsets = get_bytes_and_offsets(words)
    doc_starts = run_starts(lengths)[lengths > 0]

    def lag(hashes: np.ndarray) -> np.ndarray:
        shifted = np.roll(hashes, 1)
        shifted[doc_starts] = 0
        return shifted

    word_hashes = xxh64(data, offsets[:-1], np.diff(offsets))
    char_class_masks = np.bitwise_or.reduceat(_CHAR_CLASS_BITS[data], offsets[:-1])
    shape_hashes = avalanche(
        char_class_masks.astype(np.uint64) * 2 + (word_hashes == lag(word_hashes))
    )
    ngrams = [
        word_hashes,
        shape_hashes,
        avalanche(word_hashes + 3 * lag(word_hashes)),
        avalanche(shape_hashes + 3 * lag(shape_hashes)),
    ]
    return (
        np.stack(
            [((hashes >> 32) * n_buckets >> 32).astype(np.int32) for hashes in ngrams]
        ),
        lengths,
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
