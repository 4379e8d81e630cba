"""Document scoring with a GRU language model trained on the full corpus.

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended per document.
The network predicts symbols: the most frequent words get a dedicated symbol, and the rest are hashed
into shared symbols by their leading and trailing bytes. Within a symbol, a word's probability is proportional
to its add-one smoothed corpus count, so every word has a nonzero probability and all word counts are needed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from headroom.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    iter_text_chunks,
    to_valid_utf8,
)
from headroom.llm.gru import Layout, Network
from headroom.llm.hashing import avalanche
from headroom.llm.training import in_sample, run_parameter_mixing_step
from headroom.llm.words import (
    LOWER_CASE,
    EncodedWords,
    dictionary_encode_words,
    lookup_word_indices,
    get_bytes_and_offsets,
    run_sums,
)
from headroom.operators.columns import named
from headroom.runtime import write_scratch_table

# Words are never empty, so the empty string is a safe end-of-document sentinel.
END_TOKEN = ""

# Fractions of the corpus after which replicas are averaged. Averaging early keeps them from diverging.
_MIXING_POINTS = (0.0, 0.1, 1.0)
_MAX_COMMON_WORD_LENGTH = 64
_CHUNK_BYTES = 14 << 20


@dataclass(frozen=True)
class Lexicon:
    """Common tokens and their counts (end token first, then by descending count), plus the token-to-symbol mapping.

    ``numbering`` ranks the symbols by ``masses``, the sum of add-one smoothed counts over each symbol's tokens.
    """

    tokens: pa.Array
    counts: np.ndarray
    n_own: int
    n_shared: int
    numbering: np.ndarray
    masses: np.ndarray | None = None

    def symbols(
        self, tokens: pa.Array, indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Map tokens to symbol ids. Pass their ``indices`` in the common tokens, if known, to skip the lookup."""
        indices = (
            lookup_word_indices(tokens, self.tokens[: self.n_own])
            if indices is None
            else indices
        )
        data, offsets = get_bytes_and_offsets(tokens)
        data, first, last = np.append(data, np.uint8(0)), offsets[:-1], offsets[1:] - 1
        key_offsets = (first, np.minimum(first + 1, last), last)
        hash_keys = sum(
            data[offset].astype(np.uint64) << 8 * i
            for i, offset in enumerate(key_offsets)
        )
        hashed_symbols = self.n_own + (avalanche(hash_keys) % self.n_shared).astype(
            np.int64
        )
        return self.numbering[
            np.where((indices >= 0) & (indices < self.n_own), indices, hashed_symbols)
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Trained network and corpus token counts. Only common token counts are collected to the driver."""

    lexicon: Lexicon
    layout: Layout
    state: np.ndarray
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame,
    *,
    n_hidden: int = 16,
    n_symbols: int = 2048,
    n_classes: int = 32,
    n_epochs: int = 1,
    max_common_tokens: int = 1 << 19,
) -> LanguageModel:
    """Count all tokens in ``docs`` and train the network on them for ``n_epochs`` epochs.

    Null text is treated as empty and contains only the end token. Duplicate rows are counted each time. With
    empty input, the symbol distribution is uniform. ``max_common_tokens`` limits the number of counts
    broadcast; it does not affect results as long as it is at least ``n_symbols``.
    """
    texts = docs.select(to_valid_utf8("text").alias("text"), "doc_id")
    partial_counts = map_batches(
        texts.select("text"), _count_tokens, "token string, n long"
    )
    counts, n_distinct = write_scratch_table(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n")), "token-counts"
    )
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    count_histogram = sorted(counts.groupBy("n").count().collect(), reverse=True)
    lexicon = _build_lexicon(counts, count_histogram, max_common_tokens, n_symbols)
    layout = Layout.for_frequencies(
        lexicon.masses, int(lexicon.numbering[0]), n_hidden, n_classes
    )
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)

    def train_partition(state: np.ndarray, batches: Batches) -> int:
        network, n_tokens = Network(layout, state), 0
        for chunk, _ in iter_text_chunks(batches, _CHUNK_BYTES):
            tokens = _tokenize(chunk)
            network.train(lexicon_bc.value.symbols(tokens.distinct)[tokens.codes])
            n_tokens += len(tokens.codes)
        return n_tokens

    state = layout.initial_state(lexicon.masses)
    for start, end in list(pairwise(_MIXING_POINTS)) * n_epochs:
        state = run_parameter_mixing_step(
            texts.filter(in_sample(end) & ~in_sample(start)).select("text"),
            state,
            train_partition,
        )
    lexicon_bc.unpersist()
    return LanguageModel(
        lexicon,
        layout,
        state,
        counts,
        sum(count * bin_size for count, bin_size in count_histogram),
        n_distinct,
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``n_tokens``, ``n_known`` and two log10 probabilities for each full text.

    ``score`` comes from the model, and ``base_score`` from an add-one smoothed unigram baseline. ``n_known``
    counts tokens seen in training. Null text is treated as empty. The output has one row per input row,
    including duplicates, so empty input gives empty output. Other columns are ignored regardless of name.

    Inference runs map-side, without shuffling the texts. Only rare tokens are shuffled to join with their counts.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.layout, model.state)
    )
    schema = "n_tokens long, n_known long, base_score double, score double, _rare array<struct<token: string, k: int>>"
    partial_df = map_texts(
        docs,
        lambda texts: _compute_partial_scores(texts, *model_bc.value),
        schema,
        text,
        keep,
        _CHUNK_BYTES,
    )
    # Materialise the row ids before using them as a join key, so task retries cannot change them.
    staged_df, _ = write_scratch_table(
        partial_df.withColumn("_row", monotonically_increasing_id()), "partial-scores"
    )

    # Only very long or unseen tokens can be hot keys here, and AQE splits the resulting skewed partitions.
    rare_tokens_df = staged_df.select("_row", inline("_rare")).join(
        model.counts.hint("merge"), "token"
    )
    rare_aggs = struct(
        F.sum("k").alias("known"), F.sum(col("k") * log10(col("n") + 1)).alias("logs")
    )
    rare_totals_df = rare_tokens_df.groupBy("_row").agg(rare_aggs.alias("_rare"))
    log_counts = col("base_score") + coalesce("_rare.logs", lit(0))
    total_cols = {
        "n_known": col("n_known") + coalesce("_rare.known", lit(0)),
        "base_score": log_counts
        - col("n_tokens") * math.log10(model.n_tokens + model.n_distinct + 1),
        "score": log_counts + col("score"),
    }
    joined_df = staged_df.drop("_rare").join(
        rare_totals_df.hint("merge"), "_row", "left"
    )
    return joined_df.withColumns(total_cols).select(
        *map(named, partial_df.columns[:-1])
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    codes, distinct, lengths = dictionary_encode_words(texts, LOWER_CASE)
    distinct_with_end = pa.concat_arrays(
        [distinct, pa.array([END_TOKEN], distinct.type)]
    )
    return EncodedWords(
        np.insert(codes, np.cumsum(lengths), len(distinct)),
        distinct_with_end,
        lengths + 1,
    )


def _count_tokens(batches: Batches) -> Batches:
    for texts, _ in iter_text_chunks(batches, _CHUNK_BYTES):
        tokens = _tokenize(texts)
        yield from pa.table(
            {"token": tokens.distinct, "n": np.bincount(tokens.codes)}
        ).to_batches(1 << 16)


def _build_lexicon(
    counts: DataFrame,
    count_histogram: list[tuple[int, int]],
    max_common: int,
    n_symbols: int,
) -> Lexicon:
    """Collect about ``max_common`` of the most frequent short tokens and aggregate the symbol masses in Spark."""
    n_above, cutoff, fraction = 0, 0, 0.0
    for count, bin_size in count_histogram:
        if n_above + bin_size > max_common:
            cutoff = count
            fraction = (max_common - n_above) / bin_size
            break
        n_above += bin_size
    is_frequent = (
        (col("n") > cutoff)
        | (col("n") == cutoff) & in_sample(fraction, "token")
        | (col("token") == END_TOKEN)
    )
    common = (
        counts.filter(is_frequent & (octet_length("token") <= _MAX_COMMON_WORD_LENGTH))
        .toArrow()
        .sort_by("token")
    )
    if not len(common):
        common = pa.table({"token": [END_TOKEN], "n": [0]})
    common = pa.concat_tables([common[:1], common[1:].sort_by([("n", "descending")])])
    n_dedicated = min(len(common), n_symbols // 2)
    n_shared = n_symbols // 2
    base_lexicon = Lexicon(
        common["token"].combine_chunks(),
        common["n"].to_numpy(),
        n_dedicated,
        n_shared,
        np.arange(n_symbols),
    )
    lexicon_bc = counts.sparkSession.sparkContext.broadcast(base_lexicon)

    def sum_masses(batches: Batches) -> Batches:
        masses = np.zeros(n_dedicated + n_shared, np.int64)
        for batch in batches:
            np.add.at(
                masses,
                lexicon_bc.value.symbols(batch["token"]),
                batch["n"].to_numpy() + 1,
            )
        yield pa.record_batch(
            [np.flatnonzero(masses), masses[masses > 0]], ["symbol", "mass"]
        )

    # Reserve a mass of one in each shared symbol for out-of-vocabulary words.
    masses = (np.arange(n_dedicated + n_shared) >= n_dedicated).astype(np.int64)
    for symbol, mass in (
        map_batches(counts, sum_masses, "symbol long, mass long")
        .groupBy("symbol")
        .sum("mass")
        .collect()
    ):
        masses[symbol] += mass
    lexicon_bc.unpersist()
    mass_order = np.argsort(-masses, kind="stable")
    symbol_ranks = mass_order.argsort().astype(np.min_scalar_type(n_symbols))
    return replace(
        base_lexicon, numbering=symbol_ranks, masses=np.maximum(masses[mass_order], 1)
    )


def _compute_partial_scores(
    texts: pa.Array, lexicon: Lexicon, layout: Layout, state: np.ndarray
) -> tuple:
    """Compute the score components of each text that do not need the corpus counts of rare tokens.

    Returns the token count, the number of known common tokens, their summed log10(count + 1), the
    summed log10(symbol probability / symbol mass), and the term frequency of each rare token.
    """
    codes, distinct, lengths = _tokenize(texts)
    indices = lookup_word_indices(distinct, lexicon.tokens)
    counts = np.where(indices >= 0, lexicon.counts[indices], 0)
    symbols = lexicon.symbols(distinct, indices)[codes]
    symbol_log_probs = Network(layout, state).log_likelihoods(
        symbols, lengths
    ) / math.log(10)

    rare_positions = np.flatnonzero((indices < 0)[codes])
    doc_token_keys = (
        np.cumsum(lengths).searchsorted(rare_positions, "right") * len(distinct)
        + codes[rare_positions]
    )
    doc_token_keys, term_freqs = np.unique(doc_token_keys, return_counts=True)
    rare_tokens = pa.StructArray.from_arrays(
        [distinct.take(doc_token_keys % len(distinct)), term_freqs.astype(np.int32)],
        ["token", "k"],
    )
    return (
        lengths,
        run_sums((counts > 0)[codes], lengths, np.int32),
        run_sums(np.log10(counts + 1)[codes], lengths),
        symbol_log_probs - run_sums(np.log10(lexicon.masses)[symbols], lengths),
        pa.ListArray.from_arrays(
            doc_token_keys.searchsorted(np.arange(len(texts) + 1) * len(distinct)),
            rare_tokens,
        ),
    )
