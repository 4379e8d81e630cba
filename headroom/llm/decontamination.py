"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds a suffix array per shard of its documents and binary-searches it for every suffix
of every benchmark item. The corpus is scanned in place without a shuffle. Words are runs of ASCII
letters, digits and non-ASCII characters, with A-Z lowercased; positions are zero-based word offsets.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from headroom.llm.batches import (
    Batches,
    apply_preserving_columns,
    map_batches,
    map_texts,
    iter_text_chunks,
    to_valid_utf8,
)
from headroom.llm.words import (
    LOWER_ALPHANUMERIC,
    dictionary_encode_words,
    lookup_word_indices,
    concat_ranges,
    run_ids,
    run_starts,
    split_words,
)
from headroom.operators.joins import lookup_join
from headroom.runtime import write_scratch_table

# Target size of a broadcast benchmark block. Larger benchmarks require one corpus scan per block.
BLOCK_BYTES = 8 << 20

_SHARD_BYTES = 4 << 20
# The gap sentinel marks document ends and words outside the benchmark vocabulary; it never matches.
_GAP, _ITEM_END = -1, -2
_CONTAMINATION_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>, longest_match struct<length: int, start: int>"


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items as one sequence of word ids, with the item index for each position."""

    ids: pa.Array
    vocabulary: pa.Array
    tokens: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search each full document for ``ngram_size`` consecutive words of an item, or all of a shorter item.

    Returns the ``keep`` columns, ``n_words``, ``hit_words`` (sorted positions of matched words),
    ``item_ids`` (distinct, sorted strings) and ``longest_match`` (``length`` and ``start``; the last
    match on ties, or null if there is none). Null texts have no words, and an empty benchmark matches
    nothing. Items with a null id still match but are not listed. Returns one row per input row, including
    duplicates, so empty input produces empty output. Other columns are ignored, regardless of name.
    """
    blocks, n_blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    if n_blocks == 1:
        return _search_block(docs, next(blocks), ngram_size, text, keep)

    keyed_df = docs.withColumn("_text_key", sha2(to_valid_utf8(text), 256))
    hit_dfs = []
    for _, block in zip(range(n_blocks - 1), blocks):
        hits_df = _search_block(
            keyed_df, block, ngram_size, text, ["_text_key"]
        ).filter(F.size("hit_words") > 0)
        hit_dfs.append(write_scratch_table(hits_df.distinct(), "benchmark-hits")[0])
        block.destroy()
    array_cols = ("hit_words", "item_ids")
    array_aggs = [flatten(collect_list(name)).alias(name) for name in array_cols]
    summary = struct(*array_aggs, F.max("longest_match").alias("longest_match")).alias(
        "_earlier"
    )
    earlier_hits_df = reduce(DataFrame.union, hit_dfs).groupBy("_text_key").agg(summary)
    last_block_df, _ = write_scratch_table(
        _search_block(keyed_df, next(blocks), ngram_size, text, [*keep, "_text_key"]),
        "benchmark-hits",
    )
    merged_cols = {
        name: sort_array(array_union(name, coalesce(f"_earlier.{name}", name)))
        for name in array_cols
    }
    merged_cols["longest_match"] = greatest("longest_match", "_earlier.longest_match")
    return (
        lookup_join(last_block_df, earlier_hits_df, ["_text_key"])
        .withColumns(merged_cols)
        .drop("_text_key", "_earlier")
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``, preserving all columns."""
    return apply_preserving_columns(
        docs,
        lambda df, keep: find_contamination(
            df, benchmark, ngram_size, keep=keep
        ).filter(F.size("hit_words") == 0),
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each item's longest match in the corpus as ``item_id, length, doc_id, doc_start, item_start``.

    Ties are broken by the smallest ``doc_id``, then the earliest positions. Items that share no words
    with the corpus are omitted, and rows with the same ``item_id`` are treated as one item.
    """

    def search(block: Broadcast) -> DataFrame:
        def process_batches(batches: Batches) -> Batches:
            for _, chunk in iter_text_chunks(batches, _SHARD_BYTES):
                yield _find_longest_matches_in_shard(
                    chunk.sort_by("doc_id", null_placement="at_start"), block.value
                )

        texts_df = docs.select(
            coalesce(to_valid_utf8("text"), lit("")).alias("text"),
            col("doc_id").cast("long"),
        )
        matches_df = map_batches(
            texts_df,
            process_batches,
            "item_id string, length long, doc_id long, doc_start long, item_start long",
        )
        best_match = F.min(
            struct((-col("length")).alias("rank"), *matches_df.columns[1:])
        ).alias("best")
        materialized_df, _ = write_scratch_table(
            matches_df.groupBy("item_id").agg(best_match), "benchmark-matches"
        )
        block.destroy()
        return materialized_df

    block_matches_df = reduce(
        DataFrame.union,
        map(search, _broadcast_benchmark_blocks(benchmark, block_bytes)[0]),
    )
    item_id = col("item_id").cast(benchmark.schema["item_id"].dataType)
    return (
        block_matches_df.groupBy("item_id")
        .agg(F.min("best").alias("best"))
        .select(item_id, "best.*")
        .drop("rank")
    )


class SuffixArray:
    """Suffix array for a document shard, restricted to suffixes that start with a word in ``vocabulary``."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        words, self.lengths = split_words(texts, LOWER_ALPHANUMERIC)
        self.tokens = np.insert(
            lookup_word_indices(words, vocabulary), np.cumsum(self.lengths), _GAP
        )
        self.text_starts = run_starts(self.lengths + 1)
        self.order = self._sorted_suffixes()

    def _sorted_suffixes(self) -> np.ndarray:
        """Sort by prefix doubling, re-sorting only tied suffixes. Gaps rank by position, so they break ties."""
        size = len(self.tokens)
        ranks = np.where(
            self.tokens == _GAP, np.arange(size), size + self.tokens.astype(np.int64)
        )
        order = np.flatnonzero(self.tokens != _GAP)
        tied, prefix_length = np.arange(len(order)), 1
        while len(tied):
            suffixes = order[tied]
            keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_length]
            sort_indices = keys.argsort()
            order[tied] = suffixes = suffixes[sort_indices]
            is_group_start = np.diff(keys[sort_indices], prepend=-1) != 0
            ranks[suffixes] = size + np.maximum.accumulate(tied * is_group_start)
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            prefix_length = 2 * prefix_length
        return order

    def matches(
        self, pattern: np.ndarray, all_up_to: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each match length, the matching start positions in ``pattern`` and their ranges in ``order``.

        Beyond ``all_up_to`` words, a suffix is pruned once all its matches extend to the left,
        since it can no longer be the longest match.
        """
        starts = np.flatnonzero(pattern != _ITEM_END)
        low, high, length = (
            np.zeros_like(starts),
            np.full_like(starts, len(self.order)),
            0,
        )
        while len(starts):
            next_words, prev_counts = pattern[starts + length], high - low
            low, high = (
                self._first_at_least(word, length, low, high)
                for word in (next_words, next_words + 1)
            )
            length += 1
            is_active = high > low
            if length > all_up_to:
                is_active[1:] &= (np.diff(starts) > 1) | (
                    (high - low)[:-1] < prev_counts[1:]
                )
            starts, low, high = starts[is_active], low[is_active], high[is_active]
            yield length, starts, low, high

    def _first_at_least(
        self, words: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for its lower bound. Suffixes in a range share their first ``offset`` words."""
        while (is_active := low < high).any():
            middle = (low + high) // 2
            is_less = (
                self.tokens.take(
                    self.order.take(middle, mode="clip") + offset, mode="clip"
                )
                < words
            )
            low = np.where(is_active & is_less, middle + 1, low)
            high = np.where(is_less, high, middle)
        return low

    def located(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to document indices and word offsets within those documents."""
        doc_indices = self.text_starts.searchsorted(positions, "right") - 1
        return doc_indices, positions - self.text_starts[doc_indices]


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> tuple[Iterator[Broadcast], int]:
    """Split the benchmark into blocks of about ``block_bytes``; return lazy broadcasts and the block count."""
    items_df = benchmark.select(
        col("item_id").cast("string"), to_valid_utf8("text").alias("text")
    ).dropna(subset="text")
    n_blocks = (
        1
        + (items_df.agg(F.sum(octet_length("text") + 16)).first()[0] or 0)
        // block_bytes
    )

    def broadcast_block(block_index: int) -> Broadcast:
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        ).distinct()
        table = (block_df if n_blocks > 1 else items_df).toArrow().sort_by("item_id")
        word_ids, vocabulary, lengths = dictionary_encode_words(
            table["text"].combine_chunks(), LOWER_ALPHANUMERIC
        )
        tokens = np.insert(word_ids, np.cumsum(lengths), _ITEM_END)
        block = _BenchmarkBlock(
            table["item_id"].combine_chunks(),
            vocabulary,
            tokens,
            run_ids(lengths + 1),
            lengths,
        )
        return benchmark.sparkSession.sparkContext.broadcast(block)

    return map(broadcast_block, range(n_blocks)), n_blocks


def _search_block(
    docs: DataFrame, block: Broadcast, ngram_size: int, text: str, keep: Sequence[str]
) -> DataFrame:
    if ngram_size < 1:
        raise ValueError("A window needs at least one word")
    result_df = map_texts(
        docs,
        lambda texts: _find_shard_contamination(texts, block.value, ngram_size),
        _CONTAMINATION_SCHEMA,
        text,
        keep,
        _SHARD_BYTES,
    )
    return result_df.withColumn("item_ids", array_distinct(array_compact("item_ids")))


def _find_shard_contamination(
    texts: pa.Array, block: _BenchmarkBlock, ngram_size: int
) -> tuple:
    """Compute the ``find_contamination`` result columns for one shard and one benchmark block."""
    suffix_array = SuffixArray(texts, block.vocabulary)
    n_items = max(len(block.ids), 1)
    match_lengths = np.zeros(len(suffix_array.tokens), np.int32)
    doc_item_keys = [np.empty(0, np.int64)]
    for length, starts, low, high in suffix_array.matches(block.tokens, ngram_size):
        item_indices = block.owners[starts]
        min_lengths = np.minimum(block.lengths[item_indices], ngram_size)
        hits = _distinct_key_indices(low, length >= min_lengths)
        match_lengths[
            suffix_array.order[concat_ranges(low[hits], (high - low)[hits])]
        ] = length
        ngram_hits = _distinct_key_indices(
            low * n_items + item_indices, length == min_lengths
        )
        if len(ngram_hits):
            doc_indices, _ = suffix_array.located(
                suffix_array.order[
                    concat_ranges(low[ngram_hits], (high - low)[ngram_hits])
                ]
            )
            doc_item_keys.append(
                np.unique(
                    doc_indices * n_items
                    + np.repeat(item_indices[ngram_hits], (high - low)[ngram_hits])
                )
            )

    def group_by_doc(sorted_doc_indices: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            sorted_doc_indices.searchsorted(np.arange(len(texts) + 1)), values
        )

    positions = np.arange(len(match_lengths))
    match_positions = np.flatnonzero(match_lengths)
    hit_doc_indices, hit_words = suffix_array.located(
        np.flatnonzero(np.maximum.accumulate(positions + match_lengths) > positions)
    )
    pair_doc_indices, pair_item_indices = np.divmod(
        np.sort(np.concatenate(doc_item_keys)), n_items
    )
    match_doc_indices, match_starts = suffix_array.located(match_positions)
    longest_matches = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_matches,
        match_doc_indices,
        match_lengths[match_positions].astype(np.int64) << 32 | match_starts,
    )
    return (
        suffix_array.lengths,
        group_by_doc(hit_doc_indices, pa.array(hit_words, pa.int32())),
        group_by_doc(pair_doc_indices, block.ids.take(pair_item_indices)),
        [
            divmod(match, 1 << 32) if match else None
            for match in longest_matches.tolist()
        ],
    )


def _distinct_key_indices(keys: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the first index of each distinct key among the elements selected by ``mask``."""
    return np.flatnonzero(mask)[np.unique(keys[mask], return_index=True)[1]]


def _find_longest_matches_in_shard(
    docs: pa.RecordBatch, block: _BenchmarkBlock
) -> pa.RecordBatch:
    """Find each item's longest matches in a shard. ``docs`` must be sorted by ``doc_id``."""
    suffix_array = SuffixArray(docs["text"], block.vocabulary)
    lengths, lows, highs = np.zeros((3, len(block.tokens)), np.int64)
    for length, starts, low, high in suffix_array.matches(block.tokens, all_up_to=1):
        lengths[starts], lows[starts], highs[starts] = length, low, high
    max_lengths = np.zeros(len(block.ids), np.int64)
    np.maximum.at(max_lengths, block.owners, lengths)
    best_starts = np.flatnonzero((lengths > 0) & (lengths == max_lengths[block.owners]))
    doc_indices, doc_starts = suffix_array.located(
        np.array(
            [suffix_array.order[lows[i] : highs[i]].min() for i in best_starts],
            np.int64,
        )
    )
    item_indices = block.owners[best_starts]
    return pa.record_batch(
        {
            "item_id": block.ids.take(item_indices),
            "length": lengths[best_starts],
            "doc_id": docs["doc_id"].take(doc_indices),
            "doc_start": doc_starts,
            "item_start": best_starts - run_starts(block.lengths + 1)[item_indices],
        }
    )
