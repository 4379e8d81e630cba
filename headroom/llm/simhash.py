"""Near-duplicate detection with SimHash, using the pigeonring principle for candidate generation.

Fingerprints are split into a ring of ``d + 1`` segments. If two differ in at most ``d`` bits, there
is a starting segment from which every chain of ``l`` consecutive segments differs in at most
``l * d / (d + 1)`` bits (Qin and Xiao, VLDB 2018). Short chains form the shuffle key, longer chains
prune pairs within a bucket, and only the remaining candidates get the full Hamming distance check.
Larger corpora use more segments per key, which keeps buckets small without changing the matches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from headroom.llm.batches import (
    Batches,
    apply_preserving_columns,
    map_batches,
    map_texts,
)
from headroom.llm.hashing import xxh64
from headroom.llm.words import (
    LOWER_CASE,
    concat_ranges,
    get_bytes_and_offsets,
    run_starts,
    run_sums,
    split_words,
)
from headroom.operators.graph import connected_components
from headroom.operators.joins import Lookup, lookup_join
from headroom.runtime import write_scratch_table

SEED = 42
# Larger buckets are split into blocks of about this many fingerprints. Tasks process tiles of one or two blocks.
BLOCK_SIZE = 1024

# Number of parts per segment. A key omits one part for each bit in which its chain may differ.
_N_PARTS = 3
# Approximate cost of shuffling and sorting one extra key, measured in comparisons.
_KEY_COST = 200
_BUCKET_KEY = ["mask", "bits"]


def fingerprints(
    docs: DataFrame,
    shingle_words: int,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the 64-bit SimHash ``fingerprint`` of each full text, as a long.

    Texts are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text that is null or has no words gets fingerprint 0.
    """
    return map_texts(
        docs,
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        "fingerprint long",
        text,
        keep,
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and is null only if all its ids are null.
    Duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    fingerprints_df, _ = write_scratch_table(
        fingerprints(docs, shingle_words), "fingerprints"
    )
    grouped = lookup_join(
        fingerprints_df,
        _find_group_representatives(fingerprints_df, col("doc_id"), max_distance),
        ["fingerprint"],
    )
    return grouped.select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Null ids sort last, and rows with the same id and text are deduplicated. Texts are shuffled
    only if the list of rows to drop is too large to broadcast.
    """
    row_key = struct(
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    keyed = docs.select("text", row_key.alias("row_key"))
    fingerprints_df, _ = write_scratch_table(
        fingerprints(keyed, shingle_words, keep=["row_key"]), "fingerprints"
    )
    members = lookup_join(
        fingerprints_df,
        _find_group_representatives(fingerprints_df, col("row_key"), max_distance),
        ["fingerprint"],
        "inner",
    )
    key_counts = members.groupBy(
        "row_key", (col("row_key") == col("leader")).alias("stays")
    ).count()
    duplicate_keys, _ = write_scratch_table(
        key_counts.filter(~col("stays") | (col("count") > 1)).drop("count"),
        "duplicates",
    )

    def deduplicate(df: DataFrame, column_names: list[str]) -> DataFrame:
        df = df.withColumn(
            "doc_id", col(column_names[docs.columns.index("doc_id")])
        ).withColumn("row_key", row_key)
        unique_df = lookup_join(df, duplicate_keys, ["row_key"], "anti")
        repeated_keys = duplicate_keys.filter("stays")
        if repeated_keys.isEmpty():
            return unique_df
        return unique_df.unionByName(
            lookup_join(df, repeated_keys, ["row_key"], "semi").dropDuplicates(
                ["row_key"]
            )
        )

    return apply_preserving_columns(docs, deduplicate)


@dataclass(frozen=True)
class Ring:
    """Pigeonring segments and chain thresholds for ``max_distance``. Shuffle keys span ``key_segments`` segments."""

    max_distance: int
    key_segments: int = 2

    def __post_init__(self):
        if not 0 <= self.max_distance < 64 // _N_PARTS:
            raise ValueError(
                f"The distance must be from 0 to {64 // _N_PARTS - 1} bits"
            )

    @classmethod
    def for_corpus(cls, max_distance: int, n_fingerprints: int) -> "Ring":
        """Build a ring for ``n_fingerprints`` distinct fingerprints, lengthening the keys while the cost decreases."""
        ring = cls(max_distance)
        while (candidate := cls(max_distance, ring.key_segments + 1)).cost(
            n_fingerprints
        ) < ring.cost(n_fingerprints):
            ring = candidate
        return ring

    def cost(self, n_fingerprints: int) -> float:
        """Estimate the per-fingerprint cost of shuffling keys and checking false positives, in comparisons."""
        return sum(
            _KEY_COST + n_fingerprints / 2 ** (mask.bit_count() + 1)
            for mask in self.key_masks()
        )

    def segments(self, start: int) -> list[range]:
        """Return the bit range of each segment in ring order, beginning at segment ``start``."""
        segments = _split_bit_range(range(64), self.max_distance + 1)
        return segments[start:] + segments[:start]

    def key_masks(self) -> list[int]:
        """Return bit masks such that any two fingerprints within ``max_distance`` are equal under at least one."""
        return [mask for _, mask in self._keys()]

    def longer_chains(self) -> list[tuple[np.ndarray, int]]:
        """Return per-key chain masks and a distance threshold for each length beyond the key, up to the full ring."""
        n_segments = self.max_distance + 1
        masks = np.array(
            [
                list(accumulate(map(_bit_mask, self.segments(start))))
                for start, _ in self._keys()
            ],
            np.uint64,
        )
        lengths = range(min(self.key_segments + 1, n_segments), n_segments + 1)
        return [(masks[:, n - 1], n * self.max_distance // n_segments) for n in lengths]

    def _keys(self) -> Iterator[tuple[int, int]]:
        """Yield (start segment, key mask) pairs, omitting each combination of parts that is allowed to differ.

        The thresholds allow the n-th differing bit no earlier than n segments after the start.
        """
        for start in range(self.max_distance + 1):
            chain = self.segments(start)[: self.key_segments]
            parts = [
                (position, _bit_mask(part))
                for position, segment in enumerate(chain)
                for part in _split_bit_range(segment, _N_PARTS)
            ]
            for omitted in combinations(parts, len(chain) - 1):
                if all(position >= n for n, (position, _) in enumerate(omitted, 1)):
                    yield start, sum(map(_bit_mask, chain)) - sum(
                        bits for _, bits in omitted
                    )


def find_connected_components(
    distinct_df: DataFrame, ring: Ring, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Assign a connected ``component`` to each ``fingerprint`` within ``ring.max_distance`` of another.

    Each block of a skewed bucket is first searched independently, in linear time overall. This already
    connects large clusters of near-duplicates, so their members need no further pairwise comparison.
    """
    signed_masks = np.array(ring.key_masks(), np.uint64).view(np.int64).tolist()
    masked = array(*(col("fingerprint").bitwiseAND(mask) for mask in signed_masks))
    entries = distinct_df.select("fingerprint", posexplode(masked).alias(*_BUCKET_KEY))
    skewed_buckets = Lookup(
        entries.groupBy(_BUCKET_KEY).count().filter(col("count") > block_size),
        _BUCKET_KEY,
    )
    block = _assign_block(ceil(col("count") / block_size))
    components = connected_components(
        _build_spanning_forests(skewed_buckets.join(entries), [block], ring)
    ).toDF("fingerprint", "component")
    if not skewed_buckets.n_rows:
        return components

    members = skewed_buckets.join(entries, "semi").join(
        components.hint("merge"), "fingerprint", "left"
    )
    members, _ = write_scratch_table(
        members.withColumn("component", coalesce("component", "fingerprint")), "crowds"
    )
    merges = Lookup(
        connected_components(_find_cross_block_edges(members, ring, block_size)),
        ["node"],
    )
    newly_linked = merges.rows.select(col("node").alias("fingerprint"), "node")
    merged = merges.join(
        components.withColumnRenamed("component", "node").union(newly_linked).distinct()
    )
    return merged.select(
        "fingerprint", coalesce("component", "node").alias("component")
    )


def _find_cross_block_edges(
    members: DataFrame, ring: Ring, block_size: int
) -> DataFrame:
    """Find edges between components in skewed buckets.

    Each block outside a bucket's largest component is compared with every block in that bucket.
    """
    bucket_stats = (
        members.groupBy(*_BUCKET_KEY, "component")
        .count()
        .groupBy(_BUCKET_KEY)
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            ceil(F.max("count") / block_size).alias("n_inside"),
            ceil((F.sum("count") - F.max("count")) / block_size).alias("n_outside"),
        )
    )
    in_largest = col("component") == col("largest")
    n_inside = col("n_inside")
    n_outside = col("n_outside")
    block = when(in_largest, n_outside + _assign_block(n_inside)).otherwise(
        _assign_block(n_outside)
    )
    other_blocks = sequence(
        lit(0), n_outside + when(in_largest, 0).otherwise(n_inside) - 1
    )
    paired = lookup_join(
        members, bucket_stats.filter(n_outside > 0), _BUCKET_KEY, "inner"
    ).withColumn("other", explode(other_blocks))
    return _build_spanning_forests(
        paired,
        [least(block, "other"), greatest(block, "other")],
        ring,
        label="component",
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("fingerprint", "mask"), n_blocks)


def _build_spanning_forests(
    entries: DataFrame, blocks: list[Column], ring: Ring, label: str = "fingerprint"
) -> DataFrame:
    """Return a spanning forest per tile as ``a``-``b`` edges between labels, without emitting every matching pair."""

    def emit_edges(batches: Batches) -> Batches:
        for tiles, mask_indices, simhashes, labels in _rebatch_by_tile(batches):
            roots = labels[_find_component_roots(tiles, mask_indices, simhashes, ring)]
            yield pa.record_batch(
                [labels[labels != roots], roots[labels != roots]], ["a", "b"]
            )

    # A hash collision between tiles is harmless: it only adds candidate pairs.
    tile = xxhash64(*_BUCKET_KEY, *blocks).alias("tile")
    partitioned_df = entries.select(
        tile, "mask", *dict.fromkeys(["fingerprint", label])
    ).repartition("tile")
    sorted_df = partitioned_df.sortWithinPartitions("tile").select(
        "tile", "mask", "fingerprint", col(label).alias("label")
    )
    return map_batches(sorted_df, emit_edges, "a long, b long")


def _find_group_representatives(
    fingerprints_df: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return the group's minimum ``sort_key`` as ``leader`` for each fingerprint in a multi-row group.

    Identical fingerprints are deduplicated before the search, mostly by map-side aggregation.
    """
    by_fingerprint = fingerprints_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("leader"), count("*").alias("n_rows")
    )
    distinct_df, n_distinct = write_scratch_table(
        by_fingerprint, "distinct-fingerprints"
    )
    components = find_connected_components(
        distinct_df, Ring.for_corpus(max_distance, n_distinct)
    )
    duplicates = distinct_df.join(
        components.hint("merge"), "fingerprint", "left"
    ).filter("component is not null or n_rows > 1")
    members, _ = write_scratch_table(
        duplicates.withColumn("component", coalesce("component", "fingerprint")),
        "members",
    )
    representatives = members.groupBy("component").agg(F.min("leader").alias("leader"))
    return lookup_join(
        members.select("fingerprint", "component"), representatives, ["component"]
    ).drop("component")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, n_words = split_words(texts, LOWER_CASE)
    data, offsets = get_bytes_and_offsets(pc.binary_join_element_wise(words, "", " "))
    widths = np.minimum(n_words, shingle_words)
    n_shingles = n_words - widths + (n_words > 0)
    first_word_indices = concat_ranges(run_starts(n_words), n_shingles)
    starts = offsets[first_word_indices]
    ends = offsets[first_word_indices + np.repeat(widths, n_shingles)] - 1
    hashes = xxh64(data, starts, ends - starts, SEED)
    simhashes = np.zeros((len(texts), 2), np.uint32)
    for bit in range(32):
        # A single 64-bit sum counts this bit in both the lower and upper 32-bit halves.
        bit_counts = (
            run_sums(hashes >> bit & 0x1_0000_0001, n_shingles, np.uint64)
            .view(np.uint32)
            .reshape(-1, 2)
        )
        simhashes |= (bit_counts > n_shingles[:, None] // 2).astype(np.uint32) << bit
    return simhashes.view(np.int64).ravel()


def _rebatch_by_tile(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the columns of sorted batches, rebatched so that no tile spans two batches."""
    pending = np.empty((4, 0), np.int64)
    for batch in filter(len, batches):
        columns = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(
            columns, [columns[0].searchsorted(columns[0, -1])]
        )
        yield complete
    yield pending


def _find_component_roots(
    tiles: np.ndarray, mask_indices: np.ndarray, simhashes: np.ndarray, ring: Ring
) -> np.ndarray:
    """Compare all row pairs within each tile and return the smallest row index in each row's component."""
    chains = ring.longer_chains()
    bits = simhashes.astype(np.uint64)
    roots = np.arange(len(tiles))
    tile_ends = tiles.searchsorted(tiles, "right")
    rows, offset = np.arange(len(tiles)), 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        candidates = rows
        diff_bits = bits[rows] ^ bits[rows + offset]
        for chain_masks, threshold in chains:
            within_threshold = (
                np.bitwise_count(diff_bits & chain_masks[mask_indices[candidates]])
                <= threshold
            )
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        roots = _union_roots(roots, candidates, candidates + offset)
        offset += 1
    return roots


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach the larger root of each pair to the smaller, then compress paths."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _split_bit_range(bits: range, n_parts: int) -> list[range]:
    return [
        bits[start:stop]
        for start, stop in pairwise(
            len(bits) * n // n_parts for n in range(n_parts + 1)
        )
    ]


def _bit_mask(bits: range) -> int:
    return (1 << bits.stop) - (1 << bits.start)
