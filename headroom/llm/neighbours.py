"""Approximate maximum inner product search using stable projections (Sun et al., "SRS", VLDB 2014).

An extra coordinate maps all vectors onto a sphere, where a larger inner product means a smaller
distance. Gaussian random projections reduce them to a few dimensions, indexed by a kd-tree. The squared
projected distance is the true squared distance times a chi-square variable. Each query therefore verifies
candidates within an expanding projected radius, and terminates early once any better neighbour would
already have been found with high probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from headroom.operators.columns import named
from headroom.runtime import write_scratch_table, distribute_package

_LEAF_SIZE = 128
_QUERY_BATCH_SIZE = 1024
_COMPONENTS_PER_BATCH = 1 << 16
_ROUNDING_TOLERANCE = 1e-10
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. Each true neighbour is found with a probability of at least ``confidence``."""

    k: int
    n_projections: int = 16
    confidence: float = 0.98
    shard_rows: int = 8192
    seed: int = 0

    def __post_init__(self):
        if (
            self.k < 1
            or self.n_projections < 2
            or self.n_projections % 2
            or not 0 < self.confidence < 1
        ):
            raise ValueError(
                "k must be positive, n_projections positive and even, and confidence between 0 and 1"
            )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: SearchConfig,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` largest inner products found for each query.

    Scores are exact, in double precision, and ties are broken by ascending id. Self-matches by id are
    excluded, and all candidates are returned if there are at most ``k``. Rows are dropped if the id is
    null, or the vector is null, zero or has a null or non-finite component. Rows are deduplicated by
    id, keeping the smallest vector, and only vectors of the same dimension are compared.

    Each vector belongs to one shard, and every query block is paired with every shard, so no task
    holds more than about ``shard_rows`` rows from either side.
    """
    distribute_package(vectors.sparkSession)
    (vectors_df, n_shards), (queries_df, n_blocks) = (
        _prepare_vectors(df, key, vector, config) for df in (vectors, queries)
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed_df = df.withColumns(
            {"size": size("vector"), bucket_col: pmod(F.hash("id"), lit(n_buckets))}
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return replicated_df.groupBy("size", "shard", "block")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, config)

    shards = group_by_tile(vectors_df, "shard", n_shards, "block", n_blocks)
    blocks = group_by_tile(queries_df, "block", n_blocks, "shard", n_shards)
    candidates_df = shards.cogroup(blocks).applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= config.k)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile by bisection. The degrees of freedom, ``dof``, must be even."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        half_mid = (low + high) / 4
        tail_prob = math.exp(-half_mid) * sum(
            half_mid**n / math.factorial(n) for n in range(dof // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail_prob < probability else (low, 2 * half_mid)
        )
    return high


class KdTree:
    """A kd-tree that recursively splits at the median of the widest axis. All distances are squared."""

    def __init__(self, points: np.ndarray, indices: np.ndarray | None = None):
        self.members = np.arange(len(points)) if indices is None else indices
        node_points = points[self.members]
        self.low = node_points.min(axis=0)
        self.high = node_points.max(axis=0)
        self.children = []
        if len(node_points) <= _LEAF_SIZE:
            self.points = node_points
        else:
            self.axis = (self.high - self.low).argmax()
            halves = np.array_split(
                self.members[node_points[:, self.axis].argsort(kind="stable")], 2
            )
            self.children = [KdTree(points, half) for half in halves]

    def nearest_in_own_leaf(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's distance to the second nearest point in its leaf, as the nearest may be a self-match."""
        if not self.children:
            return np.sort(self._distances(queries))[:, :2].max(axis=1)
        distances = np.empty(len(queries))
        left_mask = queries[:, self.axis] <= self.children[0].high[self.axis]
        for child, mask in zip(self.children, (left_mask, ~left_mask)):
            distances[mask] = child.nearest_in_own_leaf(queries[mask])
        return distances

    def shell(
        self,
        queries: np.ndarray,
        active_idx: np.ndarray,
        inner: np.ndarray,
        outer: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per leaf, query indices, point indices and a mask of the pairs with distance in ``(inner, outer]``."""
        bbox_offsets = queries[active_idx] - queries[active_idx].clip(
            self.low, self.high
        )
        active_idx = active_idx[
            np.einsum("ij,ij->i", bbox_offsets, bbox_offsets)
            <= outer[active_idx] + 1e-9
        ]
        if len(active_idx) and not self.children:
            distances = self._distances(queries[active_idx])
            in_range = (distances > inner[active_idx, None]) & (
                distances <= outer[active_idx, None]
            )
            if (has_match := in_range.any(axis=1)).any():
                yield active_idx[has_match], self.members, in_range[has_match]
        for child in self.children if len(active_idx) else ():
            yield from child.shell(queries, active_idx, inner, outer)

    def _distances(self, queries: np.ndarray) -> np.ndarray:
        distances = queries @ (-2 * self.points.T)
        distances += (self.points**2).sum(axis=1)
        distances += (queries**2).sum(axis=1)[:, None]
        return distances


class ProjectedIndex:
    """Index of one shard's vectors, sorted by id, backed by a kd-tree of their random projections."""

    def __init__(self, vectors: np.ndarray, config: SearchConfig):
        self._vectors = vectors
        self._k = config.k
        self.n_verified = 0
        self._quantile = chi_square_quantile(config.confidence, config.n_projections)
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._radius = norms.max()
        unit_vectors = np.column_stack(
            [vectors / self._radius, np.sqrt(1 - (norms / self._radius) ** 2)]
        )
        self._directions = np.random.default_rng(config.seed).normal(
            size=(unit_vectors.shape[1], config.n_projections)
        )
        self._tree = KdTree(unit_vectors @ self._directions)

    def top(
        self, queries: np.ndarray, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and inner products of each query's top k, skipping its ``excluded`` row."""
        norms = np.hypot.reduce(queries, axis=1, initial=0)
        projected = queries / norms[:, None] @ self._directions[:-1]
        top_k = _TopK(len(queries), self._k)
        active_idx = np.arange(len(queries))
        inner = np.full(len(queries), -1.0)
        outer = self._tree.nearest_in_own_leaf(projected) + 1e-3
        max_distance = 4 * np.linalg.norm(self._directions, 2) ** 2 + 1
        while len(active_idx):
            for query_idx, row_idx, in_range in self._tree.shell(
                projected, active_idx, inner, outer
            ):
                self.n_verified += np.count_nonzero(in_range)
                # Matrix multiplication may round identical vectors differently, so use it only to prefilter candidates.
                min_scores = (
                    top_k.kth_score[query_idx]
                    - _ROUNDING_TOLERANCE * norms[query_idx] * self._radius
                )
                pairs = np.flatnonzero(
                    in_range
                    & (
                        queries[query_idx] @ self._vectors[row_idx].T
                        >= min_scores[:, None]
                    )
                )
                query_idx = query_idx[pairs // len(row_idx)]
                row_idx = row_idx[pairs % len(row_idx)]
                eligible = row_idx != excluded[query_idx]
                top_k.offer(
                    query_idx[eligible],
                    row_idx[eligible],
                    self._scores(queries, query_idx[eligible], row_idx[eligible]),
                )
            # Early termination: a point as close as the k-th best projects within this distance, at the
            # configured confidence. For queries with fewer than k results, the bound covers all points.
            kth_distance = 2 - 2 * np.minimum(top_k.settle() / norms / self._radius, 1)
            stop_distance = np.minimum(
                self._quantile * kth_distance + 1e-6, max_distance
            )
            active_idx = active_idx[outer[active_idx] < stop_distance[active_idx]]
            inner = outer
            outer = np.minimum(2 * outer + 0.1, stop_distance)
        return top_k.kept

    def _scores(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(query_idx))
        batch_size = 1 + _COMPONENTS_PER_BATCH // queries.shape[1]
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(query_idx), batch_size)
        ):
            scores[batch] = np.einsum(
                "ij,ij->i",
                queries.take(query_idx[batch], 0),
                self._vectors.take(row_idx[batch], 0),
            )
        return scores


class _TopK:
    """Running top ``k`` rows per query, stored as parallel arrays of query index, row index and score."""

    def __init__(self, n_queries: int, k: int):
        self.kept = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self._k = k
        self.kth_score = np.full(n_queries, -np.inf)
        self._offers = []
        self._n_offers = 0

    def offer(
        self, query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        accepted = np.flatnonzero(scores >= self.kth_score[query_idx])
        self._offers.append((query_idx[accepted], row_idx[accepted], scores[accepted]))
        self._n_offers += len(accepted)
        if self._n_offers > 2 * self._k * len(self.kth_score):
            self.settle()

    def settle(self) -> np.ndarray:
        """Merge buffered candidates and return each query's k-th score, or -inf if it has fewer than k results."""
        query_idx, row_idx, scores = map(np.concatenate, zip(self.kept, *self._offers))
        order = np.lexsort((row_idx, -scores, query_idx))
        rank = np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order])
        top_idx = order[rank < self._k]
        kth_idx = order[rank == self._k - 1]
        self.kept, self._offers, self._n_offers = (
            (query_idx[top_idx], row_idx[top_idx], scores[top_idx]),
            [],
            0,
        )
        self.kth_score[query_idx[kth_idx]] = scores[kth_idx]
        return self.kth_score


def _prepare_vectors(
    df: DataFrame, key: str, vector: str, config: SearchConfig
) -> tuple[DataFrame, int]:
    """Drop invalid rows, deduplicate by id, and return the materialised result with the number of buckets it needs."""
    typed_df = df.select(
        named(key).cast("long").alias("id"), named(vector).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    deduped_df, n_rows = write_scratch_table(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )
    return deduped_df, 1 + n_rows // config.shard_rows


def _search_tile(shard: pa.Table, block: pa.Table, config: SearchConfig) -> pa.Table:
    if not len(shard) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    (ids, vectors), (query_ids, queries) = _to_ids_and_matrix(
        shard
    ), _to_ids_and_matrix(block)
    index = ProjectedIndex(vectors, config)
    results = []
    self_match_idx = np.where(np.isin(query_ids, ids), ids.searchsorted(query_ids), -1)
    for batch in (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE)
    ):
        query_idx, row_idx, scores = index.top(queries[batch], self_match_idx[batch])
        results.append(
            pa.table(
                [query_ids[batch][query_idx], ids[row_idx], scores],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    values = table["vector"].combine_chunks().flatten().cast(pa.float64()).to_numpy()
    return table["id"].to_numpy(), values.reshape(len(table), -1)
