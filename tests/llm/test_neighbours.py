"""Test approximate nearest neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from headroom.llm.neighbours import (
    KdTree,
    ProjectedIndex,
    SearchConfig,
    chi_square_quantile,
    find_nearest_neighbours,
)


def table(spark, rows):
    df = spark.createDataFrame(
        [(*row, "extra") for row in rows],
        "vec_id long, embedding array<float>, id string",
    )
    return df.coalesce(2)


def exact_neighbour_pairs(vectors, query_ids, k):
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    return {
        (query_id, vec_id)
        for query_id, top_k in zip(query_ids, np.argsort(-scores)[:, :k])
        for vec_id in top_k
    }


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(0.99, 16) == pytest.approx(32.0, abs=1e-3)


def test_shell_query_returns_exactly_the_points_between_radii():
    points, queries = np.split(np.random.default_rng(0).normal(size=(2005, 4)), [2000])
    shell = KdTree(points).shell(
        queries, np.arange(5), np.full(5, 0.5), np.full(5, 1.5)
    )
    squared_distances = ((queries[:, None] - points) ** 2).sum(axis=2)
    expected = zip(*np.nonzero((squared_distances > 0.5) & (squared_distances <= 1.5)))
    actual = [
        (query_ids[i], point_ids[j])
        for query_ids, point_ids, in_shell in shell
        for i, j in np.argwhere(in_shell)
    ]
    assert sorted(actual) == sorted(expected)


def test_early_termination_skips_most_vectors_in_clustered_shard():
    rng = np.random.default_rng(0)
    query_ids = np.arange(100)
    vectors = np.tile(rng.normal(size=(100, 64)), (40, 1)) + 0.2 * rng.normal(
        size=(4000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProjectedIndex(vectors, SearchConfig(10))
    query_indices, neighbour_indices, _ = index.top(vectors[query_ids], query_ids)
    assert (
        len(
            set(zip(query_indices, neighbour_indices))
            & exact_neighbour_pairs(vectors, query_ids, 10)
        )
        >= 950
    )
    assert index.n_verified < 0.05 * len(query_ids) * len(vectors)


def test_recall_across_shards_and_blocks_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(1200, 32)) * rng.uniform(0.2, 3, (1200, 1)))
        .astype(np.float32)
        .astype(float)
    )
    df = table(spark, enumerate(vectors.tolist()))
    actual = find_nearest_neighbours(
        df, df.where("vec_id % 2 = 0"), SearchConfig(10, shard_rows=500)
    ).toPandas()
    assert len(actual) == 6000
    assert (
        len(
            set(zip(actual.query_id, actual.vec_id))
            & exact_neighbour_pairs(vectors, np.arange(0, 1200, 2), 10)
        )
        >= 0.95 * 6000
    )
    assert np.allclose(
        actual.score,
        (vectors[actual.query_id] * vectors[actual.vec_id]).sum(axis=1),
        rtol=1e-13,
    )


def test_breaks_ties_by_smallest_id_among_duplicate_vectors(spark):
    df = table(spark, [(n, [0.3, 0.7, 0.1]) for n in range(400)])
    neighbours_df = find_nearest_neighbours(
        df, df.where("vec_id = 1"), SearchConfig(3, shard_rows=150)
    )
    assert sorted(row[1:3] for row in neighbours_df.collect()) == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = table(spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)])
    neighbours_df = find_nearest_neighbours(
        df, df.where("vec_id not in (1, 2)"), SearchConfig(20)
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 3.0),
        (0, 2, 1, -2.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    assert (
        find_nearest_neighbours(
            table(spark, []), table(spark, []), SearchConfig(5)
        ).count()
        == 0
    )
