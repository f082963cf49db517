"""Tests for inner-product nearest neighbour search, validated against brute force."""

import numpy as np
import pytest

from oleometer.llm import queries
from oleometer.llm.neighbours import (
    TopKThreshold,
    CollisionIndex,
    SearchConfig,
    nearest_neighbours,
)
from tests.llm.corpus import read_table_rows
from tests.support.compare import collect_sorted_rows
from tests.support.frames import create_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, score string, shard string"


def validate_and_compute_recall(neighbours, vectors, k):
    """Validate the ranking and scores of the neighbours, and return the mean recall@k."""
    assert {row[0] for row in neighbours} == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    recalls = []
    for query_id in {row[0] for row in neighbours}:
        exact_scores = {
            vec_id: np.dot(vector, vectors[query_id])
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        expected_ids = sorted(
            exact_scores, key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )[:k]
        query_rows = [row for row in neighbours if row[0] == query_id]
        assert [row[1] for row in query_rows] == list(range(1, len(expected_ids) + 1))
        assert query_rows == sorted(query_rows, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in query_rows] == pytest.approx(
            [exact_scores[row[2]] for row in query_rows], rel=1e-12
        )
        recalls.append(
            len({row[2] for row in query_rows} & set(expected_ids)) / len(expected_ids)
        )
    return np.mean(recalls or [1])


def test_query_meets_recall_target_on_valid_vectors(spark, folder):
    rows_with_id = [
        (vec_id, vector)
        for vec_id, vector, _ in read_table_rows(folder, "embeddings")
        if vec_id is not None
    ]
    valid_vectors = {
        vec_id: v
        for vec_id, v in rows_with_id
        if v and None not in v and np.isfinite(v).all() and any(v)
    }
    result = queries.embedding_neighbours(spark, str(folder))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        validate_and_compute_recall(collect_sorted_rows(result), valid_vectors, 20)
        >= 0.95
    )


def test_multiple_shards_and_blocks_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 16)) * rng.lognormal(0, 0.7, (900, 1))
    points[::3] = 20 * points[0]
    vectors = create_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    config = SearchConfig(k=10, shard_rows=400, block_queries=30)
    neighbours = collect_sorted_rows(
        nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), config)
    )
    assert validate_and_compute_recall(neighbours, dict(enumerate(points)), 10) >= 0.95
    assert [row[2] for row in neighbours if row[0] == 0] == list(range(3, 33, 3))


def test_handles_few_candidates_mismatched_dimensions_and_duplicate_ids(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 5.0]),
        (2, [3.0, 1.0]),
        (2, [4.0, 1.0]),
        (3, [9.0]),
        (20, [1.0, 1.0, 1.0]),
    ]
    vectors = create_df(spark, VECTORS_SCHEMA, rows)
    assert collect_sorted_rows(
        nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
    ) == [(0, 1, 2, 4.0), (0, 2, 1, -2.0)]


def test_verifies_few_candidates_on_clustered_vectors():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(100, 32)), 50, axis=0) + rng.normal(
        0, 0.2, (5000, 32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(5000), points, SearchConfig())
    for query_id in range(0, 5000, 500):
        ids, _, n_verified = index.nearest(query_id, points[query_id])
        assert set(ids // 50) == {query_id // 50} and n_verified < 100


def test_three_search_rounds_preserve_recall_and_tie_breaking(spark):
    points = np.random.default_rng(2).normal(size=(1200, 24))
    points[::4] = 3 * points[0]
    vectors = create_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    neighbours = collect_sorted_rows(
        nearest_neighbours(
            vectors,
            vectors.filter("vec_id % 20 = 0"),
            SearchConfig(k=10, shard_rows=100),
        )
    )
    assert validate_and_compute_recall(neighbours, dict(enumerate(points)), 10) >= 0.95
    assert [row[2] for row in neighbours if row[0] == 0] == list(range(4, 44, 4))


def test_top_k_threshold_filters_shard_results_and_prunes_candidates():
    points = np.random.default_rng(3).normal(size=(4000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(4000), points, SearchConfig())
    ids, scores, n_verified = index.nearest(0, points[0])
    filtered_ids, _, n_verified_with_threshold = index.nearest(
        0, points[0], TopKThreshold(scores[2], ids[2])
    )
    assert (
        filtered_ids.tolist() == ids[:2].tolist()
        and n_verified_with_threshold < n_verified
    )
    assert (
        index.nearest(0, points[0], TopKThreshold(scores[2], ids[2] + 1))[0].tolist()
        == ids[:3].tolist()
    )
    assert index.nearest(0, points[0], TopKThreshold(5.0, 0))[0].tolist() == []
