"""Tests for nearest-neighbour search against a brute-force baseline."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from actiontally.llm.centroids import (
    CentroidGraph,
    balanced_centroids,
    squared_distances,
)
from actiontally.llm.neighbours import VectorIndex
from actiontally.llm.plans import nearest_neighbours
from actiontally.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def generate_clustered_vectors(count, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 16)) * 3
    return centres[rng.zipf(1.5, count) % 12] + rng.normal(size=(count, 16))


def brute_force_top_k(rows, query_ids, k=10):
    """Return exact k-NN Euclidean distances, keyed by (``query_id``, ``rank``, ``vec_id``)."""
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    top_k = {}
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[ids == query_id]) ** 2).sum(axis=1))
        nearest_indices = [
            i for i in np.lexsort((ids, distances)) if ids[i] != query_id
        ][:k]
        top_k |= {
            (query_id, rank, ids[i]): distances[i]
            for rank, i in enumerate(nearest_indices, 1)
        }
    return top_k


def compute_recall(results, ground_truth):
    retrieved_pairs = {(row.query_id, row.vec_id) for row in results}
    return np.mean(
        [(query_id, vec_id) in retrieved_pairs for query_id, _, vec_id in ground_truth]
    )


@pytest.fixture(scope="module")
def rows():
    """Return (``vec_id``, ``embedding``) rows, a third of which share the same vector."""
    vectors = generate_clustered_vectors(4500)
    vectors[::3] = vectors[0]
    return list(enumerate(vectors.tolist()))


@pytest.fixture(scope="module")
def index(spark, rows):
    return VectorIndex.build(
        table(spark, rows, VECTORS_SCHEMA), list_size=30, sample_size=1500
    )


@pytest.fixture(scope="module")
def truth(rows):
    return brute_force_top_k(rows, range(0, len(rows), 50))


def test_graph_search_finds_nearest_centroids():
    centroids = balanced_centroids(generate_clustered_vectors(6000), 500)
    vectors = generate_clustered_vectors(7000)[6000:]
    nearest_ids, distances = CentroidGraph.over(centroids).nearest(vectors, 16)
    exact_sq_distances = squared_distances(vectors, centroids)
    assert np.mean(nearest_ids[:, 0] == exact_sq_distances.argmin(axis=1)) > 0.98
    assert distances**2 == pytest.approx(
        np.take_along_axis(exact_sq_distances, nearest_ids, axis=1)
    )
    assert all(len(set(centroid_ids)) == 16 for centroid_ids in nearest_ids)


def test_index_covers_all_rows_in_balanced_lists_and_replicates_boundary_vectors(
    index, rows
):
    assignments = [row.lists for row in index.postings.collect()]
    assert index.members.count() == len(rows) and len(assignments) == 3001
    assert {len(list_ids) for list_ids in assignments} == {1, 2, 3}
    list_sizes = Counter(list_ids[0] for list_ids in assignments)
    assert max(list_sizes.values()) <= 3 * 30


def test_blockwise_list_scan_finds_true_neighbours(
    spark, index, rows, truth, never_broadcast
):
    results = (
        replace(index, block_rows=24)
        .search(table(spark, rows[::50], VECTORS_SCHEMA))
        .collect()
    )
    assert len(results) == len(truth) and compute_recall(results, truth) >= 0.95
    assert results[0].recall == pytest.approx(compute_recall(results, truth))
    duplicate_neighbour_ids = [
        row.vec_id for row in sorted(results) if row.query_id == 0
    ]
    assert duplicate_neighbour_ids == list(range(3, 33, 3))


def test_over_pruned_search_widens_to_meet_min_recall(spark, index, rows, truth):
    queries_df = table(spark, rows[::50], VECTORS_SCHEMA)
    narrow_results, widened_results = (
        index.search(queries_df, ratio=1.05, min_recall=min_recall).collect()
        for min_recall in (0, 0.9)
    )
    assert len(narrow_results) == len(truth)
    assert (
        compute_recall(narrow_results, truth)
        < 0.9
        <= compute_recall(widened_results, truth)
    )


def test_exact_search_matches_brute_force(spark, index, rows, truth):
    results = index.exact_search(table(spark, rows[::50], VECTORS_SCHEMA)).collect()
    assert {row[:3]: row.score for row in results} == pytest.approx(truth, abs=1e-12)


def test_search_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        *[(3, [1.0, -2.0])] * 2,
        (9, [1.0, -0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 20)]
    vectors_df = with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
    results_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (3, 4, 9)")
    )
    assert collect_sorted_rows(results_df) == [
        (1, 1, 9, 0.0, 1.0),
        (1, 2, 3, 2.0, 1.0),
        (1, 3, 4, 2.0, 1.0),
    ]


def test_search_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_vector_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert VectorIndex.build(empty_df).search(single_vector_df).collect() == []
    single_vector_index = VectorIndex.build(single_vector_df)
    assert (
        single_vector_index.search(single_vector_df).collect()
        == single_vector_index.search(empty_df).collect()
        == []
    )


def test_search_on_recorded_embeddings_meets_recall_target(spark, recorded):
    data_dir = str(recorded / "sf0.1")
    rows = (
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    ground_truth = brute_force_top_k(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    )
    results = nearest_neighbours(spark, data_dir).collect()
    assert (
        len(results) == len(ground_truth)
        and compute_recall(results, ground_truth) >= 0.95
    )
