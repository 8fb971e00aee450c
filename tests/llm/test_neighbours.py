"""Test learned-partition nearest-neighbour search against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from termtide.llm import neighbours, queries, routing
from tests.llm.corpora import documents
from tests.support import assert_rows_equal, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(rows, query_rows, k):
    results = []
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        results += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def recall(actual, expected):
    actual_pairs, expected_pairs = (
        {(row[0], row[2]) for row in rows} for rows in (actual, expected)
    )
    return len(actual_pairs & expected_pairs) / len(expected_pairs)


def make_clustered_vectors(n_rows):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=n_rows)]
    return (points + rng.normal(0, 0.3, points.shape)) * rng.uniform(
        0.5, 2, (n_rows, 1)
    )


def test_recall_on_supplied_embeddings(spark, supplied_dir):
    rows = collect_rows(
        queries.read(spark, supplied_dir, "embeddings").select("vec_id", "embedding")
    )
    actual = collect_rows(queries.nearest_neighbours(spark, supplied_dir))
    expected = brute_force_neighbours(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )
    assert len(actual) == len(expected)
    assert recall(actual, expected) >= 0.9
    vectors, scores = dict(rows), defaultdict(list)
    for query_id, _, vec_id, score in sorted(actual):
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
        scores[query_id].append(-score)
    assert all(ranked == sorted(ranked) for ranked in scores.values())


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rows = list(enumerate(make_clustered_vectors(3000).tolist()))
    vectors_df = documents(spark, rows, VECTOR_SCHEMA)
    index = neighbours.build_index(vectors_df, 32, 1000)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert sum(index.sizes) == len(rows)
    actual = collect_rows(neighbours.search(index, queries_df, 10, n_probes=8))
    measured_recall = recall(actual, brute_force_neighbours(rows, rows[::100], 10))
    assert measured_recall == pytest.approx(
        neighbours.recall_curve(index, queries_df, 10)[7]
    )
    assert measured_recall >= 0.9


def test_skewed_partition_is_split_into_blocks_and_ties_break_by_lowest_id(spark):
    points = make_clustered_vectors(600)
    points[::3] = 3 * points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = documents(spark, rows, VECTOR_SCHEMA)
    index = neighbours.build_index(vectors_df, 4)
    actual_df = neighbours.search(
        index, vectors_df.filter("vec_id % 10 = 0"), 5, 4, block_rows=32
    )
    assert_rows_equal(actual_df, brute_force_neighbours(rows, rows[::10], 5))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [-1.0, -1.0]),
        (1, [-1.0, -1.0]),
        (2, [3.0]),
        (3, [0, 1.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors_df = documents(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 1.0])],
        VECTOR_SCHEMA,
    )
    actual_df = neighbours.search(neighbours.build_index(vectors_df), vectors_df, 20)
    assert_rows_equal(
        actual_df, brute_force_neighbours(valid_rows, dict(valid_rows).items(), 20)
    )


def test_empty_table_returns_no_neighbours(spark):
    vectors_df = documents(spark, [], VECTOR_SCHEMA)
    assert_rows_equal(
        neighbours.search(neighbours.build_index(vectors_df), vectors_df, 20), []
    )


def test_graph_partition_is_balanced_and_cuts_few_edges():
    points = routing.normalize_vectors(make_clustered_vectors(2000))
    graph = routing.build_knn_graph(points)
    partition_ids = routing.balanced_partition(
        points, graph, 16, np.random.default_rng(0)
    )
    assert np.bincount(partition_ids).max() <= 132
    assert np.mean(partition_ids[graph] == partition_ids[:, None]) > 0.85
