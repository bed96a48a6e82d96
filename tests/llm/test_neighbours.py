import math

import numpy as np
import pytest

from parcelscope.llm import neighbours, queries
from parcelscope.llm.kmeans_tree import fit_tree
from parcelscope.llm.neighbours import SearchPlan, nearest_neighbours
from tests.llm.corpus import table
from tests.llm.plain_sql import select
from tests.support import assert_same_rows, rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    vectors: list[tuple], query_modulus: int, k: int = 5
) -> list[tuple]:
    ids = np.array([row[0] for row in vectors])
    matrix = np.array([row[1] for row in vectors])
    norms = np.linalg.norm(matrix, axis=1)
    results = []
    for query in np.flatnonzero(ids % query_modulus == 0):
        scores = (matrix * matrix[query]).sum(axis=1) / (norms * norms[query])
        top_k = [row for row in np.lexsort((ids, -scores)) if row != query][:k]
        for rank, row in enumerate(top_k, 1):
            results.append((int(ids[query]), rank, int(ids[row]), float(scores[row])))
    return results


def recall(actual: list[tuple], ground_truth: list[tuple]) -> float:
    return len(
        {(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in ground_truth}
    ) / len(ground_truth)


def make_clustered_vectors(count: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 12))[rng.integers(30, size=count)]
    return list(enumerate((points + 0.2 * rng.normal(size=points.shape)).tolist()))


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = np.array([vector for _, vector in make_clustered_vectors(500)])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = fit_tree(points, branching=4, leaf_rows=10, seed=0)
    assert len(tree.centres) > 5
    for point, leaf in zip(points[:20], tree.descend(points)):
        visited = list(tree.best_bins_first(point))
        assert visited[0] == leaf and sorted(visited) == list(range(tree.leaves))


def test_calibration_generalizes_to_other_queries_and_prunes_most_leaves(spark):
    vectors = make_clustered_vectors(4000)
    plan = SearchPlan(fit_rows=2000, calibration_queries=100)
    vectors_df = table(spark, VECTORS_SCHEMA, vectors, clash=False)
    index = neighbours.build_index(vectors_df, plan)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    num_probes, calibrated_recall = neighbours.calibrate(index, queries_df, 5, plan)

    assert index.leaf_sizes.sum() == 4000
    assert calibrated_recall >= plan.recall and num_probes < index.tree.leaves / 4
    assert (
        recall(
            rows(neighbours.search(index, queries_df, 5, num_probes)),
            brute_force_knn(vectors, 10),
        )
        >= 0.9
    )


def test_search_matches_brute_force_when_duplicate_vectors_cause_skew(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 64)
    monkeypatch.setattr(neighbours, "LANE_QUERIES", 16)
    vectors = [
        (n, [1.0] * 12 if n % 3 == 0 else vector)
        for n, vector in make_clustered_vectors(600)
    ]
    vectors_df = table(spark, VECTORS_SCHEMA, vectors).repartition(3)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, SearchPlan(recall=1)
    )
    assert_same_rows(rows(result_df), brute_force_knn(vectors, 10))


def test_invalid_and_duplicate_rows_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    vectors = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0.0]),
        (3, [-1e-200, 0.0]),
    ]
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [*vectors, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
    )
    assert_same_rows(
        rows(nearest_neighbours(vectors_df, vectors_df, 5)),
        [
            *[(1, 1, 2, 0.6), (1, 2, 3, -1.0), (2, 1, 1, 0.6)],
            *[(2, 2, 3, -0.6), (3, 1, 2, -0.6), (3, 2, 1, -1.0)],
        ],
    )


@pytest.mark.parametrize("stored, asked", [(0, 1), (1, 0), (1, 1)])
def test_empty_input_or_self_match_returns_no_rows(spark, stored, asked):
    vectors_df, queries_df = (
        table(spark, VECTORS_SCHEMA, [(1, [1.0])] * count) for count in (stored, asked)
    )
    assert rows(nearest_neighbours(vectors_df, queries_df, 5)) == []


def test_query_meets_recall_target_with_exact_scores(spark, large_dir):
    actual = rows(queries.nearest_embeddings(spark, large_dir))
    ground_truth = brute_force_knn(
        select(large_dir, "SELECT vec_id, embedding FROM embeddings")[1], 50
    )
    assert len(actual) == len(ground_truth) and recall(actual, ground_truth) >= 0.9
    expected_scores = {(query, row): score for query, _, row, score in ground_truth}
    assert all(
        abs(expected_scores.get((q, row), score) - score) < 1e-12
        for q, _, row, score in actual
    )
