import math

import numpy as np

from gridspark.llm import dimension_scan, neighbours
from gridspark.llm.neighbours import build_index, nearest_neighbours, search
from gridspark.llm.vectors import random_rotation
from tests.llm import corpus
from tests.rows import plan_of, values

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def table(spark, matrix):
    return corpus.documents(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)


def brute_force_knn(matrix, query_ids, k=10):
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(matrix.astype(float) - matrix[query_id], axis=1)
        nearest_ids = [
            n for n in np.argsort(distances, kind="stable") if n != query_id
        ][:k]
        rows += [
            (query_id, rank, n, distances[n])
            for rank, n in enumerate(nearest_ids, start=1)
        ]
    return rows


def test_recall_on_random_gaussian_vectors(spark):
    matrix = np.random.default_rng(1).standard_normal((4000, 64)).astype(np.float32)
    vectors_df = table(spark, matrix)
    actual = values(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 50 = 0"), sample_size=1500
        )
    )
    expected = {
        (query_id, n): score
        for query_id, _, n, score in brute_force_knn(matrix, range(0, 4000, 50))
    }
    hits = [
        score == expected[query_id, n]
        for query_id, _, n, score in actual
        if (query_id, n) in expected
    ]
    assert (
        len(actual) == len(expected) and all(hits) and len(hits) >= 0.9 * len(expected)
    )


def test_skewed_inverted_list_is_split_and_ties_are_broken_by_lowest_id(
    spark, monkeypatch, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(neighbours, "_BLOCK_VALUES", 40 * 20)
    monkeypatch.setattr(neighbours, "_BATCH_QUERIES", 8)
    matrix = np.random.default_rng(2).integers(1, 4, (900, 20)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = table(spark, matrix)
    index = build_index(vectors_df)
    assert index.sizes.sum() == 900 and max(map(len, values(index.blocks, "ids"))) < 80
    result_df = search(
        index, vectors_df.filter("vec_id % 20 = 0"), 10, len(index.sizes), math.inf
    )
    assert "Broadcast" not in plan_of(result_df) and "Cartesian" not in plan_of(
        result_df
    )
    assert values(result_df) == brute_force_knn(matrix, range(0, 900, 20))


def test_scan_prunes_most_candidates_before_computing_full_distance(monkeypatch):
    rng = np.random.default_rng(3)
    unpruned_counts = []
    matrix = rng.standard_normal((3000, 6)) @ rng.standard_normal((6, 128))
    original_survivors = dimension_scan._survivors

    def survivors_spy(columns, query_columns, thresholds):
        unpruned_counts.append(
            len(original_survivors(columns[:2], query_columns[:2], thresholds[:2])[0])
        )
        return original_survivors(columns, query_columns, thresholds)

    monkeypatch.setattr(dimension_scan, "_survivors", survivors_spy)
    rotation = random_rotation(128, rng)
    block = dimension_scan.make_block(np.arange(3000), matrix, rotation)
    query_indices, neighbour_ids, _ = dimension_scan.scan(
        block, matrix[:20], rotation, np.full(20, np.inf), 11, 3.0
    )
    expected = {
        (query_id, n) for query_id, _, n, _ in brute_force_knn(matrix, range(20))
    }
    assert len(expected & set(zip(query_indices, neighbour_ids))) >= 0.98 * len(
        expected
    )
    assert sum(unpruned_counts) < 0.25 * 20 * 3000


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (-10, [1.0, 0.0]),
        (11, [4.0, 4.0]),
    ]
    rows += [(12, [1.0, 5.0])] * 2
    vectors_df = corpus.with_conflicting_columns(
        corpus.documents(spark, rows, VECTORS_SCHEMA)
    )
    assert values(nearest_neighbours(vectors_df, vectors_df)) == [
        (-10, 1, 11, 5.0),
        (-10, 2, 12, 5.0),
        (11, 1, 12, math.sqrt(10)),
        (11, 2, -10, 5.0),
        (12, 1, 11, math.sqrt(10)),
        (12, 2, -10, 5.0),
    ]
