import itertools
import math

import numpy as np
import pytest

from gridspark.llm import cap_filters, embedding_dedup
from gridspark.llm.embedding_dedup import near_duplicate_vectors
from gridspark.llm.vectors import normalize_rows
from tests.llm import corpus
from tests.rows import values

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"
THRESHOLD = 0.93


def table(spark, matrix, labels):
    rows = list(zip(itertools.count(), matrix.tolist(), labels.tolist()))
    return corpus.documents(spark, rows, VECTORS_SCHEMA)


def brute_force_dedup(matrix, labels):
    unit_vectors = normalize_rows(matrix.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= THRESHOLD) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    components = corpus.reference_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, degree, components[i], components[i] == i)
        for i, degree in enumerate(adjacency.sum(1))
    ]


def test_list_decoding_returns_exactly_the_directions_above_bound():
    filters = cap_filters.CapFilters(dimensions=25, blocks=3, parts=9, bound=0.42)
    unit_vectors = normalize_rows(np.random.default_rng(1).standard_normal((200, 25)))
    directions = np.array(
        [sum(parts) for parts in itertools.product(*filters.directions(0))]
    )
    np.testing.assert_allclose(np.linalg.norm(directions, axis=1), 1, rtol=1e-5)
    row_indices, codewords, _ = filters.decode(unit_vectors, 0)
    assert len(row_indices) > 200
    assert sorted(zip(row_indices, codewords)) == sorted(
        zip(*np.nonzero(unit_vectors @ directions.T > 0.42))
    )


def test_pairs_at_threshold_share_a_filter_and_random_pairs_rarely_collide():
    filters = cap_filters.design_filters(64, 100_000, THRESHOLD, miss_rate=1e-4)
    base, noise = normalize_rows(
        np.random.default_rng(2).standard_normal((2, 2000, 64))
    )
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    neighbours = THRESHOLD * base + math.sqrt(1 - THRESHOLD**2) * orthogonal
    base_buckets, neighbour_buckets, noise_buckets = (
        [set(row) for row in np.split(filter_ids, offsets[1:-1])]
        for offsets, filter_ids in map(filters.passed, (base, neighbours, noise))
    )
    assert sum(not a & b for a, b in zip(base_buckets, neighbour_buckets)) <= 2
    assert sum(bool(a & b) for a, b in zip(base_buckets, noise_buckets)) <= 2


@pytest.mark.parametrize("dimensions", [3, 64])
def test_near_duplicates_match_brute_force(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_normal((40, dimensions))
    noise_scale = rng.choice([0, 0.05, 0.2, 0.3, 0.4], (500, 1))
    matrix = centroids[rng.zipf(1.6, 500) % 40]
    matrix += noise_scale * rng.standard_normal((500, dimensions))
    matrix = matrix.astype(np.float32)
    labels = rng.choice(2, 500, p=[0.8, 0.2])
    result_df = near_duplicate_vectors(
        table(spark, matrix, labels), THRESHOLD, "label", 1e-7, 40
    )
    assert values(result_df) == brute_force_dedup(matrix, labels)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    pair_counts = []
    original_verified = embedding_dedup._verified

    def spy_verified(*args):
        pair_counts.append(original_verified(*args).count())
        return original_verified(*args)

    monkeypatch.setattr(embedding_dedup, "_verified", spy_verified)
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal(32) + 0.02 * rng.standard_normal((2000, 32))
    result_df = near_duplicate_vectors(table(spark, matrix, np.arange(2000)), THRESHOLD)
    assert set(values(result_df, "n_links", "component_id")) == {(1999, 0)}
    assert pair_counts == [0]


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    rows += [(23, [1.0, 1.0], 2), (None, [1.0, 1.0], 1), (24, [1.0], 1)]
    rows += [(30, [1e-30, 1e-30], 1), *[(31, [3e38, 3e38], 1)] * 2]
    vectors = corpus.with_conflicting_columns(
        corpus.documents(spark, rows, VECTORS_SCHEMA)
    )
    assert values(near_duplicate_vectors(vectors, THRESHOLD, "label")) == [
        *((vec_id, 0, vec_id, True) for vec_id in [*range(12), *range(20, 25)]),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
