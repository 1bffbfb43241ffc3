"""Tests for nearest-neighbour search and near-duplicate detection against brute-force dot products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import EMBEDDINGS_SCHEMA, reference_connected_components, table
from tests.support import assert_rows_equal, read_input_rows, collect_tuples
from tickweave.llm.dimension_scan import (
    TopKSearch,
    BlockedVectors,
    to_column_blocks,
    compute_critical_ratios,
)
from tickweave.llm.jobs import dimension_scan_neighbours
from tickweave.llm.neighbours import build_index, measure_recall, nearest_neighbours
from tickweave.llm.stable_hashing import HashFamily, near_duplicate_vectors
from tickweave.llm.vectors import normalise_vectors

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 24,
    [1.0, None] * 12,
    [1.0, math.nan] * 12,
    [math.inf] * 24,
    [-math.inf, 1.0] * 12,
]


def brute_force_neighbours(
    vectors: dict[int, np.ndarray], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def make_vector_at_cosine(
    rng: np.random.Generator, unit_vector: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.standard_normal(len(unit_vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_scan_prunes_most_candidates_with_high_recall():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((20, 128)).repeat(
        100, axis=0
    ) + 0.5 * rng.standard_normal((2000, 128))
    vectors = rng.permutation(vectors)

    def make_blocked_vectors(ids: np.ndarray) -> BlockedVectors:
        unit_vectors, norms = normalise_vectors(vectors[ids])
        return BlockedVectors(ids, vectors[ids], norms, to_column_blocks(unit_vectors))

    search = TopKSearch(
        make_blocked_vectors(np.arange(50)),
        np.full(50, -np.inf),
        5,
        compute_critical_ratios(128, 1e-3),
    )
    for i, ids in enumerate(np.split(np.arange(2000), 20)):
        search.scan(i, make_blocked_vectors(ids), np.arange(50))
    exact = brute_force_neighbours(dict(enumerate(vectors)), list(range(50)), 5)
    assert (
        np.mean([vec_id in search.ids[query_id] for query_id, _, vec_id, _ in exact])
        > 0.98
    )
    assert search.scored_pairs < 0.1 * 50 * 2000


def test_search_handles_ties_varying_norms_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(rng.standard_normal((400, 24)) * rng.lognormal(0, 0.5, (400, 1)))
    )
    vectors |= {2**40 + i: vectors[0] for i in range(200)} | {
        -20: np.append(vectors[1][:8], np.zeros(16))
    }
    rows = [
        (vec_id, np.trim_zeros(vector).tolist()) for vec_id, vector in vectors.items()
    ]
    rows += [
        *((1000 + 10 * i, vector) for i, vector in enumerate(INVALID_VECTORS)),
        (None, [9.0] * 24),
        *rows[:3],
    ]
    embeddings = table(spark, rows, EMBEDDINGS_SCHEMA)
    index = build_index(embeddings, shard_rows=64)
    queries = embeddings.filter("vec_id % 10 = 0")
    assert index.shards.max() > 1
    exact = nearest_neighbours(index, queries, 7, recall=1, significance=0)
    assert_rows_equal(
        exact,
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 7
        ),
    )
    assert measure_recall(nearest_neighbours(index, queries, 7), exact) >= 0.9


@pytest.mark.parametrize("count", [0, 3])
def test_search_with_fewer_than_k_candidates(spark, count):
    vectors = {vec_id: np.array([1.0 - vec_id, 1.0]) for vec_id in range(count)}
    embeddings = table(
        spark,
        [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()],
        EMBEDDINGS_SCHEMA,
    )
    assert_rows_equal(
        nearest_neighbours(build_index(embeddings), embeddings),
        brute_force_neighbours(vectors, list(vectors), 20),
    )


def test_search_job_meets_recall_target(spark, large_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_input_rows(large_dir, "embeddings")
    }
    exact = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = collect_tuples(dimension_scan_neighbours(spark, large_dir))
    assert len(actual) == len(exact)
    assert all(
        score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in exact}
    ) >= 0.95 * len(exact)


def test_lsh_tables_match_configured_false_negative_rate():
    rng = np.random.default_rng(2)
    family = HashFamily.tuned(32, 1000, 0.93, 0.1, seed=0)
    unit_vectors, _ = normalise_vectors(rng.standard_normal((3000, 32)))
    neighbours = np.array(
        [make_vector_at_cosine(rng, vector, 0.93) for vector in unit_vectors]
    )
    collisions = [
        family.keys(unit_vectors, i) == family.keys(neighbours, i)
        for i in range(family.tables)
    ]
    assert 0.87 < np.any(collisions, axis=0).mean() < 0.94


@pytest.mark.parametrize("tile_rows", [8, 512])
def test_near_duplicates_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(3)
    vectors = list(normalise_vectors(rng.standard_normal((60, 24)))[0])
    vectors += [
        make_vector_at_cosine(rng, vector, cosine)
        for vector in vectors[:20]
        for cosine in (0.9299, 0.9301)
    ]
    vectors += [
        make_vector_at_cosine(rng, vectors[0], cosine)
        for cosine in [0.965, 0.983, 0.995, 0.999] * 50
    ]
    vectors += [vectors[-1]] * 9 + [vectors[1]] * 100
    for _ in range(12):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.94))
    labels = [None if i % 17 == 5 else int(i % 7 == 3) for i in range(len(vectors))]
    scaled = np.array(vectors) * np.resize([1, 1, 1e-200], (len(vectors), 1))
    rows = list(zip(range(len(vectors)), scaled.tolist(), labels))
    rows += [
        *((1000 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS * 2)),
        *rows[:3],
    ]

    similar_pairs = np.argwhere(
        np.array(vectors) @ np.array(vectors).T >= 0.93
    ).tolist()
    edges = [
        (a, b)
        for a, b in similar_pairs
        if a != b and labels[a] is not None and labels[a] == labels[b]
    ]
    components = reference_connected_components([row[0] for row in rows], edges)
    expected = [
        (
            vec_id,
            sum(a == vec_id for a, _ in edges),
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id, _, _ in rows
    ]
    embeddings = table(spark, [*rows, (None, *rows[0][1:])], EMBEDDINGS_SCHEMA)
    actual = near_duplicate_vectors(embeddings, group_col="label", tile_rows=tile_rows)
    assert_rows_equal(actual, [*expected, (None, 0, None, True)])


def test_dense_cluster_is_grouped_without_pairwise_comparison(spark, monkeypatch):
    def assert_no_tiles_checked(family, threshold, batches):
        assert not any(batch.num_rows for batch in batches)
        yield from ()

    monkeypatch.setattr(
        "tickweave.llm.stable_hashing._check_tiles", assert_no_tiles_checked
    )
    cluster = 1 + 0.05 * np.random.default_rng(4).standard_normal((3000, 24))
    actual = near_duplicate_vectors(
        table(spark, enumerate(cluster.tolist()), EMBEDDINGS_SCHEMA)
    )
    assert_rows_equal(
        actual, [(vec_id, 2999, 0, vec_id == 0) for vec_id in range(3000)]
    )


def test_near_duplicates_on_empty_input(spark):
    assert near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
