"""Test approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from milepost.llm import neighbours
from milepost.llm.neighbours import SearchSettings, find_nearest_neighbours
from milepost.llm.projection_forest import Forest
from milepost.llm.queries import embedding_neighbours
from milepost.llm.tables import read_table
from tests.building import make_df
from tests.comparing import values
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], np.float64)
    hits = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][:k]
        hits += [
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return hits


def assert_high_recall(actual, rows, query_ids, k):
    expected = brute_force_neighbours(rows, query_ids, k)
    vectors = dict(rows)
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected]
    assert actual == sorted(actual, key=lambda hit: (hit[0], -hit[3], hit[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), abs=1e-12
        )
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)


def test_recall_on_stored_embeddings(spark, recorded):
    rows = values(
        read_table(spark, recorded("0.1"), "embeddings"), "vec_id", "embedding"
    )
    actual = values(embedding_neighbours(spark, recorded("0.1")))
    assert_high_recall(
        actual, rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )


def test_recall_with_varying_norms_duplicate_vectors_and_small_blocks(
    spark, either_join
):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(900, 8)) * rng.uniform(0.2, 3, (900, 1))).astype(
        np.float32
    )
    matrix[::3] = 2 * matrix[1]
    rows = list(enumerate(matrix.tolist()))
    vectors = make_df(spark, rows, VECTOR_SCHEMA)
    settings = SearchSettings(
        neighbours=5, leaf_rows=8, sample_rows=200, block_rows=250
    )
    actual = values(
        find_nearest_neighbours(vectors.filter("vec_id % 10 = 0"), vectors, settings)
    )
    assert_high_recall(actual, rows, range(0, 900, 10), 5)


def test_chunked_search_and_multi_stage_merge_preserve_results(spark, monkeypatch):
    matrix = np.random.default_rng(1).normal(size=(400, 6)).astype(np.float32)
    vectors = make_df(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    queries = vectors.filter("vec_id % 20 = 0")
    settings = SearchSettings(neighbours=5, leaf_rows=4)
    baseline = values(find_nearest_neighbours(queries, vectors, settings))
    monkeypatch.setattr(neighbours, "_LEAVES_PER_ROW", 3)
    monkeypatch.setattr(neighbours, "_LISTS_PER_MERGE", 3)
    assert values(find_nearest_neighbours(queries, vectors, settings)) == baseline


def test_ties_resolve_to_smaller_id(spark):
    rows = [(n, [float(n % 30 == axis) for axis in range(30)]) for n in range(75)]
    vectors = make_df(spark, rows, VECTOR_SCHEMA)
    actual = values(
        find_nearest_neighbours(vectors, vectors, SearchSettings(neighbours=4))
    )
    assert actual == brute_force_neighbours(rows, range(75), 4)


def test_search_skips_invalid_rows_and_deduplicates_ids(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [-1.0, 0.0]),
        (3, [9.0]),
        (None, [1.0]),
    ]
    vectors = with_conflicting_columns(
        make_df(spark, rows + list(enumerate(invalid_embeddings, 4)), VECTOR_SCHEMA),
        "ids",
        "rank",
    )
    queries = vectors.filter("vec_id not in (2, 3)")
    assert values(find_nearest_neighbours(queries, vectors)) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -1.0),
    ]
    assert find_nearest_neighbours(queries, queries).isEmpty()
    assert find_nearest_neighbours(queries, vectors.limit(0)).isEmpty()
    assert find_nearest_neighbours(queries.limit(0), vectors).isEmpty()


def test_traversal_starts_at_query_leaves_and_visits_every_leaf():
    sample = np.random.default_rng(0).normal(size=(100, 3))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    forest = Forest.fit(sample[1:], radius=1.0, trees=3, depth=6, seed=0)
    leaves = list(forest.leaves_near(5 * sample[0]))
    assert leaves[:3] == forest.leaves_of(sample[:1])[0].tolist()
    assert len(leaves) == len(set(leaves)) == 3 * 2**6
    leaf_assignments = forest.leaves_of(sample).tolist()
    first_hit_ranks = [
        min(map(leaves.index, vector_leaves)) + 1 for vector_leaves in leaf_assignments
    ]
    assert (
        forest.leaves_until(5 * sample[0], leaf_assignments).tolist() == first_hit_ranks
    )
