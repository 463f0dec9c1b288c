"""Tests for approximate nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from matchlake.llm.hash_forest import (
    HashForest,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from tests.llm.texts import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("shard_rows", [500, 5000])
def test_recall_on_vectors_with_varying_norms(spark, shard_rows):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((2000, 24)) * rng.uniform(0.2, 3, (2000, 1))
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    exact_df = exact_neighbours(vectors_df, queries_df, 10, shard_rows)
    expected_ids = np.argsort(-dot_products[::20])[:, :10].ravel().tolist()
    assert [
        row.vec_id for row in exact_df.orderBy("query_id", "rank").collect()
    ] == expected_ids

    approx_df = nearest_neighbours(vectors_df, queries_df, 10, shard_rows=shard_rows)
    approx_rows = approx_df.orderBy("query_id", "rank").collect()
    assert [row.rank for row in approx_rows] == [*range(1, 11)] * 100
    assert [row.score for row in approx_rows] == pytest.approx(
        [dot_products[row.query_id, row.vec_id] for row in approx_rows]
    )
    assert recall(approx_df, exact_df) >= 0.9


def test_query_retrieves_its_cluster_with_few_candidates():
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        rng.standard_normal((200, 32)), 20, axis=0
    ) + 0.1 * rng.standard_normal((4000, 32))
    forest = HashForest(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), trees=32, seed=0
    )
    candidates = forest.candidates(vectors[45], 40)
    assert set(range(40, 60)) <= set(candidates) and len(candidates) < 200
    assert len(forest.candidates(vectors[45], 10**6)) == 4000


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [(vec_id, [1.0, 2.0]) for vec_id in range(300)] + [
        (7, [1.0, 2.0]),
        (300, [2.0, 2.0]),
        (300, [3.0, 2.0]),
    ]
    rows += [
        *enumerate(invalid_vectors, 400),
        (None, [9.0, 9.0]),
        (500, [1.0, 1.0, 1.0]),
        (501, [-1.0, 0.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 1 OR vec_id BETWEEN 400 AND 500"),
        3,
        shard_rows=100,
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 300, 7),
        (1, 2, 0, 5),
        (1, 3, 2, 5),
        (500, 1, 501, -1),
    ]
