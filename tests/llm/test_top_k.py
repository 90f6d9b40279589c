"""Tests for the top-k threshold algorithm against brute-force scoring of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftgauge.llm.top_k import SortedLists, quantise, top_k
from tests.llm.corpus import table, with_conflicting_columns


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        candidates = [
            (vec_id, vector) for vec_id, vector in vectors.items() if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in candidates
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def search(vectors_df, k, **options):
    queries_df = vectors_df.where(F.col("vec_id") % 5 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return sorted(map(tuple, top_k(vectors_df, queries_df, k, **options).collect()))


@pytest.mark.parametrize(
    ("width", "spread"), [(1, 3), (2, 2), (3, 100), (40, 100), (4, 10**9)]
)
def test_sorted_lists_return_exact_top_k(width, spread):
    rng = np.random.default_rng(width)
    vectors, queries = rng.integers(-spread, spread + 1, (2, 300, width))
    expected = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :4]
    index = SortedLists(vectors)
    assert (index.search(queries, 4)[1] == expected).all()
    assert all(
        (index.search(query[None], 4)[1] == rows).all()
        for query, rows in zip(queries[:60], expected)
    )


def test_score_bound_terminates_search_early():
    rng = np.random.default_rng(7)
    index = SortedLists((1000 * rng.normal(size=(20_000, 4))).astype(int))
    queries = rng.integers(-9, 9, (50, 4))
    index.search(queries, 5)
    assert index.n_scored < 0.4 * 20_000 * 50


def test_multiple_blocks_with_ties_and_duplicate_vectors(spark):
    vectors = dict(
        enumerate(np.random.default_rng(8).integers(-3, 4, (300, 6)).tolist())
    )
    vectors |= dict.fromkeys(range(100, 200), [3, 3, 0, -1, 2, 3]) | {0: [0] * 6}
    actual = search(
        table(spark, "vec_id long, vector array<long>", vectors.items()),
        5,
        block_cells=200,
    )
    assert actual == brute_force_top_k(vectors, range(0, 300, 5), 5)


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (10, None),
        (15, [1.0, None]),
        (20, [float("nan")]),
        (25, [-float("inf")]),
        (30, [1e30]),
        (None, [9.0]),
    ]
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, [0.0, -2.0, 7.0]),
        (2, [-1.0]),
        (5, []),
        *invalid_rows,
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, "vec_id long, embedding array<float>", rows)
    )
    vectors_df = embeddings_df.withColumn("vector", quantise(F.col("embedding"), 256))
    assert search(vectors_df, 5) == brute_force_top_k(
        {0: [128, -1], 1: [256], 2: [0, -512, 1792], 5: []}, [0, 5], 5
    )
    assert search(vectors_df.limit(0), 5) == []
