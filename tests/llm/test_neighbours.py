import math

import numpy as np
import pytest

from shelfclock.llm import jobs
from shelfclock.llm.neighbours import VantageIndex
from tests.llm.corpus import assert_matches_reference_sql, table
from tests.support.compare import assert_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_search(vectors: np.ndarray, k: int) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    results = []
    for query_id in range(0, len(vectors), 10):
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        scores[query_id] = -np.inf
        nearest = np.argsort(-scores, kind="stable")[:k].tolist()
        results += [
            (query_id, rank, neighbour_id, scores[neighbour_id])
            for rank, neighbour_id in enumerate(nearest, 1)
        ]
    return results


def test_relaxation_one_is_exact_and_larger_values_trade_recall_within_error_bound(
    spark,
):
    vectors = np.random.default_rng(0).normal(size=(3000, 5))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = VantageIndex.build(vectors_df, 1000, leaf_rows=16)
    queries = vectors_df.filter("vec_id % 10 = 0")
    exact = brute_force_search(vectors, 5)
    assert_rows(index.search(queries, 5, relaxation=1, block_rows=150), exact)

    def measure_recall(relaxation: float) -> float:
        approximate = sorted(index.search(queries, 5, relaxation).collect())
        assert len(approximate) == len(exact)
        for row, exact_row in zip(approximate, exact):
            assert 1 - row.score <= relaxation**2 * (1 - exact_row[3]) + 1e-9
        return len(
            {row[::2] for row in approximate} & {row[::2] for row in exact}
        ) / len(exact)

    assert measure_recall(100) < measure_recall(2) >= 0.9


def test_invalid_vectors_are_ignored_and_ties_break_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (3, [2.0**900, 0.0]), (2, [4.0, 0.0]), (2, [4.0, 0.0])]
    rows += [
        (4, [-1.0, 0.0]),
        (5, [1.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    result = VantageIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (2, 3, 4)"), 5
    )
    assert_rows(result, [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, -1.0)])


def test_empty_index_returns_no_neighbours(spark):
    index = VantageIndex.build(table(spark, [], VECTORS_SCHEMA))
    queries = [(1, [1.0])]
    assert index.search(table(spark, queries, VECTORS_SCHEMA), 5).isEmpty()
    with pytest.raises(ValueError):
        index.search(table(spark, queries, VECTORS_SCHEMA), 5, relaxation=0.5)


def test_job_matches_brute_force_reference_sql(spark, corpus_dir):
    result = jobs.nearest_neighbours(spark, corpus_dir)
    assert_matches_reference_sql(result, "nearest_neighbours", corpus_dir)
