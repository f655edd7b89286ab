"""Tests for top-k search against a brute-force all-pairs reference."""

from collections import Counter
from operator import mul
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from skyledger.llm.top_k import SCAN_DEPTHS, SortedLists, quantize, top_inner_products
from tests.compare import row_multiset


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id BIGINT, vector ARRAY<BIGINT>")
    return df.withColumns(
        {name: lit("own") for name in ("row", "column", "score", "rank", "place")}
    )


def brute_force_top_k(queries, candidates, k: int) -> Counter:
    results = Counter()
    for query_id, query in queries:
        ranked = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )
    return results


@pytest.mark.parametrize("blocks", [{}, {"query_block": 16, "candidate_block": 90}])
def test_matches_brute_force_with_ties_duplicates_and_ragged_vectors(spark, blocks):
    rng = Random(7)
    rows = [[rng.randint(-4, 4) for _ in range(12)] for _ in range(500)] + [
        [4] * 12
    ] * 250
    rows += [[], [0] * 12, [3], [1] * 15] * 3
    rng.shuffle(rows)
    candidates = [*enumerate(rows), (1, rows[1])]
    queries = [*candidates[::9], (-1, []), (-2, [4] * 12)]
    invalid_rows = [(None, [9] * 12), (900, None), (901, [9, None])]
    input_dfs = vectors(spark, queries * 2 + invalid_rows), vectors(
        spark, candidates + invalid_rows
    )
    result_df = top_inner_products(*input_dfs, 5, **blocks)
    assert row_multiset(result_df) == brute_force_top_k(queries, candidates, 5)


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(vec_id, [2**30 + 1, 2**30, vec_id % 7]) for vec_id in range(40)]
    assert row_multiset(
        top_inner_products(vectors(spark, rows), vectors(spark, rows), 2)
    ) == brute_force_top_k(rows, rows, 2)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_than_k_candidates(spark, count):
    rows = [(vec_id, [vec_id - 1] * 5000) for vec_id in range(count)]
    assert row_multiset(
        top_inner_products(vectors(spark, rows), vectors(spark, rows), 20)
    ) == brute_force_top_k(rows, rows, 20)


def test_scan_stops_early_when_unseen_candidates_cannot_reach_top_k():
    candidates = np.random.default_rng(0).integers(-2, 3, (1000, 8)).astype(float)
    candidates[[5, 50, 500]] = -40
    steps = list(
        SortedLists(np.arange(1000), candidates).contenders(
            np.array([-1]), -np.ones((1, 8)), k=3
        )
    )
    assert len(steps) == 1 < len(SCAN_DEPTHS) and steps[0][1].tolist() == [5, 50, 500]


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf"), 0.0],
    ]
    df = spark.createDataFrame([(row,) for row in rows], "embedding ARRAY<FLOAT>")
    assert [row[0] for row in df.select(quantize("embedding", 64)).collect()] == [
        [32, -1, 63],
        [],
        *[None] * 4,
    ]
