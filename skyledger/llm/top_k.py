"""Exact top-k inner-product search using no-random-access (NRA) aggregation.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (PODS 2001). Each dimension lists the
candidates by descending magnitude. That order works for weights of either sign, so many queries can share one scan.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.batches import configure_workers
from skyledger.operators.salted_join import get_shuffle_partitions
from skyledger.operators.top_rows import top_n_per_key

# Scan depths, as fractions of the list length, at which the score bounds are checked.
SCAN_DEPTHS = (1 / 8, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 1)
# A query stops scanning once at most CANDIDATES_PER_RESULT * k candidates remain.
CANDIDATES_PER_RESULT = 4
QUERIES_PER_PASS = 64


def quantize(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each component. Null if the vector is null or any component is null or non-finite."""
    doubles = transform(vector, lambda x: x.cast("double"))
    all_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = 2048,
    candidate_block: int = 4096,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. They are hash-partitioned into blocks of roughly the given
    sizes, each pair of blocks is searched in one task, and the partial results are merged. Neither side is broadcast
    or collected.

    Ties go to the smaller id, and a query never matches its own id. Rows with a null id, vector or component are
    dropped. Shorter vectors, including empty ones, are zero-padded. A duplicate candidate can be returned twice;
    identical queries are deduplicated, and different queries with the same id share a ranking. Other columns are
    ignored, and the result is empty if either input is. Scores are exact; 64-bit overflow raises an error.
    """
    configure_workers(queries.sparkSession)
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    n_rows = max(1, ceil(queries.count() / query_block))
    n_cols = max(1, ceil(candidates.count() / candidate_block))
    # Grid cells are compute-heavy for their size in bytes, so AQE must not coalesce these partitions.
    n_partitions = min(4 * n_rows * n_cols, get_shuffle_partitions(queries))

    def group_by_cell(
        vectors: DataFrame,
        hash_axis: str,
        n_blocks: int,
        replica_axis: str,
        n_replicas: int,
    ):
        bucketed = vectors.withColumn(
            hash_axis, pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_axis, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return replicated.repartition(n_partitions, "row", "column").groupBy(
            "row", "column"
        )

    grouped_queries = group_by_cell(queries, "row", n_rows, "column", n_cols)
    cells = grouped_queries.cogroup(
        group_by_cell(candidates, "column", n_cols, "row", n_rows)
    )
    cell_results = cells.applyInArrow(
        lambda cell_queries, cell_candidates: _search_cell(
            cell_queries, cell_candidates, k
        ),
        "query_id BIGINT, vec_id BIGINT, score BIGINT",
    )
    top_k = top_n_per_key(cell_results, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


class SortedLists:
    """Indexes a block of candidates, given in id order, as one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._owners = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._owners, axis=0)

    def contenders(
        self, ids: np.ndarray, weights: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scan the lists in order, yielding (query, candidate) indices for the queries that can stop at each depth.

        No unread entry exceeds the next one in its list in magnitude, which gives each score a lower and upper bound.
        Candidates whose upper bound is below the k-th best lower bound are pruned.
        """
        size, dimensions = self._values.shape
        # Scale the scores and subtract the candidate's position, so that the bounds also break ties.
        weights = weights * size
        partial_scores = np.tile(-np.arange(size).astype(weights.dtype), (len(ids), 1))
        eligible = ids[:, None] != self._ids
        unread = np.ones((size, dimensions), weights.dtype)
        active, depth = np.arange(len(ids)), 0
        for next_depth in sorted({ceil(fraction * size) for fraction in SCAN_DEPTHS}):
            entries = np.zeros_like(unread)
            np.put_along_axis(
                entries,
                self._owners[depth:next_depth],
                self._values[depth:next_depth],
                axis=0,
            )
            np.put_along_axis(unread, self._owners[depth:next_depth], 0, axis=0)
            depth = next_depth
            partial_scores += weights @ entries.T
            error_bounds = (
                np.abs(weights * self._values[min(depth, size - 1)]) @ unread.T
            )

            lower_bounds = np.where(eligible, partial_scores - error_bounds, -np.inf)
            lower_bounds.partition(max(size - k, 0), axis=1)
            unpruned = eligible & (
                partial_scores + error_bounds >= lower_bounds[:, [max(size - k, 0)]]
            )
            done = np.count_nonzero(unpruned, axis=1) <= CANDIDATES_PER_RESULT * k
            query_idx, candidate_idx = np.nonzero(unpruned[done])
            yield active[done][query_idx], candidate_idx
            if done.all():
                return
            if done.any():
                active = active[~done]
                weights = weights[~done]
                partial_scores = partial_scores[~done]
                eligible = eligible[~done]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        ids = candidates["vec_id"].to_numpy()
        weights, vectors = _to_padded_matrices(queries, candidates)
        sorted_lists = SortedLists(ids, vectors)
        for start in range(0, len(queries), QUERIES_PER_PASS):
            batch = slice(start, start + QUERIES_PER_PASS)
            for query_idx, candidate_idx in sorted_lists.contenders(
                query_ids[batch], weights[batch], k
            ):
                scores = (
                    (weights[batch][query_idx] * vectors[candidate_idx])
                    .sum(axis=1)
                    .astype(np.int64)
                )
                order = np.lexsort((candidate_idx, -scores, query_idx))
                top_k = order[
                    np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
                ]
                results.append(
                    np.stack(
                        [
                            query_ids[batch][query_idx[top_k]],
                            ids[candidate_idx[top_k]],
                            scores[top_k],
                        ]
                    )
                )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _to_padded_matrices(queries: pa.Table, candidates: pa.Table) -> list[np.ndarray]:
    """Zero-pad both inputs to the same width, as doubles if all score bounds stay exact, else as Python integers."""
    vectors = pa.concat_arrays(
        [
            table["vector"].combine_chunks().cast(pa.list_(pa.int64()))
            for table in (queries, candidates)
        ]
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    largest_bound = (
        np.abs(matrix.astype(float)).max() ** 2 * matrix.shape[1] * len(candidates)
    )
    return np.split(
        matrix.astype(float if largest_bound < 2**52 else object), [len(queries)]
    )
