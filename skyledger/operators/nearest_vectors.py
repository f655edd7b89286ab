"""Approximate nearest-neighbour search over vectors using randomised ball carving.

Points are partitioned around randomly sampled pivots, and each point is assigned to the cells of its few nearest
pivots. Oversized cells are split recursively, so the cells adapt to the data's density. Pairwise distances are computed
only within leaf cells, whose size is bounded. See Gottesbüren, Dhulipala, Jayaram and Łącki, "Unleashing graph
partitioning for large-scale nearest neighbor search" (2024).
"""

import sys
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from skyledger.operators.salted_join import salted_join
from skyledger.operators.spread_join import sharded_range_join
from skyledger.operators.top_rows import top_n_per_key
from skyledger.sources.scratch import materialize

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DEFAULT_PIVOTS = 16
_MAX_PIVOTS = 512
_POINTS_PER_SHARD = 8192
_HUB_SHARE, _HUB_SHELLS = 0.5, 8


def nearest_vectors(
    points: DataFrame,
    count: int,
    cell_size: int = 1024,
    fanouts: tuple[int, ...] = (4, 2),
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each ``name`` by its ``vector``.

    The result has ``name``, ``place`` (the rank), ``other`` and the Euclidean ``distance``.

    ``fanouts`` gives the number of cells a point is assigned to at each split; the last value applies to all remaining
    splits. Higher values improve recall.
    """
    # Materialise the root cell id with the points, since a join on a constant would be planned as a cross join.
    points = materialize(
        points.select("name", "vector", lit(0).cast("long").alias("cell")), "vectors"
    )
    # Fallback points are candidates in every cell, so a point in a nearly empty cell still gets enough neighbours.
    fallback_points = (
        points.orderBy(xxhash64("name")).limit(count + 1).toArrow().to_pandas()
    )

    leaf_cells = []
    cells_to_split = points.withColumn("size", lit(points.count()))
    for joins in chain(fanouts, repeat(fanouts[-1])):
        cells = _with_cell_size(
            materialize(_split(cells_to_split, joins, cell_size), "cells")
        )
        leaf_cells.append(cells.where(col("size") <= cell_size))
        cells_to_split = cells.where(col("size") > cell_size)
        if cells_to_split.isEmpty():
            break

    def find_neighbours(cell: pd.DataFrame) -> pd.DataFrame:
        return _search_cell(cell, fallback_points, count)

    cells = reduce(DataFrame.unionByName, leaf_cells).groupBy("cell")
    candidates = cells.applyInPandas(
        find_neighbours, "name STRING, other STRING, distance DOUBLE"
    ).repartition("name")
    unique_pairs = candidates.groupBy("name", "other").agg(
        F.min("distance").alias("distance")
    )
    return top_n_per_key(unique_pairs, ["name"], ["distance", "other"], count).select(
        "name", "place", "other", "distance"
    )


def _with_cell_size(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("cell").agg(F.count("*").alias("size"))
    return salted_join(members, sizes, sizes, "name")


def _split(members: DataFrame, joins: int, cell_size: int) -> DataFrame:
    """Assign each member to the cells of its ``joins`` nearest pivots, processing cells in shards of bounded size."""
    members = members.withColumn("lot", xxhash64("cell", "name"))
    # Cell sizes are uneven, so target a quarter of the limit. Use fewer pivots for small sets to avoid tiny cells.
    size = col("size")
    num_pivots = ceil(
        greatest(4 * joins * size / cell_size, least(size / 10, lit(_DEFAULT_PIVOTS)))
    )
    sampled = top_n_per_key(members, ["cell"], ["lot"], _MAX_PIVOTS).where(
        col("place") <= num_pivots
    )
    pivots = sampled.groupBy("cell").agg(
        sort_array(collect_list("vector")).alias("pivots")
    )

    shards = members.withColumn(
        "shard", pmod("lot", ceil(col("size") / _POINTS_PER_SHARD))
    )
    # This join is skewed: in the first split, every shard needs the root cell's pivots.
    shard_pivots = sharded_range_join(
        shards.select("cell", "shard").distinct(), pivots, "cell"
    )
    shard_pivots = shard_pivots.toDF("of_cell", "of_shard", "pivots")

    def assign_points(shard: pd.DataFrame, pivots_pdf: pd.DataFrame) -> pd.DataFrame:
        return _assign_to_pivots(
            shard,
            np.stack(pivots_pdf["pivots"].iloc[0]),
            joins,
            shard["size"].iloc[0] > cell_size,
        )

    return (
        shards.groupBy("cell", "shard")
        .cogroup(shard_pivots.groupBy("of_cell", "of_shard"))
        .applyInPandas(
            assign_points,
            "cell BIGINT, name STRING, vector ARRAY<DOUBLE>, pivot BIGINT",
        )
        .select(xxhash64("cell", "pivot").alias("cell"), "name", "vector")
    )


def _assign_to_pivots(
    shard: pd.DataFrame, pivots: np.ndarray, joins: int, is_oversized: bool
) -> pd.DataFrame:
    distances = _squared_distances(np.stack(shard["vector"]), pivots).round(6)
    # Break ties in a different order for each point, so duplicate points are spread across identical pivots.
    tiebreakers = shard["lot"].to_numpy()[:, None] ^ np.random.default_rng(0).integers(
        -(2**63), 2**63, len(pivots)
    )
    assignments = np.lexsort((tiebreakers, distances))[:, :joins]
    # A hub (a pivot close to most points) does not partition the data: its cell would be replicated at every split
    # without shrinking. Subdivide such cells into concentric shells by distance.
    for hub in np.flatnonzero(
        is_oversized * np.bincount(assignments.ravel()) > _HUB_SHARE * len(shard)
    ):
        members, pivot_ranks = np.nonzero(assignments == hub)
        distance_ranks = np.lexsort(
            (tiebreakers[members, hub], distances[members, hub])
        ).argsort()
        assignments[members, pivot_ranks] += len(pivots) * (
            distance_ranks * _HUB_SHELLS // len(members)
        )
    return shard.loc[
        shard.index.repeat(assignments.shape[1]), ["cell", "name", "vector"]
    ].assign(pivot=assignments.ravel())


def _search_cell(
    cell: pd.DataFrame, fallback_points: pd.DataFrame, count: int
) -> pd.DataFrame:
    candidates = pd.concat([cell, fallback_points]).drop_duplicates("name")
    names = candidates["name"].to_numpy()
    vectors = np.stack(candidates["vector"])
    distances = _squared_distances(vectors[: len(cell)], vectors)
    np.fill_diagonal(distances, np.nan)

    count = min(count, len(candidates) - 1)
    query_indices = np.arange(len(cell)).repeat(count)
    neighbour_indices = np.argpartition(distances, count)[:, :count].ravel()
    exact_distances = np.linalg.norm(
        vectors[query_indices] - vectors[neighbour_indices], axis=1
    )
    return pd.DataFrame(
        {
            "name": names[query_indices],
            "other": names[neighbour_indices],
            "distance": exact_distances,
        }
    )


def _squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    centroid = targets.mean(axis=0)
    points = points - centroid
    targets = targets - centroid
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ targets.T
        + (targets**2).sum(axis=1)
    )
