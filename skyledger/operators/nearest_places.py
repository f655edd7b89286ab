"""Exact geospatial k-nearest-neighbour search whose cost does not grow with point density.

A single grid with cells as wide as the search radius would compare all pairs of places in a dense cell. This module
uses a hierarchical grid of cubic cells whose width doubles at each level. For each position, it finds the smallest
enclosing cell with enough places, which guarantees that the neighbours are no further away than that cell's diagonal.
It then searches only the 27 surrounding cells on the next level.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from skyledger.functions.geo import to_cartesian_m, haversine_distance_m
from skyledger.operators.salted_join import salted_join
from skyledger.operators.top_rows import top_n_per_key

_COORDINATE_KEY = ["latitude", "longitude"]
_GRID_CELL_KEY = ["level", "cube_x", "cube_y", "cube_z"]

# Distances tie when they are equal in whole metres. At this size and above, twice a cell's width exceeds its diagonal
# by at least a metre, so the search covers all ties.
_MIN_CELL_SIZE_M = 4


def nearest_places(
    places: DataFrame, name_col: str, k: int, radius_m: int
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each place within ``radius_m``.

    ``places`` must have one row per ``name_col``, with a valid ``latitude`` and ``longitude``. The result has
    ``name_col``, ``place`` (the rank), ``neighbour`` and ``distance_m``. Distances are in whole metres, and ties are
    broken by ascending name.
    """
    longitude = when(F.abs("latitude") == 90, 0.0).otherwise(col("longitude"))
    places = places.select(name_col, "latitude", longitude.alias("longitude"))

    # Co-located places share one search. Fetch k + 1 results because each place then excludes itself.
    nearest_by_position = _search_nearest(
        _group_by_position(places, name_col, k + 1), k + 1, radius_m
    )
    neighbours = F.slice(
        F.filter("found", lambda candidate: candidate["neighbour"] != col(name_col)),
        1,
        k,
    )
    return (
        salted_join(
            places,
            nearest_by_position,
            places.groupBy(*_COORDINATE_KEY).count(),
            name_col,
        )
        .select(name_col, posexplode(neighbours).alias("index", "other"))
        .select(
            name_col,
            (col("index") + 1).alias("place"),
            "other.neighbour",
            "other.distance_m",
        )
    )


def _group_by_position(places: DataFrame, name_col: str, k: int) -> DataFrame:
    """Collect the first ``k`` names at each distinct position. Later names can never win a tie-break."""
    return (
        top_n_per_key(places, _COORDINATE_KEY, [name_col], k)
        .groupBy(*_COORDINATE_KEY)
        .agg(collect_list(name_col).alias("names"))
    )


def _search_nearest(positions: DataFrame, k: int, radius_m: int) -> DataFrame:
    """Return the ``k`` nearest places per position, sorted by distance, including those at the position itself."""
    coarsest_cell_m = radius_m + 1
    max_level = max((coarsest_cell_m // _MIN_CELL_SIZE_M).bit_length() - 1, 0)
    finest_cell_m = coarsest_cell_m / 2**max_level
    cartesian = to_cartesian_m(col("latitude"), col("longitude"))
    positions = positions.withColumns(
        {axis: floor(metres / finest_cell_m) for axis, metres in cartesian.items()}
    )

    grid_index = positions.withColumn(
        "level", explode(sequence(lit(0), lit(max_level)))
    ).withColumns(_grid_cell())
    grid_index = grid_index.withColumn("spot", struct(*_COORDINATE_KEY))
    dense_cells = (
        grid_index.groupBy(*_GRID_CELL_KEY)
        .agg(F.sum(size("names")).alias("held"))
        .filter(col("held") >= k)
    )
    search_level = least(
        F.min(when(isnotnull("held"), col("level") + 1)), lit(max_level)
    )
    with_cell_counts = salted_join(grid_index, dense_cells, dense_cells, "spot", "left")
    query_points = with_cell_counts.groupBy(*_COORDINATE_KEY, *cartesian).agg(
        search_level.alias("level")
    )
    offsets = lit([list(offset) for offset in product((-1, 0, 1), repeat=3)])
    probes = query_points.withColumn("step", explode(offsets)).withColumns(
        _grid_cell(col("step"))
    )

    candidates = grid_index.select(
        *_GRID_CELL_KEY, "spot", struct(*_COORDINATE_KEY, "names").alias("other")
    )
    distance = haversine_distance_m(
        *map(col, ("latitude", "longitude", "other.latitude", "other.longitude"))
    )
    within_radius = (
        salted_join(candidates, probes, dense_cells, "spot")
        .select(*_COORDINATE_KEY, "other.names", distance.alias("distance_m"))
        .filter(col("distance_m") <= radius_m)
        .select(*_COORDINATE_KEY, "distance_m", explode("names").alias("neighbour"))
    )
    nearest = top_n_per_key(
        within_radius, _COORDINATE_KEY, ["distance_m", "neighbour"], k
    )
    return nearest.groupBy(*_COORDINATE_KEY).agg(
        sort_array(collect_list(struct("distance_m", "neighbour"))).alias("found")
    )


def _grid_cell(offset: Column | None = None) -> dict[str, Column]:
    """Return the grid cell coordinates of a position at the row's ``level``, optionally shifted by ``offset``."""
    return {
        f"cube_{axis}": expr(f"shiftright({axis}, level)")
        + (0 if offset is None else offset[index])
        for index, axis in enumerate("xyz")
    }
