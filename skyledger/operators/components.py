"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from skyledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another. Edges are pairs of 64-bit ids ``a``, ``b``.

    Each iteration hashes the ids and contracts every node into the minimum id among itself and its neighbours. This
    removes a constant fraction of the nodes regardless of topology, so even a long chain converges in O(log n)
    iterations, and no component is ever collected in a single task. Component ids are opaque values meant for grouping.
    """
    mappings = []
    edges = _canonicalize_edges(edges)
    while not mappings or not edges.isEmpty():
        mapping = _find_min_neighbour(edges)
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
                .drop(endpoint)
                .withColumnRenamed("into", endpoint)
            )
        edges = _canonicalize_edges(edges)

    # Propagate component ids back through the contractions. A node missing from the next iteration's mapping
    # already represents a fully contracted component.
    components = None
    for step, mapping in reversed(list(enumerate(mappings))):
        component = struct(lit(step).alias("step"), "into")
        if components is not None:
            mapping = mapping.join(
                components.withColumnRenamed("node", "into"), "into", "left"
            )
            component = coalesce("component", component)
        components = mapping.select("node", component.alias("component"))
    return components


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a <> b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(undirected.distinct(), "edges")


def _find_min_neighbour(edges: DataFrame) -> DataFrame:
    # xxhash64 is one-to-one on a single 64-bit value, so hashed node ids never collide.
    endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    return endpoints.groupBy("node").agg(
        F.min(least(xxhash64("a"), xxhash64("b"))).alias("into")
    )
