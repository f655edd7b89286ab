"""Connected components, each labeled with its minimum document id."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, greatest, least

from skyledger.operators.components import connected_components
from skyledger.operators.salted_join import salted_join
from skyledger.sources.scratch import materialize

# The graph shrinks quickly. Without coalescing, later iterations are dominated by task startup and writing empty files.
EDGES_PER_TASK = 250_000


def find_connected_components(
    edges: DataFrame, max_iterations: int = 5, num_partitions: int | None = None
) -> DataFrame:
    """Return the ``component_id`` (minimum reachable id) of every ``doc_id`` with an edge (``a``, ``b``) to another.

    Duplicate clusters are nearly star graphs, so a few iterations of merging each node into its minimum neighbor collapse
    them. Long chains would need one iteration per node, so fall back to randomized contraction after ``max_iterations``.
    """
    canonical_edges = edges.filter("a <> b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    edges = materialize(
        (
            canonical_edges.distinct().coalesce(num_partitions)
            if num_partitions
            else canonical_edges.distinct()
        ),
        "links",
    )
    if not (num_partitions := ceil(edges.count() / EDGES_PER_TASK)):
        return edges.limit(0).toDF("doc_id", "component_id")
    if not max_iterations:
        members = materialize(connected_components(edges), "members")
        labels = members.groupBy("component").agg(
            F.min("node").alias("component_id"), count("*").alias("size")
        )
        labeled = salted_join(
            members, labels, labels.select("component", "size"), "node"
        )
        return labeled.select(col("node").alias("doc_id"), "component_id")

    endpoints = edges.select(explode(array("a", "b")).alias("node"), "a")
    parents = endpoints.groupBy("node").agg(
        F.min("a").alias("into"), count("*").alias("degree")
    )
    parents = materialize(parents.coalesce(num_partitions), "merges")
    for endpoint, other in (("a", "b"), ("b", "a")):
        lookup = parents.withColumnRenamed("node", endpoint)
        edges = salted_join(
            edges,
            lookup.select(endpoint, col("into").alias(f"new_{endpoint}")),
            lookup.drop("into"),
            other,
        )
    merged = find_connected_components(
        edges.selectExpr("new_a AS a", "new_b AS b"), max_iterations - 1, num_partitions
    )
    return relabel_components(
        parents.selectExpr("node AS doc_id", "into AS component_id"), merged
    )


def relabel_components(members: DataFrame, merged: DataFrame) -> DataFrame:
    """Relabel ``members`` (``doc_id``, ``component_id``) where ``merged`` maps their component to a larger one."""
    if merged.isEmpty():
        return members
    labels = merged.selectExpr("doc_id AS component_id", "component_id AS larger")
    relabeled = salted_join(
        members, labels, members.groupBy("component_id").count(), "doc_id", "left"
    )
    relabeled = relabeled.select(
        "doc_id", coalesce("larger", "component_id").alias("component_id")
    )
    return materialize(
        relabeled.coalesce(1 + members.count() // EDGES_PER_TASK), "members"
    )
