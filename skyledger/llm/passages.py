"""Merge short matches from a sparse suffix array into full passages.

Two pieces of the same passage occur in the same texts at a constant distance from each other. They therefore have the
same set of positions relative to their own first occurrence, which is hashed into the ``shape`` fingerprint. Adjacent
or overlapping pieces with the same fingerprint are merged into one passage.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    length,
    lit,
    struct,
    substr,
    when,
    xxhash64,
)

from skyledger.operators.salted_join import salted_join
from skyledger.sources.scratch import materialize


def merge_pieces_into_passages(occurrences: DataFrame) -> DataFrame:
    """Merge ``piece`` occurrences into one row per ``passage`` occurrence, keeping the row of its first piece.

    ``holder`` identifies the text containing the piece, and ``start`` is its byte offset. Other columns are preserved.
    Fingerprints are sums of hashes and the joins are salted, so no task receives all occurrences of a frequent passage.
    """
    occurrences = materialize(occurrences, "occurrences")
    first_occurrence = F.min(struct("holder", "start")).alias("origin")
    pieces = materialize(
        occurrences.groupBy("piece").agg(first_occurrence, count("*").alias("size")),
        "pieces",
    )
    sizes = pieces.select("piece", "size")

    with_origin = salted_join(occurrences, pieces.drop("size"), sizes, "holder")
    position_hash = xxhash64("holder", col("start") - col("origin.start")).cast(
        "decimal(38, 0)"
    )
    fingerprints = with_origin.groupBy("piece", "origin").agg(
        F.sum(position_hash).alias("shape")
    )
    passages = _chain_pieces(fingerprints.select("piece", "origin.*", "shape"))
    return salted_join(occurrences, passages, sizes, "holder").drop("piece")


def _chain_pieces(pieces: DataFrame) -> DataFrame:
    """Return each merged ``passage`` with its first ``piece``. Each window partition is limited to a single text."""
    window = Window.partitionBy("holder", "shape").orderBy("start", "piece")
    prev_max_end = F.max(col("start") + length("piece")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_overlap = pieces.withColumn(
        "overlap", coalesce(prev_max_end - col("start"), lit(-1))
    )
    chains = with_overlap.withColumns(
        {
            "chain": count_if(col("overlap") < 0).over(window),
            "new_bytes": substr("piece", (greatest("overlap", lit(0)) + 1).cast("int")),
        }
    )
    passages = chains.groupBy("holder", "shape", "chain").agg(
        F.max(when(col("overlap") < 0, col("piece"))).alias("piece"),
        expr(
            "listagg(new_bytes) WITHIN GROUP (ORDER BY start + greatest(overlap, 0))"
        ).alias("passage"),
    )
    return passages.select("piece", "passage")
