"""Near-duplicate detection: find candidates with MinHash LSH, filter with odd sketches, verify on full shingle sets.

Document pairs are never materialized as rows. Each bucket is compared within a task, which emits only enough edges to
connect its matches. Buckets too large for one task take two passes. The first compares overlapping random tiles at
linear cost, which is enough to connect a cluster of near duplicates. The second handles the remaining pairs: it prunes
members that provably cannot match, such as pages that only share a template, then compares each member outside the
bucket's largest component with every other member. Bucket sizes are therefore never capped and no candidate is lost.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr
from xxhash import xxh3_128_digest

from skyledger.llm import buckets, tiles
from skyledger.llm.batches import map_groups, map_texts
from skyledger.llm.columns import select_text_bytes
from skyledger.llm.components import relabel_components, find_connected_components
from skyledger.llm.ids import exclude_ids
from skyledger.llm.odd_sketch import LshScheme, hash_shingles
from skyledger.operators.prefilter import prefilter
from skyledger.operators.salted_join import salted_join
from skyledger.sources.scratch import materialize


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_width: int = 5,
    block_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept`` per row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents share an edge if the Jaccard similarity of
    their sets of 64-bit shingle hashes is at least ``threshold``. The false negative rate is about one in a million at
    the threshold and far lower above it. A task compares about two blocks of ``block_size`` at a time.

    A text with fewer than ``shingle_width`` words forms one shingle. Null or blank texts have no shingles or edges and
    are kept. Texts are never truncated. Rows with a null id are also kept, with a null component. Rows that share an id
    are treated as one document with the edges of all its texts. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    scheme = LshScheme(threshold, shingle_width)
    texts = select_text_bytes(documents)
    sketches = materialize(_compute_sketches(texts, scheme), "sketches")
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_edges, redundant_ids = _find_identical_sets(
        valid_sketches.select("doc_id", "set_digest")
    )
    members = materialize(
        buckets.get_bucket_members(
            exclude_ids(valid_sketches, redundant_ids), block_size
        ),
        "buckets",
    )
    # Up to three steps need the candidate texts. Materialize them so the corpus is shuffled at most once.
    candidate_texts = prefilter(texts, members, "doc_id").join(
        members.select("doc_id"), "doc_id", "left_semi"
    )
    candidate_texts = materialize(candidate_texts, "candidates")

    def find_edges(
        members: DataFrame, assign_tiles: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        tiled = assign_tiles(members).select(
            "home", "tile", "band", "side", "doc_id", "component_id"
        )
        tiled = tiled.join(
            prefilter(valid_sketches.drop("set_digest"), members, "doc_id"), "doc_id"
        )
        screened = map_groups(
            tiled, "home", "tile", partial(tiles.screen, scheme=scheme), tiled.schema
        )
        screened = materialize(screened, "suspects")
        with_text = screened.join(
            prefilter(candidate_texts, screened, "doc_id"), "doc_id"
        )
        return map_groups(
            with_text,
            "home",
            "tile",
            partial(tiles.confirm, scheme=scheme),
            "a BIGINT, b BIGINT",
        )

    components = find_connected_components(
        exact_edges.unionByName(find_edges(members, buckets.random_tiles))
    )
    if not (oversized_buckets := members.filter("blocks > 1")).isEmpty():
        remaining = buckets.prune_by_unique_shingles(
            oversized_buckets, candidate_texts, scheme
        )
        remaining = materialize(_with_components(remaining, components), "hopeful")
        merged = find_connected_components(
            find_edges(
                remaining, partial(buckets.remaining_tiles, block_size=block_size)
            )
        )
        components = (
            relabel_components(components, merged).unionByName(merged).distinct()
        )

    labelled = _with_components(sketches.select("doc_id", "n_shingles"), components)
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_width: int = 5
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, one per component, with all their columns."""
    return exclude_ids(
        documents,
        find_near_duplicates(documents, threshold, shingle_width).filter("NOT kept"),
    )


def _compute_sketches(texts: DataFrame, scheme: LshScheme) -> DataFrame:
    def sketch_text(text: bytes) -> tuple:
        shingles = hash_shingles(text, scheme.shingle_width)
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            *(scheme.sketch(shingles) if len(shingles) else (None, None)),
        )

    schema = "n_shingles BIGINT, set_digest BINARY, bands ARRAY<BIGINT>, sketch BINARY"
    return map_texts(texts, partial(map, sketch_text), schema)


def _find_identical_sets(digests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges from each document to the smallest id with the same shingle set, and the ids the search can skip."""
    groups = digests.groupBy("set_digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    groups = materialize(groups.filter("copies > 1"), "equal-sets")
    joined = salted_join(
        digests, groups.drop("copies"), groups.drop("first"), "doc_id", "left"
    )
    redundant_ids = (
        joined.groupBy("doc_id")
        .agg(expr("count_if(first < doc_id) = count(*) AS copy"))
        .filter("copy")
    )
    return (
        joined.filter("first < doc_id").selectExpr("first AS a", "doc_id AS b"),
        redundant_ids,
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
