"""LSH buckets of documents that share a MinHash band, split into tiles small enough for a single task."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.batches import map_texts
from skyledger.llm.odd_sketch import LshScheme, hash_shingles
from skyledger.operators.prefilter import prefilter
from skyledger.operators.salted_join import salted_join
from skyledger.sources.scratch import materialize

# A long document takes one extra slot in a block for every multiple of this many shingles.
SHINGLES_PER_SLOT = 2048
# Buckets of at most this many slots are partitioned by their leader (minimum doc_id).
SMALL_BUCKET_SIZE = 16


def get_bucket_members(sketches: DataFrame, block_size: int) -> DataFrame:
    """Return one row per document and band, excluding singleton buckets, with the bucket's number of ``blocks``."""
    slots = (1 + floor(col("n_shingles") / SHINGLES_PER_SLOT)).alias("places")
    entries = sketches.select(
        "doc_id", slots, posexplode("bands").alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"),
        when(F.sum("places") <= SMALL_BUCKET_SIZE, F.min("doc_id")).alias("leader"),
        _count_blocks(F.sum("places"), block_size).alias("blocks"),
    )
    candidate_buckets = materialize(buckets.filter("size > 1"), "bucket-sizes")
    entries = prefilter(entries, candidate_buckets, "bucket")
    return salted_join(
        entries,
        candidate_buckets.drop("size"),
        candidate_buckets.select("bucket", "size"),
        "doc_id",
    )


def random_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to two random tiles so a bucket's tiles overlap. A single-block bucket has just one tile.

    Near-duplicates collide in many bands under the same leader. Those tiles share a partition key (``home``), so copies
    of a document's sketch and text are adjacent in the shuffle and compress to almost nothing.
    """
    block_ids = array_distinct(
        array(*(_assign_block(col("blocks"), seed) for seed in (1, 2)))
    )
    tile_cols = {
        "tile": xxhash64("bucket", "block"),
        "side": lit(0),
        "component_id": col("doc_id"),
    }
    tiled = members.withColumn("block", explode(block_ids)).withColumns(tile_cols)
    return tiled.withColumn("home", coalesce("leader", "tile"))


def prune_by_unique_shingles(
    members: DataFrame, texts: DataFrame, scheme: LshScheme
) -> DataFrame:
    """Drop members with too many unique shingles (found in no other member) to reach the similarity threshold.

    Unique shingles add to the union but never the intersection. The Jaccard upper bound assumes that a member shares
    all its other shingles with the bucket member that has the fewest unique ones.
    """

    def shingle_batch(batch: list[bytes]) -> Iterator[tuple]:
        return (
            (hash_shingles(text, scheme.shingle_width).view("i8"),) for text in batch
        )

    doc_ids = members.select("doc_id").distinct()
    member_texts = (
        prefilter(texts, doc_ids, "doc_id")
        .join(doc_ids, "doc_id")
        .withColumn("version", xxhash64("text"))
    )
    shingle_sets = map_texts(member_texts, shingle_batch, "shingles ARRAY<BIGINT>")
    # Append a sentinel shingle to each text so that texts with no unique shingles still appear in the counts.
    shingle_col = explode(
        array_append("shingles", xxhash64("doc_id", "version"))
    ).alias("shingle")
    doc_cols = ["doc_id", "version", "size"]
    by_shingle = (
        shingle_sets.withColumn("size", size("shingles").cast("long"))
        .select(*doc_cols, shingle_col)
        .groupBy("shingle")
    )
    by_shingle = by_shingle.agg(
        count("*").alias("holders"), *(F.min(name).alias(name) for name in doc_cols)
    )
    by_text = (
        by_shingle.filter("holders = 1")
        .groupBy(*doc_cols)
        .agg((count("*") - 1).alias("private"))
    )
    by_document = by_text.groupBy("doc_id").agg(
        F.min("private").alias("private"),
        F.max(col("size") - col("private")).alias("shared"),
    )

    member_stats = materialize(members.join(by_document, "doc_id"), "private-shingles")
    bucket_stats = member_stats.groupBy("bucket").agg(
        count("*").alias("size"), F.min("private").alias("fewest")
    )
    joined = salted_join(
        member_stats, bucket_stats.drop("size"), bucket_stats.drop("fewest"), "doc_id"
    )
    return joined.filter(
        scheme.links(col("shared"), expr("shared + private + fewest"))
    ).select(members.columns)


def remaining_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build a tile per pair of blocks in a bucket, skipping pairs within the largest component (the first blocks)."""
    component_sizes = members.groupBy("bucket", "component_id").agg(
        F.sum("places").alias("places")
    )
    main_blocks = _count_blocks(F.max("places"), block_size)
    layout = component_sizes.groupBy("bucket").agg(
        max_by("component_id", struct("places", "component_id")).alias("main"),
        F.sum("places").alias("size"),
        main_blocks.alias("main_blocks"),
        (
            main_blocks + _count_blocks(F.sum("places") - F.max("places"), block_size)
        ).alias("blocks"),
    )
    layout = materialize(layout, "layout")
    with_layout = salted_join(
        members.drop("blocks"),
        layout.filter("blocks > main_blocks"),
        layout.select("bucket", "size"),
        "doc_id",
    )

    in_main = col("component_id") == col("main")
    main_blocks = col("main_blocks")
    num_blocks = col("blocks")
    block = when(in_main, _assign_block(main_blocks)).otherwise(
        main_blocks + _assign_block(num_blocks - main_blocks)
    )
    partner_blocks = sequence(when(in_main, main_blocks).otherwise(0), num_blocks - 1)
    paired = with_layout.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    side = signum(col("block") - col("partner")).cast("int")
    return paired.withColumns({"home": tile, "tile": tile, "side": side})


def _count_blocks(slots: Column, block_size: int) -> Column:
    return ceil(slots / block_size)


def _assign_block(num_blocks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("doc_id", "bucket", lit(seed)), num_blocks)
