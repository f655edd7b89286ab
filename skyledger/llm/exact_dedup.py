"""Exact deduplication by 128-bit content hash, with a byte comparison to resolve collisions. Runs entirely in the JVM.

Duplicates are aggregated map-side, so even a heavily duplicated text is shuffled only once per task.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    md5,
    min_by,
    replace,
    sha2,
    struct,
    unhex,
)

from skyledger.llm.columns import doc_id, sanitize_text
from skyledger.operators.salted_join import salted_join
from skyledger.sources.scratch import materialize

TextTransform = Callable[[Column], Column]

WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def md5_bytes(content: Column) -> Column:
    return unhex(md5(content))


def find_exact_duplicates(
    documents: DataFrame,
    normalize: TextTransform | None = None,
    prefer: TextTransform | None = None,
    content_hash: TextTransform = md5_bytes,
) -> DataFrame:
    """Group identical texts and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    Texts are compared byte for byte after ``normalize``, and the digest covers the normalized bytes. Each group keeps
    the row whose original text has the highest ``prefer`` score, with ties broken by the smallest id.

    Null texts are treated as empty, and all empty texts form one group. Null ids sort last in ties. Duplicate rows are
    each counted and get the same result. Texts are never truncated. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    keyed = _add_dedup_keys(documents, normalize, prefer, content_hash)
    groups = materialize(_group_duplicates(keyed).drop("content"), "copies")
    sizes = groups.select("hash", "group_size")
    hash_counts = groups.groupBy("hash").agg(
        count("*").alias("texts"), F.sum("group_size").alias("rows")
    )
    collisions = materialize(
        hash_counts.filter("texts > 1").drop("texts"), "collisions"
    )

    # A hash without collisions identifies its group, so join on the hash alone to avoid shuffling the text again.
    collision_free = groups.join(collisions, "hash", "left_anti")
    members = salted_join(
        keyed.drop("content"),
        collision_free,
        sizes.join(collisions, "hash", "left_anti"),
        "rank",
    )
    if not collisions.isEmpty():
        colliding_rows = salted_join(
            keyed, collisions.select("hash"), collisions, "rank"
        )
        colliding_groups = _group_duplicates(colliding_rows).withColumnRenamed(
            "content", "group_content"
        )
        resolved = salted_join(
            colliding_rows, colliding_groups, collisions, "rank"
        ).filter("content = group_content")
        members = members.unionByName(resolved.select(members.columns))

    is_kept = col("rank") == col("best")
    return members.select(
        "rank.doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    normalize: TextTransform | None = None,
    prefer: TextTransform | None = None,
    content_hash: TextTransform = md5_bytes,
) -> DataFrame:
    """Deduplicate documents in a single shuffle, keeping one row per group with all its columns.

    Uses the same rules as ``find_exact_duplicates``. Fully identical rows are also reduced to one.
    """
    keyed = _add_dedup_keys(
        documents, normalize, prefer, content_hash, struct("*").alias("row")
    )
    return (
        keyed.groupBy("hash", "content")
        .agg(min_by("row", "rank").alias("row"))
        .select("row.*")
    )


def _add_dedup_keys(
    documents: DataFrame,
    normalize: TextTransform | None,
    prefer: TextTransform | None,
    content_hash: TextTransform,
    *extra_cols: Column
) -> DataFrame:
    text = sanitize_text()
    rank = struct(
        (-prefer(text) if prefer else lit(0)).alias("dislike"),
        doc_id().isNull().alias("nameless"),
        doc_id(),
    )
    content = (normalize(text) if normalize else text).cast("binary")
    projected = documents.select(
        content.alias("content"), rank.alias("rank"), *extra_cols
    )
    return projected.withColumn("hash", content_hash(col("content")))


def _group_duplicates(df: DataFrame) -> DataFrame:
    """Aggregate rows by content. The hash is the first sort key, so bytes are compared only when hashes match."""
    groups = df.groupBy("hash", "content").agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    return groups.withColumn("text_sha256", sha2("content", 256))
