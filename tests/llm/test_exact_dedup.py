"""Tests for exact deduplication."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import length, spark_partition_id

from skyledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
    without_white_space,
)
from tests.compare import row_multiset
from tests.llm.corpus import documents

LONG_TEXT = "long text " * 200_000
ROWS = [
    (7, "a b"),
    (3, "ab"),
    (9, "a\tb"),
    (None, "a\vb"),
    (1, None),
    (2, ""),
    (4, " \f\r\n"),
    (5, "a\xa0b"),
    (6, "AB"),
    (6, "AB"),
    (10, LONG_TEXT + "x"),
    (11, LONG_TEXT + "y"),
    (12, LONG_TEXT + "x"),
]
parametrize_hashes = pytest.mark.parametrize(
    "content_hash", [md5_bytes, length], ids=["md5", "colliding"]
)


@parametrize_hashes
def test_keeps_longest_duplicate_and_breaks_ties_by_id(spark, content_hash):
    result_df = find_exact_duplicates(
        documents(spark, ROWS), without_white_space, length, content_hash
    )
    assert row_multiset(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        [(7, 7, 4, True), (3, 7, 4, False), (9, 7, 4, False), (None, 7, 4, False)]
        + [(1, 4, 3, False), (2, 4, 3, False), (4, 4, 3, True)]
        + [(5, 5, 1, True), (6, 6, 2, True), (6, 6, 2, True)]
        + [(10, 10, 2, True), (11, 11, 1, True), (12, 10, 2, False)]
    )
    assert (
        result_df.filter("doc_id = 9").first().text_sha256 == sha256(b"ab").hexdigest()
    )


@parametrize_hashes
def test_drop_duplicates_keeps_one_row_per_text_with_all_columns(spark, content_hash):
    df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(
        df, without_white_space, length, content_hash
    )
    assert deduplicated_df.columns == df.columns
    assert row_multiset(deduplicated_df, "doc_id", "hash") == Counter(
        (doc_id, "own hash") for doc_id in (7, 4, 5, 6, 10, 11)
    )


def test_defaults_to_byte_equality_and_keeps_smallest_id(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(2, "a b"), (1, "a b"), (0, "ab")])
    )
    assert row_multiset(result_df, "doc_id", "keep_id") == Counter(
        [(2, 1), (1, 1), (0, 0)]
    )


def test_hot_key_is_spread_across_partitions_without_python_udfs(
    spark, without_coalescing, without_broadcasts
):
    df = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 10 = 0, string(id), 'again') AS text"
    )
    result_df = find_exact_duplicates(df)
    partition_sizes = row_multiset(
        result_df.withColumn("task", spark_partition_id()), "task"
    )
    assert partition_sizes.total() == 9000 and max(partition_sizes.values()) < 4500
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
