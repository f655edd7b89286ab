"""Duplicate detection and deduplication for tables that should have one row per entity and date."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    shiftright,
    unix_date,
    xxhash64,
    zeroifnull,
)

from skyledger.operators.sizing import ROWS_PER_TASK, estimate_task_count
from skyledger.operators.tenths import FixedPointCodec

MAX_HOT_KEYS = 1000


def partition_series(
    df: DataFrame,
    entity_col: str,
    date_col: str,
    deduplicate: Callable[[DataFrame], DataFrame],
    codec: FixedPointCodec | None = None,
    predicate: Column | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Repartition ``df`` by ``entity_col`` and deduplicate it. By default, the row count determines ``num_partitions``.

    ``deduplicate`` must keep one row per entity and date. It runs after the shuffle by entity, which all downstream
    windows and aggregations by entity reuse. Hot keys (large entities averaging over two rows per day) are also
    deduplicated before the shuffle. Rows are counted eagerly to detect them; a missed hot key affects performance, not
    correctness.

    ``codec`` packs its columns for the shuffle. ``predicate`` filters rows before they are deduplicated or shuffled.
    """
    total_rows = df.count()
    size = col("size")
    day = unix_date(date_col).cast("long")
    entity_stats = df.groupBy(entity_col).agg(
        count("*").alias("size"), (F.max(day) - F.min(day) + 1).alias("days")
    )
    is_large = size > min(total_rows // 100, ROWS_PER_TASK // 10)
    hot_keys = (
        entity_stats.filter(is_large & (size > 2 * zeroifnull("days")))
        .orderBy(size.desc())
        .limit(MAX_HOT_KEYS)
    )
    df = df if predicate is None else df.filter(predicate)
    if hot_key_hashes := [
        key_hash for (key_hash,) in hot_keys.select(xxhash64(entity_col)).collect()
    ]:
        is_hot_key = xxhash64(entity_col).isin(hot_key_hashes)
        df = df.filter(~is_hot_key).unionByName(deduplicate(df.filter(is_hot_key)))
    num_partitions = num_partitions or max(
        2, estimate_task_count(df.sparkSession, total_rows)
    )
    if codec is None:
        return deduplicate(df.repartition(num_partitions, entity_col))
    return deduplicate(
        codec.unpack(codec.pack(df).repartition(num_partitions, entity_col))
    )


def count_days(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return the ``row_count`` and a ``repeated`` flag for duplicate dates, per key and 64-day ``block``.

    Each block's dates are encoded as a 64-bit bitmap, so map tasks emit one row per block instead of one per day. Rows
    with a null date are grouped into a null block.
    """
    distinct_dates = bit_count(
        bit_or(expr(f"shiftleft(1L, ifnull(unix_date(`{date_col}`), 0) & 63)"))
    )
    blocks = df.groupBy(*keys, shiftright(unix_date(date_col), 6).alias("block"))
    return blocks.agg(
        count("*").alias("row_count"), (count("*") > distinct_dates).alias("repeated")
    )
