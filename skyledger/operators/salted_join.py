"""Salted join for tables skewed by a few hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SHARD = 128
MAX_HOT_KEYS = 4096


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key_counts: DataFrame,
    salt_col: str,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Inner- or left-join ``left`` to ``right``, salting hot keys to spread their rows across tasks.

    ``key_counts`` has one row per key: the join key columns, followed by the key's row count in ``left``. For up to
    ``MAX_HOT_KEYS`` of the most frequent keys, ``left`` rows are sharded by a hash of ``salt_col`` and the matching
    ``right`` rows are replicated to every shard. Only those keys are broadcast; any other key accounts for less than
    ``1 / MAX_HOT_KEYS`` of the rows.
    """
    *keys, count_col = key_counts.columns
    top_keys = (
        key_counts.filter(col(count_col) > ROWS_PER_SHARD)
        .orderBy(desc(count_col), *keys)
        .limit(MAX_HOT_KEYS)
    )
    required_shards = least(
        ceil(col(count_col) / ROWS_PER_SHARD), lit(4 * get_shuffle_partitions(left))
    )
    hot_keys = broadcast(top_keys.select(*keys, required_shards.alias("_shards")))

    num_shards = coalesce("_shards", lit(1))
    salted = left.join(hot_keys, keys, "left").withColumn(
        "_shard", pmod(xxhash64(salt_col), num_shards)
    )
    replicated = right.join(hot_keys, keys, "left").withColumn(
        "_shard", explode(sequence(lit(0), num_shards - 1))
    )
    return (
        salted.drop("_shards")
        .join(replicated.drop("_shards"), [*keys, *also_on, "_shard"], how)
        .drop("_shard")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
