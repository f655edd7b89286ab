"""Keyed upsert, with the semantics of SQL's ``MERGE``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

# A target key with roughly this many rows is hot. Hot keys are detected by sampling; a missed one affects performance,
# not correctness.
HOT_COPIES = 100_000
MAX_HOT_KEYS = 1000
_MIN_HOT_KEY_SAMPLES = 20

# Lets Spark join inputs that are co-partitioned on a subset of the join keys without reshuffling them.
SUBSET_KEY_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    observation: Observation | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Merge ``source_df``, which must have one row per key, into ``target_df``. Keys must not be null.

    Matched target rows are overwritten with all source values, including nulls. Unmatched source rows are inserted and
    nothing is deleted, so duplicate keys in the target are preserved. ``observation`` records the ``inserted`` count.

    A single full outer join shuffles each side once. Adaptive query execution cannot split skewed partitions of such a
    join, so a hot key's target rows are salted into shards and its source row is replicated to each.

    ``group`` is an expression over the keys, with only a few keys sharing each value. Rows in a group stay adjacent in
    the shuffle and the output, which improves compression. When passing it, run under ``SUBSET_KEY_JOIN_CONF``.
    """
    keys = list(keys)
    value_cols = [column for column in target_df.columns if column not in keys]
    existing = target_df.withColumn("_stored", lit(True))
    updates = source_df.select(*keys, struct(*value_cols).alias("_revision"))

    sample_counts = (
        target_df.select(*keys)
        .sample(min(1.0, _MIN_HOT_KEY_SAMPLES / HOT_COPIES), seed=0)
        .groupBy(*keys)
        .count()
    )
    hot_keys = (
        sample_counts.filter(col("count") >= _MIN_HOT_KEY_SAMPLES)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    if len(hot_keys):
        hot_keys_df = target_df.sparkSession.createDataFrame(
            hot_keys, sample_counts.schema
        )
        num_shards = ceil(col("count") / _MIN_HOT_KEY_SAMPLES).alias("_shards")
        joined = _sharded_join(
            existing, updates, hot_keys_df.select(*keys, num_shards), group
        )
    else:
        joined = _full_join(existing, updates, keys, group)

    if observation is not None:
        joined = joined.observe(
            observation, count_if(isnull("_stored")).alias("inserted")
        )
    merge_exprs = {
        column: f"IF(_revision IS NULL, `{column}`, _revision.`{column}`) AS `{column}`"
        for column in value_cols
    }
    return joined.selectExpr(
        *(merge_exprs.get(column, f"`{column}`") for column in target_df.columns)
    )


def _full_join(
    existing: DataFrame,
    updates: DataFrame,
    keys: list[str],
    group: Column | None,
    *shard_cols: str,
) -> DataFrame:
    if group is None:
        return existing.join(updates, [*keys, *shard_cols], "full")
    existing, updates = (
        df.withColumn("_group", F.hash(group, *shard_cols)).repartition("_group")
        for df in (existing, updates)
    )
    return existing.join(updates, [*keys, *shard_cols, "_group"], "full")


def _sharded_join(
    existing: DataFrame,
    updates: DataFrame,
    hot_keys_df: DataFrame,
    group: Column | None,
) -> DataFrame:
    keys = hot_keys_df.columns[:-1]
    num_shards = coalesce("_shards", lit(1))
    shard_id = pmod(xxhash64(spark_partition_id(), *existing.columns), num_shards)
    existing, updates = (
        df.join(broadcast(hot_keys_df), keys, "left") for df in (existing, updates)
    )
    salted = existing.withColumn("_shard", shard_id).drop("_shards")
    replicated = updates.withColumn("_shard", explode(sequence(lit(0), num_shards - 1)))
    # A hot key always exists in the target, so a source row replicated to an empty shard must not become an insert.
    return _full_join(salted, replicated, keys, group, "_shard").filter(
        "_stored OR _shards IS NULL"
    )
