"""Skew-resistant many-to-many join for workloads where most requests share a join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from skyledger.operators.prefilter import MAX_BROADCAST_KEYS

REQUESTS_PER_SHARD = 64
MAX_SHARDS = 4096


def sharded_range_join(
    requests: DataFrame,
    series: DataFrame,
    key: str,
    between: tuple[str, str, str] | None = None,
) -> DataFrame:
    """Join ``requests`` to ``series`` on ``key``, with an optional range condition.

    ``between`` names a column of ``series`` and the two columns of ``requests`` holding its inclusive lower and upper
    bounds. A null bound means unbounded.

    The cost of this join is dominated by its output size, which adaptive query execution ignores when detecting skew.
    Each key's requests are therefore salted into shards in proportion to their count, and only that key's ``series``
    rows within the overall requested range are replicated to each shard.
    """
    num_shards = least(ceil(count("*") / REQUESTS_PER_SHARD), lit(MAX_SHARDS)).alias(
        "_shards"
    )
    range_aggs = []
    in_key_range = lit(True)
    in_request_range = lit(True)
    if between:
        value_col, low_col, high_col = between
        range_aggs = [
            _null_if_unbounded(low_col, F.min(low_col)).alias("_low"),
            _null_if_unbounded(high_col, F.max(high_col)).alias("_high"),
        ]
        in_key_range = _within_bounds(value_col, "_low", "_high")
        in_request_range = _within_bounds(value_col, low_col, high_col)
    key_stats = requests.groupBy(key).agg(num_shards, *range_aggs)

    salted = requests.join(key_stats, key).select(
        *requests.columns, pmod(xxhash64(*requests.columns), "_shards").alias("_shard")
    )
    shard_ids = explode(sequence(lit(0), col("_shards") - 1))
    replicated = (
        series.join(key_stats, key)
        .filter(in_key_range)
        .select(*series.columns, shard_ids.alias("_shard"))
    )
    # Force a sort-merge join: a broadcast join would leave all replicated rows in the task that produced them.
    return (
        salted.join(replicated.hint("merge"), [key, "_shard"])
        .filter(in_request_range)
        .drop("_shard")
    )


def prefilter_by_range(
    series: DataFrame, requests: DataFrame, key: str, between: tuple[str, str, str]
) -> DataFrame:
    """Filter ``series`` to a superset of the rows that ``sharded_range_join`` would match, without shuffling it.

    Each key's hash is broadcast with its overall requested range. With more than ``MAX_BROADCAST_KEYS`` keys,
    ``series`` is returned unfiltered.
    """
    value_col, low_col, high_col = between
    range_aggs = _null_if_unbounded(low_col, F.min(low_col)).alias(
        "_low"
    ), _null_if_unbounded(high_col, F.max(high_col)).alias("_high")
    key_ranges = requests.groupBy(xxhash64(key).alias("_wanted")).agg(*range_aggs)
    if key_ranges.count() > MAX_BROADCAST_KEYS:
        return series
    join_condition = (xxhash64(key) == col("_wanted")) & _within_bounds(
        value_col, "_low", "_high"
    )
    return series.join(broadcast(key_ranges), join_condition, "left_semi")


def _null_if_unbounded(bound_col: str, bound_agg: Column) -> Column:
    return when(count(bound_col) == count("*"), bound_agg)


def _within_bounds(value_col: str, low_col: str, high_col: str) -> Column:
    return col(value_col).between(
        coalesce(low_col, value_col), coalesce(high_col, value_col)
    )
