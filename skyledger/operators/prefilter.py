"""Broadcast prefiltering to drop unneeded keys before a table's first shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

MAX_BROADCAST_KEYS = 2_000_000


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, one-row-per-key table if it has at most ``MAX_BROADCAST_KEYS`` rows."""
    return (
        broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_KEYS else lookup_df
    )


def prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` to rows whose ``key`` is in ``keys_df``. The caller's join must remove any false positives.

    The distinct keys are counted, and broadcast as 8-byte hashes if there are at most ``MAX_BROADCAST_KEYS``. Otherwise
    ``df`` is returned unfiltered, since shuffling on a potentially skewed key would cost more than it saves.
    """
    key_hashes = keys_df.select(xxhash64(key).alias("_wanted")).distinct()
    if key_hashes.count() > MAX_BROADCAST_KEYS:
        return df
    return df.join(broadcast(key_hashes), xxhash64(key) == col("_wanted"), "left_semi")
