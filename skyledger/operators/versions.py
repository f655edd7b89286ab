"""SCD Type 2 history: one row per version of a key, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

The operators take *snapshot rows*: the state of a key as of ``valid_from``, with at most one row per key and timestamp.
These can come from a full snapshot, a log of many loads or a micro-batch, and are converted to versions with a single
shuffle on the key. A key has at most one row per load in that shuffle, so there are no hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)


def build_initial_versions(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Initialise history from a snapshot with one row per key. Needs no change detection, and so no shuffle."""
    return _with_scd_columns(snapshot, keys, lit(None).cast("timestamp_ntz"))


def build_history(
    snapshots: DataFrame, keys: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Open a version at a key's first snapshot and whenever a tracked column differs from the previous snapshot.

    Comparisons are null-safe. Untracked columns keep the values from the row that opened the version.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")
    return _build_versions(
        snapshots.withColumn("_opens", _differs_from_previous(tracked, window)), keys
    )


def extend_history(
    history: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Merge newer snapshots into ``history`` using the same rules as ``build_history``.

    Keys absent from ``snapshots`` stay open. Rows that are not newer than the key's open version are ignored, so
    the merge is idempotent.
    """
    current = get_open_versions(history).select(
        *snapshots.columns, col("valid_from").alias("_standing_since")
    )
    combined = current.unionByName(snapshots, allowMissingColumns=True)

    window = Window.partitionBy(*keys).orderBy(
        "valid_from", asc_nulls_first("_standing_since")
    )
    open_from = F.max("_standing_since").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_newer = coalesce(col("valid_from") > open_from, lit(True))
    flagged = combined.withColumn(
        "_opens",
        isnotnull("_standing_since")
        | (is_newer & _differs_from_previous(tracked, window)),
    )
    return history.filter(isnotnull("valid_to")).unionByName(
        _build_versions(flagged.drop("_standing_since"), keys)
    )


def get_open_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.filter(isnull("valid_to"))


def get_history_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the history at ``as_of``, dropping later versions and reopening the versions they closed."""
    valid_to_as_of = when(col("valid_to") <= as_of, col("valid_to"))
    return history.filter(col("valid_from") <= as_of).withColumn(
        "valid_to", valid_to_as_of
    )


def is_valid_at(as_of: Column) -> Column:
    """Return a predicate matching the version valid at ``as_of``, or the current version if ``as_of`` is null."""
    is_open = isnull("valid_to")
    is_effective = (col("valid_from") <= as_of) & (is_open | (col("valid_to") > as_of))
    return when(as_of.isNull(), is_open).otherwise(is_effective)


def _differs_from_previous(tracked: Sequence[str], window: WindowSpec) -> Column:
    values = struct(*tracked)
    return ~values.eqNullSafe(lag(values).over(window))


def _build_versions(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    return _with_scd_columns(
        flagged.filter("_opens").drop("_opens"), keys, next_valid_from
    )


def _with_scd_columns(
    versions: DataFrame, keys: Sequence[str], valid_to: Column
) -> DataFrame:
    surrogate_key = concat_ws(
        "|", *[col(column).cast("string") for column in (*keys, "valid_from")]
    )
    data_columns = [column for column in versions.columns if column != "valid_from"]
    return versions.select(
        *data_columns,
        surrogate_key.alias("scd_id"),
        col("valid_from").alias("updated_at"),
        "valid_from",
        valid_to.alias("valid_to"),
    )
