"""Track current dry spells from a stream of raw rows that may be late, revised or out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from skyledger.catalog import query
from skyledger.functions.dates import part_of
from skyledger.jobs.warehouse import Warehouse
from skyledger.plans.staging import (
    compact_raw,
    is_dry,
    is_observed,
    is_usable,
    standardise,
)
from skyledger.schemas import RAW
from skyledger.sources.inputs import stream_input
from skyledger.sources.table import Table, get_partition_ids
from skyledger.streaming.runner import run_stream

DRY_SPELLS = """
    city STRING, latest_observed_date DATE, last_wet_date DATE, current_dry_spell_days BIGINT, spell_start_date DATE"""

_PARTITION_TAILS = "city STRING, part INT, weather_date DATE, is_forecast BOOLEAN, precipitation_mm DOUBLE"


def watch_dry_spells(
    warehouse: Warehouse, raw_rows: DataFrame, every: str | None = None
) -> Table:
    """Maintain a table of each city's current dry spell.

    A revision can turn the last wet day dry and extend a spell arbitrarily far back, so the deduplicated row for every
    day is stored. Only the tail of each partition (the rows from its last wet day onward) can affect the current spell,
    so the tails are stored as well and a micro-batch reads only the affected partitions.
    """
    daily_table = warehouse.derived("dry_spell_days", RAW, "weather_date")
    tails_table = warehouse.derived("dry_spell_tails", _PARTITION_TAILS)
    spells_table = warehouse.derived("dry_spells", DRY_SPELLS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        valid_df = batch_df.filter(is_usable())
        partition_ids = get_partition_ids(valid_df, "weather_date")
        merged_df = daily_table.replace(
            compact_raw(daily_table.read(partition_ids).unionByName(valid_df)),
            partition_ids,
        ).read(partition_ids)
        unchanged_tails = tails_table.read().filter(~col("part").isin(*partition_ids))
        updated_tails = _get_partition_tails(standardise(merged_df)).select(
            *unchanged_tails.columns
        )
        spells_table.replace(
            find_current_spells(
                tails_table.replace(unchanged_tails.union(updated_tails)).read()
            )
        )

    run_stream(raw_rows, process_batch, warehouse.checkpoint("dry_spells"), every)
    return spells_table


def find_current_spells(daily_df: DataFrame) -> DataFrame:
    """Count each city's cleaned daily rows after its last wet day, up to its latest observed date.

    Cities without an observed day are omitted.
    """
    date = col("weather_date")
    in_spell = coalesce(date > col("last_wet_date"), lit(True))
    return (
        _with_spell_bounds(daily_df, "city")
        .filter(date <= col("latest_observed_date"))
        .groupBy("city", "latest_observed_date", "last_wet_date")
        .agg(
            count_if(in_spell).alias("current_dry_spell_days"),
            F.min(when(in_spell, date)).alias("spell_start_date"),
        )
    )


def _get_partition_tails(daily_df: DataFrame) -> DataFrame:
    with_bounds = _with_spell_bounds(
        daily_df.withColumn("part", part_of("weather_date")), "city", "part"
    )
    return with_bounds.filter("last_wet_date IS NULL OR weather_date >= last_wet_date")


def _with_spell_bounds(daily_df: DataFrame, *group_cols: str) -> DataFrame:
    """Add each group's latest observed date and the last wet date on or before it."""
    date = col("weather_date")
    window = Window.partitionBy(*group_cols)
    has_rained = ~is_dry() & (date <= coalesce("latest_observed_date", date))
    with_latest_date = daily_df.withColumn(
        "latest_observed_date", F.max(when(is_observed(), date)).over(window)
    )
    return with_latest_date.withColumn(
        "last_wet_date", F.max(when(has_rained, date)).over(window)
    )


@query
def stream_dry_spell_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's current dry spell after streaming all raw rows."""
    return watch_dry_spells(
        Warehouse.temporary(spark), stream_input(spark, data_dir, "weather_daily")
    ).read()
