"""Incrementally refresh data marts from a stream of loads.

Loads must arrive complete and in order, one or more per micro-batch. A single stream merges them into the raw table and
then runs the ``followers``: callbacks that each refresh their own downstream table from the raw table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, date_add, trunc

from skyledger.catalog import query
from skyledger.functions.dates import utc_now
from skyledger.functions.rounding import hundredths
from skyledger.jobs.cycle import Follower
from skyledger.jobs.ledger import load_no
from skyledger.jobs.load import merge_loads, create_seeded_warehouse
from skyledger.jobs.refresh import backlog, refresh, refresh_metrics
from skyledger.jobs.warehouse import Warehouse
from skyledger.plans.metrics import MUCH_COOLER, MUCH_WARMER
from skyledger.plans.staging import clean, is_dry
from skyledger.sources.inputs import stream_input
from skyledger.sources.table import Table, get_partition_ids
from skyledger.streaming.runner import LoadBatch, run_load_stream

ANOMALY_WATCH = """
    city STRING, weather_date DATE, temperature_mean DOUBLE,
    temp_anomaly DOUBLE, temp_anomaly_zscore DOUBLE, temp_anomaly_label STRING"""

WEEKLY_TOTALS = """
    city STRING, week_start DATE, day_count BIGINT, forecast_days BIGINT, dry_days BIGINT,
    avg_temp DOUBLE, total_rain_mm DOUBLE"""

_WEEK_KEY = ["city", "week_start"]


def follow_loads(
    warehouse: Warehouse,
    loads: DataFrame,
    *followers: Follower,
    every: str | None = None,
) -> None:
    """Merge each micro-batch of loads into the raw table, then run the ``followers`` callbacks in order."""

    def process_loads(batch: LoadBatch) -> None:
        merge_loads(warehouse.raw, batch.rows)
        for refresh_fn in followers:
            refresh_fn(warehouse, batch.last)

    run_load_stream(loads, process_loads, warehouse.checkpoint("loads"), every)


def anomaly_watch(warehouse: Warehouse) -> Table:
    return warehouse.derived("anomaly_watch", ANOMALY_WATCH, "weather_date")


def refresh_anomaly_watch(warehouse: Warehouse, at: datetime) -> None:
    """Refresh the table of forecast days much warmer or cooler than normal, removing days that no longer qualify."""
    raw = warehouse.raw.current()
    anomaly_table = anomaly_watch(warehouse)
    refresh_metrics(warehouse, raw, at)
    if pending := backlog(anomaly_table, raw):
        is_extreme = col("is_forecast") & col("temp_anomaly_label").isin(
            MUCH_WARMER, MUCH_COOLER
        )
        anomalies_df = warehouse.metrics.read(pending.reach).filter(is_extreme)
        anomaly_table.replace(
            anomalies_df, pending.reach, load_no=load_no(raw), refreshed_at=at
        )


def weekly_totals(warehouse: Warehouse) -> Table:
    return warehouse.derived("weekly_totals", WEEKLY_TOTALS, "week_start")


def refresh_weekly_totals(warehouse: Warehouse, at: datetime) -> None:
    """Recompute the totals for each city and week that contains a changed day. Weeks are never finalized."""
    raw = warehouse.raw.current()
    weekly_table = weekly_totals(warehouse)
    if not (pending := backlog(weekly_table, raw)):
        return
    if pending.changes is None:
        partition_ids = None
        totals_df = _aggregate_weekly(raw.read())
    else:
        changed_weeks = _with_week_start(pending.changes).select(*_WEEK_KEY).distinct()
        partition_ids = get_partition_ids(
            changed_weeks, "week_start", date_add("week_start", 6)
        )
        updated_df = _aggregate_weekly(raw.read(partition_ids)).join(
            changed_weeks, _WEEK_KEY, "left_semi"
        )
        totals_df = (
            weekly_table.read(partition_ids)
            .join(changed_weeks, _WEEK_KEY, "left_anti")
            .unionByName(updated_df)
        )
    weekly_table.replace(
        totals_df, partition_ids, load_no=load_no(raw), refreshed_at=at
    )


def _with_week_start(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumn("week_start", trunc("weather_date", "week"))


def _aggregate_weekly(raw_df: DataFrame) -> DataFrame:
    return (
        _with_week_start(clean(raw_df))
        .groupBy(*_WEEK_KEY)
        .agg(
            count("*").alias("day_count"),
            count_if("is_forecast").alias("forecast_days"),
            count_if(is_dry()).alias("dry_days"),
            hundredths(avg("temperature_mean")).alias("avg_temp"),
            hundredths(F.sum("precipitation_mm")).alias("total_rain_mm"),
        )
    )


def _stream_input_to_mart(
    warehouse: Warehouse, data_dir: str, refresh_fn: Follower
) -> Warehouse:
    follow_loads(
        warehouse, stream_input(warehouse.spark, data_dir, "weather_loads"), refresh_fn
    )
    # This final refresh is a no-op unless the stream delivered no loads.
    refresh_fn(warehouse, utc_now())
    return warehouse


@query
def stream_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts, checks and history as loads arrive, then return the city summary."""
    return _stream_input_to_mart(
        create_seeded_warehouse(spark, data_dir), data_dir, refresh
    ).summary.read()


@query
def stream_anomaly_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast days that are much warmer or much cooler than normal after the last load."""
    return anomaly_watch(
        _stream_input_to_mart(
            create_seeded_warehouse(spark, data_dir), data_dir, refresh_anomaly_watch
        )
    ).read()


@query
def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly temperature and rainfall per city from a stream in which later loads revise earlier days."""
    return weekly_totals(
        _stream_input_to_mart(
            Warehouse.temporary(spark), data_dir, refresh_weekly_totals
        )
    ).read()
