"""Maintain an SCD Type 2 history from a stream of loads and emit events for new versions.

Loads must arrive complete and in order. Every load creates its own versions, even when it shares a micro-batch, and no
data quality checks block it. The table is therefore separate from the validated history of the daily cycle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, when

from skyledger.catalog import query
from skyledger.functions.dates import utc_literal
from skyledger.functions.rounding import hundredths
from skyledger.jobs.warehouse import Warehouse
from skyledger.plans.history import (
    apply_loads_to_history,
    delta_from_previous,
    day_version_window,
    with_previous_version,
)
from skyledger.plans.staging import is_dry, is_observed
from skyledger.plans.verification import lead_days
from skyledger.schemas import HISTORY
from skyledger.sources.inputs import stream_input
from skyledger.sources.table import AppendOnlyLog, Table
from skyledger.streaming.runner import LoadBatch, run_load_stream

# Minimum change in the forecast mean temperature, in degrees Celsius, that raises an alert.
ALERT_CHANGE_THRESHOLD = 3.0


@dataclass(frozen=True)
class EventFeed:
    """An append-only event table. ``find`` filters a history to the matching versions and adds the event columns."""

    name: str
    schema: str
    find: Callable[[DataFrame], DataFrame]

    def table(self, warehouse: Warehouse) -> AppendOnlyLog:
        return warehouse.log(self.name, self.schema)


def load_history(warehouse: Warehouse) -> Table:
    return warehouse.derived("load_history", HISTORY, "weather_date")


def record_loads(
    warehouse: Warehouse, loads: DataFrame, *feeds: EventFeed, every: str | None = None
) -> None:
    """Merge each micro-batch of loads into the history and append events for the new versions to ``feeds``."""
    history = load_history(warehouse)

    def process_loads(batch: LoadBatch) -> None:
        updated_history = history.replace(
            apply_loads_to_history(history.read(batch.parts), batch.rows), batch.parts
        )
        is_new = col("valid_from") >= utc_literal(batch.first)
        for feed in feeds:
            feed.table(warehouse).append(
                feed.find(updated_history.read(batch.parts)).filter(is_new),
                batch.batch_id,
            )

    run_load_stream(loads, process_loads, warehouse.checkpoint("load_history"), every)


def find_sharp_revisions(history: DataFrame) -> DataFrame:
    """Return forecast revisions that change the mean by at least the alert threshold or flip between dry and wet."""
    was_dry = is_dry("previous.precipitation_mm")
    revisions = with_previous_version(history).filter(
        "is_forecast AND previous.is_forecast"
    )
    return revisions.withColumns(
        {
            "arrived_at": col("valid_from"),
            "mean_change": delta_from_previous("temperature_mean"),
            "rain_flip": when(was_dry & ~is_dry(), "to_wet").when(
                ~was_dry & is_dry(), "to_dry"
            ),
        }
    ).filter((F.abs("mean_change") >= ALERT_CHANGE_THRESHOLD) | isnotnull("rain_flip"))


def find_first_observations(history: DataFrame) -> DataFrame:
    """Return each day's first observed version, if it replaced a forecast, along with the forecast error."""
    running_count = count_if(is_observed()).over(
        day_version_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = (
        with_previous_version(history)
        .withColumn("observations", running_count)
        .filter("observations = 1")
    )
    forecast_mean = col("previous.temperature_mean")
    observed_mean = col("temperature_mean")
    return candidates.filter(is_observed() & col("previous.is_forecast")).withColumns(
        {
            "observed_at": col("valid_from"),
            "lead_days": lead_days("previous.ingested_at"),
            "forecast_mean": forecast_mean,
            "observed_mean": observed_mean,
            "error": hundredths(forecast_mean - observed_mean),
        }
    )


REVISION_ALERTS = EventFeed(
    "revision_alerts",
    "city STRING, weather_date DATE, arrived_at TIMESTAMP_NTZ, mean_change DOUBLE, rain_flip STRING",
    find_sharp_revisions,
)

FORECAST_SCORES = EventFeed(
    "forecast_scores",
    """weather_id STRING, observed_at TIMESTAMP_NTZ, lead_days INT,
    forecast_mean DOUBLE, observed_mean DOUBLE, error DOUBLE""",
    find_first_observations,
)


def _stream_input_to_history(
    spark: SparkSession, data_dir: str, *feeds: EventFeed
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    record_loads(warehouse, stream_input(spark, data_dir, "weather_loads"), *feeds)
    return warehouse


@query
def stream_forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full revision history built from the stream of loads."""
    return load_history(_stream_input_to_history(spark, data_dir)).read()


@query
def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts for forecasts that changed by at least 3 degrees or flipped between dry and wet."""
    return REVISION_ALERTS.table(
        _stream_input_to_history(spark, data_dir, REVISION_ALERTS)
    ).read()


@query
def stream_forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the forecast that was current when each day's first observation arrived."""
    return FORECAST_SCORES.table(
        _stream_input_to_history(spark, data_dir, FORECAST_SCORES)
    ).read()
