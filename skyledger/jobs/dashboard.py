"""Serve dashboard selections from the published metrics table, never from raw rows."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from skyledger.catalog import query
from skyledger.functions.dates import epoch_micros, utc_literal
from skyledger.jobs.cycle import cycle_through_loads
from skyledger.jobs.load import create_seeded_warehouse
from skyledger.jobs.refresh import refresh_metrics
from skyledger.jobs.warehouse import Warehouse
from skyledger.plans.dashboard import CHART_METRICS
from skyledger.plans.loads import read_loads
from skyledger.plans.selections import prefilter_selected_days, select_days
from skyledger.schemas import DAY_KEY, column_names
from skyledger.sources.inputs import read_input
from skyledger.sources.table import Manifest

SELECTION_RESULT_SCHEMA = """
    filter_id BIGINT, city STRING, weather_date DATE, published_at TIMESTAMP_NTZ, data_type STRING,
    temperature_mean DOUBLE, temp_ma_3d DOUBLE, temp_ma_7d DOUBLE, temp_ma_30d DOUBLE, temp_anomaly DOUBLE,
    rainfall_7d_mm DOUBLE, rainfall_30d_mm DOUBLE, dry_spell_length_days BIGINT"""

_CHART_COLUMNS = [*DAY_KEY, "data_type", *CHART_METRICS]


def read_metrics_slice(
    warehouse: Warehouse,
    cities: Sequence[str],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return chart metrics for the given cities and inclusive date range, pruning partitions by year."""
    metrics, start, end = (
        warehouse.metrics.current(),
        start or date.min,
        end or date.max,
    )
    metrics_df = metrics.read(
        partition
        for partition in metrics.parts
        if start.year <= partition // 10 <= end.year
    )
    in_range = col("weather_date").between(
        *(lit(str(bound)).cast("date") for bound in (start, end))
    )
    return metrics_df.filter(col("city").isin(*cities) & in_range).select(
        *_CHART_COLUMNS
    )


def query_selections(metrics: Manifest, filters: DataFrame) -> DataFrame:
    """Return chart metrics for every selection from a single version of the metrics table."""
    selected_days = select_days(
        prefilter_selected_days(metrics.read().select(*_CHART_COLUMNS), filters),
        filters,
    )
    published_at = lit(metrics.notes.get("published_at")).cast("timestamp_ntz")
    return selected_days.withColumn("published_at", published_at).select(
        *column_names(SELECTION_RESULT_SCHEMA)
    )


def query_selections_during_loads(
    warehouse: Warehouse, loads: DataFrame, filters: DataFrame
) -> DataFrame:
    """Publish metrics after every load and serve each selection from the table version as of its ``viewed_at``.

    Before a version is replaced, results for selections viewed while it was current are logged to ``dashboard_answers``.
    """
    results_log = warehouse.log("dashboard_answers", SELECTION_RESULT_SCHEMA)
    viewed_at = col("viewed_at")

    def get_filters_viewed_since(metrics: Manifest) -> DataFrame:
        published_at = lit(metrics.notes.get("published_at")).cast("timestamp_ntz")
        return filters.filter(coalesce(viewed_at >= published_at, lit(True)))

    def publish(_: Warehouse, publish_time: datetime) -> None:
        current_metrics = warehouse.metrics.current()
        pending_filters = get_filters_viewed_since(current_metrics).filter(
            viewed_at < utc_literal(publish_time)
        )
        results_log.append(
            query_selections(current_metrics, pending_filters),
            epoch_micros(publish_time),
        )
        refresh_metrics(warehouse, warehouse.raw.current(), publish_time)

    if not warehouse.metrics.current().number:
        refresh_metrics(warehouse, warehouse.raw.current())
    cycle_through_loads(warehouse, loads, publish)
    latest_metrics = warehouse.metrics.current()
    return results_log.read().union(
        query_selections(latest_metrics, get_filters_viewed_since(latest_metrics))
    )


@query
def dashboard_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the loads and return the point-in-time metrics shown for each dashboard selection."""
    filters = read_input(spark, data_dir, "dashboard_filters")
    return query_selections_during_loads(
        create_seeded_warehouse(spark, data_dir), read_loads(spark, data_dir), filters
    )
