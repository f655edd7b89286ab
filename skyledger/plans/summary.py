"""Per-city summary statistics, aggregated from the metrics table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    explode,
    isnotnull,
    lit,
    month,
    struct,
    when,
    year,
)

from skyledger.catalog import query
from skyledger.functions.rounding import hundredths
from skyledger.operators.prefilter import broadcast_if_small
from skyledger.plans.metrics import read_metrics
from skyledger.plans.staging import is_dry, is_observed

TRAILING_DAYS = 30

_LATEST_DAY_COLUMNS = {
    "latest_temp_mean": "temperature_mean",
    "latest_temp_ma_7d": "temp_ma_7d",
    "latest_temp_anomaly": "temp_anomaly",
    "latest_temp_anomaly_label": "temp_anomaly_label",
    "current_dry_spell_days": "dry_spell_length_days",
}

_TRAILING_AGGREGATES = {
    "avg_temp_30d": (avg, "temperature_mean"),
    "max_temp_30d": (F.max, "temperature_max"),
    "min_temp_30d": (F.min, "temperature_min"),
    "total_rain_30d_mm": (F.sum, "precipitation_mm"),
    "dry_days_30d": (F.sum, "is_dry_day"),
    "longest_dry_spell_30d": (F.max, "dry_spell_length_days"),
}

_OUTLOOK_AGGREGATES = {
    "forecast_avg_temp": (avg, "temperature_mean"),
    "forecast_max_temp": (F.max, "temperature_max"),
    "forecast_total_rain_mm": (F.sum, "precipitation_mm"),
}

_ROUNDED_COLUMNS = (
    "avg_temp_30d",
    "total_rain_30d_mm",
    "forecast_avg_temp",
    "forecast_total_rain_mm",
)


def build_summary(metrics: DataFrame) -> DataFrame:
    """Summarise each city's latest observed day, the 30 calendar days ending on it, and all its forecasts.

    Cities with no observations are omitted. The window and the conditional aggregation share the same partitioning,
    so this takes a single pass with no joins.
    """
    return _aggregate_summary(
        metrics.withColumn(
            "latest_observed_date",
            _latest_observed_date().over(Window.partitionBy("city")),
        )
    )


def build_summary_from_files(metrics: DataFrame) -> DataFrame:
    """Like ``build_summary``, but scan file-backed metrics twice to avoid shuffling them by city."""
    latest_dates = metrics.groupBy(col("city").alias("of_city")).agg(
        _latest_observed_date().alias("latest_observed_date")
    )
    return _aggregate_summary(
        metrics.join(
            broadcast_if_small(latest_dates), col("city").eqNullSafe(col("of_city"))
        )
    )


def _latest_observed_date() -> Column:
    return F.max(when(is_observed(), col("weather_date")))


def _aggregate_summary(metrics: DataFrame) -> DataFrame:
    date = col("weather_date")
    latest_date = col("latest_observed_date")
    in_trailing_window = is_observed() & (datediff(latest_date, date) < TRAILING_DAYS)
    filtered = metrics.filter(
        latest_date.isNotNull() & (in_trailing_window | col("is_forecast"))
    )
    summary = filtered.groupBy("city").agg(
        F.max(latest_date).alias("latest_observed_date"),
        *_conditional_aggregates(
            {name: (F.max, column) for name, column in _LATEST_DAY_COLUMNS.items()},
            date == latest_date,
        ),
        *_conditional_aggregates(_TRAILING_AGGREGATES, in_trailing_window),
        *_conditional_aggregates(_OUTLOOK_AGGREGATES, col("is_forecast")),
    )
    return _round_columns(summary)


def build_outlook(metrics: DataFrame) -> DataFrame:
    """Aggregate forecast days into one outlook row per city."""
    hottest_day = F.min(
        when(
            isnotnull("temperature_max"),
            struct(-col("temperature_max"), "weather_date"),
        )
    )
    outlook = (
        metrics.filter("is_forecast")
        .groupBy("city")
        .agg(
            count("*").alias("forecast_days"),
            F.min("weather_date").alias("first_date"),
            F.max("weather_date").alias("last_date"),
            avg("temperature_mean").alias("forecast_avg_temp"),
            F.sum("precipitation_mm").alias("forecast_total_rain_mm"),
            F.max("temperature_max").alias("forecast_max_temp"),
            hottest_day["weather_date"].alias("hottest_date"),
            F.min(when(~is_dry(), col("weather_date"))).alias("first_wet_date"),
            F.max("dry_spell_length_days").alias("longest_dry_spell"),
        )
    )
    return _round_columns(outlook)


def build_month_end_summaries(metrics: DataFrame) -> DataFrame:
    """Summarise observed metrics as of each city's last observed day of every month."""
    date = col("weather_date")
    by_month = Window.partitionBy("city").orderBy("month")
    # A trailing window ending in early March can reach January, so a day can contribute to its month and the next two.
    month_ends = [
        F.max(date).over(by_month.rangeBetween(offset, offset)) for offset in range(3)
    ]
    last_day_aggs = {
        name: (F.max, name)
        for name in ("temp_anomaly", "temp_anomaly_label", "dry_spell_length_days")
    }
    summaries = (
        metrics.filter(is_observed())
        .withColumn("month", 12 * year(date) + month(date))
        .withColumn("month_ends", array(*month_ends))
        .withColumn("as_of_date", explode("month_ends"))
        .filter(datediff("as_of_date", date) < TRAILING_DAYS)
        .groupBy("city", "as_of_date")
        .agg(
            *_conditional_aggregates(last_day_aggs, date == col("as_of_date")),
            *_conditional_aggregates(_TRAILING_AGGREGATES, lit(True)),
        )
    )
    return _round_columns(summaries)


def _conditional_aggregates(agg_specs: dict, condition: Column) -> list[Column]:
    return [
        agg_func(when(condition, col(column))).alias(name)
        for name, (agg_func, column) in agg_specs.items()
    ]


def _round_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: hundredths(name) for name in _ROUNDED_COLUMNS if name in df.columns}
    )


@query
def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's forecast outlook, including cities with no observations and therefore no summary."""
    return build_outlook(read_metrics(spark, data_dir))


@query
def summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each city's month-end summaries, used to show trends on the summary tiles."""
    return build_month_end_summaries(read_metrics(spark, data_dir))
