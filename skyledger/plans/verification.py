"""Forecast verification: score forecasts against later observations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    first,
    isnotnull,
    isnull,
    sqrt,
    struct,
    try_divide,
    when,
)

from skyledger.catalog import query
from skyledger.functions.rounding import hundredths
from skyledger.operators.running_total import with_total_before
from skyledger.plans.history import TRACKED_COLUMNS, read_history
from skyledger.plans.staging import is_dry, is_observed
from skyledger.schemas import DAY_KEY
from skyledger.sources.scratch import materialize

MEASURES = [column for column in TRACKED_COLUMNS if column != "is_forecast"]


def lead_days(timestamp_column: str = "ingested_at") -> Column:
    """Return the forecast lead time in days, measured from the UTC date on which it was fetched."""
    return datediff("weather_date", col(timestamp_column).cast("date")).alias(
        "lead_days"
    )


def join_forecasts_to_actuals(history: DataFrame) -> DataFrame:
    """Return every forecast version with ``lead_days`` and ``truth`` (the day's current version, if observed)."""
    actuals = first(
        when(isnull("valid_to") & is_observed(), struct(*MEASURES)), ignorenulls=True
    )
    versions = history.select(
        "*", lead_days(), actuals.over(Window.partitionBy(*DAY_KEY)).alias("truth")
    )
    return versions.filter("is_forecast")


def get_verified_forecasts(history: DataFrame) -> DataFrame:
    return join_forecasts_to_actuals(history).filter(isnotnull("truth"))


def forecast_error(measure: str) -> Column:
    return col(measure) - col(f"truth.{measure}")


def score_by_lead_time(history: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error per lead time and measure."""
    errors = get_verified_forecasts(history).select(
        "lead_days", *[forecast_error(name).alias(name) for name in MEASURES]
    )
    error = col("error")
    return (
        errors.unpivot("lead_days", MEASURES, "measure", "error")
        .filter(error.isNotNull())
        .groupBy("lead_days", "measure")
        .agg(
            count("*").alias("pairs"),
            hundredths(avg(error)).alias("bias"),
            hundredths(avg(F.abs(error))).alias("mae"),
            hundredths(sqrt(avg(error * error))).alias("rmse"),
        )
    )


def score_rain_forecasts(history: DataFrame) -> DataFrame:
    """Compute the wet/dry contingency table, hit rate and false alarm ratio per lead time."""
    forecast_dry = is_dry()
    observed_dry = is_dry("truth.precipitation_mm")
    hits = col("hits")
    misses = col("misses")
    false_alarms = col("false_alarms")
    return (
        get_verified_forecasts(history)
        .groupBy("lead_days")
        .agg(
            count_if(~forecast_dry & ~observed_dry).alias("hits"),
            count_if(forecast_dry & ~observed_dry).alias("misses"),
            count_if(~forecast_dry & observed_dry).alias("false_alarms"),
            count_if(forecast_dry & observed_dry).alias("correct_dry"),
        )
        .withColumn("hit_rate", try_divide(hits, hits + misses))
        .withColumn("false_alarm_ratio", try_divide(false_alarms, hits + false_alarms))
    )


def score_cities(history: DataFrame) -> DataFrame:
    """Score each city's mean temperature forecasts and rank by descending mean absolute error; ties share a rank."""
    error = forecast_error("temperature_mean")
    worst_day = F.min(struct(-hundredths(F.abs(error)), "weather_date"))
    scores = (
        get_verified_forecasts(history)
        .groupBy("city")
        .agg(
            count("*").alias("pairs"),
            hundredths(avg(error)).alias("bias"),
            hundredths(avg(F.abs(error))).alias("mae"),
            hundredths(F.max(F.abs(error))).alias("worst_miss"),
            worst_day["weather_date"].alias("worst_date"),
        )
    )
    scores = materialize(scores, "city-scores")
    ranks = with_total_before(scores.groupBy("mae").count(), [desc("mae")], "count")
    return scores.join(ranks, "mae").select(
        *scores.columns, (col("total_before") + 1).alias("mae_rank")
    )


@query
def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report forecast error by lead time and measure."""
    return score_by_lead_time(read_history(spark, data_dir))


@query
def rain_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wet/dry forecast skill by lead time."""
    return score_rain_forecasts(read_history(spark, data_dir))


@query
def city_forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean temperature forecast error, worst first, and report each city's largest error."""
    return score_cities(read_history(spark, data_dir))
