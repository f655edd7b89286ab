"""Datasets for the dashboard's charts and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    when,
)

from skyledger.catalog import query
from skyledger.functions.rounding import hundredths
from skyledger.operators.top_rows import top_n_per_key
from skyledger.plans.metrics import (
    COOLER,
    MUCH_COOLER,
    MUCH_WARMER,
    NEAR_NORMAL,
    WARMER,
    build_metrics,
    read_metrics,
)
from skyledger.plans.selections import prefilter_selected_cities, select_days
from skyledger.plans.staging import clean, is_dry, is_observed, read_series
from skyledger.schemas import DAY_KEY
from skyledger.sources.inputs import read_input

CHART_METRICS = [
    "temperature_mean",
    "temp_ma_3d",
    "temp_ma_7d",
    "temp_ma_30d",
    "temp_anomaly",
    "rainfall_7d_mm",
    "rainfall_30d_mm",
    "dry_spell_length_days",
]

GRAINS = ("week", "month", "year")

MIN_CORRELATION_DAYS = 3


def chart_series(metrics: DataFrame, filters: DataFrame) -> DataFrame:
    """Unpivot the chart metrics to one row per selection, city, date and metric, dropping null values."""
    chart_data = metrics.select(
        *DAY_KEY, "data_type", *[col(name).cast("double") for name in CHART_METRICS]
    )
    return (
        select_days(chart_data, filters)
        .unpivot(["filter_id", *DAY_KEY, "data_type"], CHART_METRICS, "metric", "value")
        .filter(isnotnull("value"))
        .select("filter_id", *DAY_KEY, "metric", "data_type", "value")
    )


def compare_cities(metrics: DataFrame, filters: DataFrame) -> DataFrame:
    """Compare each pair of cities in a selection over their shared dates.

    The output is pairwise, so the self-join is required. Joining on selection and date distributes a large selection
    across many tasks, and the pairs are partially aggregated before the next shuffle.
    """
    projected = metrics.select(
        *DAY_KEY, "temperature_mean", "precipitation_mm", "is_dry_day", "temp_anomaly"
    )
    selected = select_days(projected, filters)
    pairs = (
        selected.alias("a")
        .join(selected.alias("b"), ["filter_id", "weather_date"])
        .filter("a.city < b.city")
    )

    both_not_null = isnotnull("a.temp_anomaly") & isnotnull("b.temp_anomaly")
    x = when(both_not_null, col("a.temp_anomaly"))
    y = when(both_not_null, col("b.temp_anomaly"))
    can_correlate = (
        (count(x) >= MIN_CORRELATION_DAYS)
        & (F.min(x) < F.max(x))
        & (F.min(y) < F.max(y))
    )
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return pairs.groupBy(
        "filter_id", col("a.city").alias("city_a"), col("b.city").alias("city_b")
    ).agg(
        count("*").alias("shared_days"),
        hundredths(avg(col("a.temperature_mean") - col("b.temperature_mean"))).alias(
            "avg_temp_diff"
        ),
        hundredths(F.sum(col("a.precipitation_mm") - col("b.precipitation_mm"))).alias(
            "rain_diff_mm"
        ),
        F.sum("a.is_dry_day").alias("dry_days_a"),
        F.sum("b.is_dry_day").alias("dry_days_b"),
        when(can_correlate, hundredths(correlation)).alias("anomaly_correlation"),
    )


def roll_up_periods(staging: DataFrame) -> DataFrame:
    """Aggregate each city's observed days by week, month and year. Weeks start on Monday."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            trunc("weather_date", grain).alias("period_start"),
        )
        for grain in GRAINS
    ]
    return (
        staging.filter(is_observed())
        # If the input is partitioned by city, all three grains are aggregated without a shuffle.
        .select("*", inline(array(*periods)))
        .groupBy("city", "grain", "period_start")
        .agg(
            count("*").alias("observed_days"),
            hundredths(avg("temperature_mean")).alias("avg_temp"),
            F.max("temperature_max").alias("max_temp"),
            F.min("temperature_min").alias("min_temp"),
            hundredths(F.sum("precipitation_mm")).alias("total_rain_mm"),
            count_if(is_dry()).alias("dry_days"),
        )
    )


def roll_up_regions(metrics: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate city metrics by region and date. Cities without a region are grouped under a null region."""
    city_regions = locations.select("city", "region_name").dropna().distinct()
    return (
        metrics.join(city_regions, "city", "left")
        .groupBy("region_name", "weather_date")
        .agg(
            count("*").alias("cities"),
            count_if("is_forecast").alias("forecast_cities"),
            F.sum("is_dry_day").alias("dry_cities"),
            hundredths(avg("temperature_mean")).alias("avg_temp"),
            hundredths(avg("precipitation_mm")).alias("avg_rain_mm"),
            hundredths(avg("temp_anomaly")).alias("avg_anomaly"),
            F.max("dry_spell_length_days").alias("longest_dry_spell"),
        )
    )


def count_labels(metrics: DataFrame) -> DataFrame:
    """Count the observed days with each anomaly label, per city and month."""
    labels = {
        "much_warmer": MUCH_WARMER,
        "warmer": WARMER,
        "near_normal": NEAR_NORMAL,
        "cooler": COOLER,
        "much_cooler": MUCH_COOLER,
        "unlabelled": None,
    }
    counts = [
        count_if(col("temp_anomaly_label").eqNullSafe(label)).alias(name)
        for name, label in labels.items()
    ]
    month_start = trunc("weather_date", "month").alias("month_start")
    return metrics.filter(is_observed()).groupBy("city", month_start).agg(*counts)


def rank_anomalies(metrics: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the ``top_n`` cities with the most positive and the most negative observed z-scores on each date."""
    score = col("temp_anomaly_zscore")
    tagged = metrics.filter(is_observed() & (score != 0)).withColumn(
        "side", when(score > 0, "warm").otherwise("cold")
    )
    return top_n_per_key(
        tagged, ["weather_date", "side"], [F.abs(score).desc(), "city"], top_n
    ).select(
        "weather_date",
        "side",
        "place",
        "city",
        "temperature_mean",
        "temp_anomaly",
        score,
    )


def _read_selected_metrics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the selected cities' metrics and the filters. Dates are filtered later, after the window functions."""
    filters = read_input(spark, data_dir, "dashboard_filters").drop("viewed_at")
    return (
        build_metrics(
            clean(
                prefilter_selected_cities(
                    read_input(spark, data_dir, "weather_daily"), filters
                )
            )
        ),
        filters,
    )


@query
def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart data for each dashboard selection."""
    return chart_series(*_read_selected_metrics(spark, data_dir))


@query
def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city comparison table for each dashboard selection."""
    return compare_cities(*_read_selected_metrics(spark, data_dir))


@query
def period_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, monthly and yearly aggregates for long-range charts."""
    return roll_up_periods(read_series(spark, data_dir))


@query
def region_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily weather and anomalies by region."""
    return roll_up_regions(
        read_metrics(spark, data_dir), read_input(spark, data_dir, "locations")
    )


@query
def anomaly_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of the five anomaly labels per city and month."""
    return count_labels(read_metrics(spark, data_dir))


@query
def anomaly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most unusually warm and the ten most unusually cold cities for each date."""
    return rank_anomalies(read_metrics(spark, data_dir))
