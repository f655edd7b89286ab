"""Table-wide profiling with sketches that are merged map-side, so duplicate rows add no shuffle cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    expr,
    format_string,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    trunc,
)

from skyledger.catalog import query
from skyledger.plans.staging import is_observed, read_staging
from skyledger.sources.inputs import read_input

PERCENTILES = [5, 50, 95, 99]
PERCENTILE_MEASURES = ["temperature_mean", "precipitation_mm", "wind_speed_max_kmh"]

# Limits the relative rank error of each percentile to 0.1%.
_RANK_ACCURACY = 1000

# A frequent-items sketch of this size keeps each city's count error below 0.1% of the sketch's input rows.
_MAX_TRACKED_CITIES = 10_000
# Merge the map-side frequent-items sketches in this many groups first, so no single task has to read them all.
_MERGE_GROUPS = 512


def estimate_percentiles(staging: DataFrame) -> DataFrame:
    """Estimate monthly percentiles of each measure over the observed days of all cities."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    profiles = [
        struct(
            count(name).alias("count"),
            percentile_approx(name, quantiles, _RANK_ACCURACY).alias("values"),
        ).alias(name)
        for name in PERCENTILE_MEASURES
    ]
    return (
        staging.filter(is_observed())
        .groupBy(trunc("weather_date", "month").alias("month_start"))
        .agg(*profiles)
        .unpivot("month_start", PERCENTILE_MEASURES, "measure", "profile")
        .select("*", posexplode("profile.values").alias("index", "value"))
        .select(
            "month_start",
            "measure",
            get(lit(PERCENTILES), "index").alias("percentile"),
            col("profile.count").alias("value_count"),
            "value",
        )
    )


def count_coverage(raw: DataFrame) -> DataFrame:
    """Count rows, distinct cities and distinct city-days per month, per year and overall.

    Days are tracked in one bitmap per city and month, so counts are exact regardless of duplicates or merge order.
    """
    monthly = raw.groupBy("city", trunc("weather_date", "month").alias("month")).agg(
        count("*").alias("raw_rows"),
        bit_count(bit_or(expr("shiftleft(1L, day(weather_date))"))).alias("city_days"),
    )
    year, month = F.year("month"), F.month("month")
    periods = array(
        format_string("%04d-%02d", year, month), format_string("%04d", year), lit("all")
    )
    row_count = F.sum("raw_rows").alias("raw_rows")
    day_count = F.sum("city_days").alias("city_days")
    by_city = (
        monthly.repartition("city")
        .withColumn("period", explode(periods))
        .groupBy("city", "period")
    )
    return (
        by_city.agg(row_count, day_count)
        .groupBy("period")
        .agg(row_count, count("*").alias("cities"), day_count)
    )


def estimate_heavy_hitters(raw: DataFrame, min_share: float = 0.009) -> DataFrame:
    """Estimate which cities account for at least ``min_share`` of all rows, in one pass that shuffles only sketches.

    The default allows for sketch error, so no city with 1% of the rows is missed.
    """
    top_cities = expr(
        f"approx_top_k(city, {_MAX_TRACKED_CITIES}, {_MAX_TRACKED_CITIES})"
    )
    return (
        raw.select("city", (spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(top_cities.alias("heaviest"))
        .select(inline("heaviest").alias("city", "rows"))
        .groupBy("city")
        .agg(F.sum("rows").alias("estimated_rows"))
        .withColumn("total_rows", raw.agg(count("*")).scalar())
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )


@query
def approx_monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of temperature, rain and wind, for setting chart scales and alert thresholds."""
    return estimate_percentiles(read_staging(spark, data_dir))


@query
def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct cities and city-days in the raw table, without cleaning it."""
    return count_coverage(read_input(spark, data_dir, "weather_daily"))


@query
def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter cities in the raw table, such as those fed by a runaway poller."""
    return estimate_heavy_hitters(read_input(spark, data_dir, "weather_daily"))
