"""Long-term climate datasets per city: normals, record-breaking days and a gap-filled daily series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    isnotnull,
    lead,
    lit,
    map_from_entries,
    month,
    pmod,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from skyledger.catalog import query
from skyledger.functions.dates import DAYS_IN_LEAP_YEAR, calendar_day
from skyledger.functions.rounding import hundredths
from skyledger.plans.metrics import build_metrics, city_date_window
from skyledger.plans.staging import is_observed, read_series
from skyledger.schemas import DAY_KEY

# Maps each record kind to its measure column and sign: 1 for a record high, -1 for a record low.
RECORD_KINDS = {
    "heat": ("temperature_max", 1),
    "cold": ("temperature_min", -1),
    "rain": ("precipitation_mm", 1),
    "wind": ("wind_speed_max_kmh", 1),
}


def build_normals(
    staging: DataFrame, radius_days: int = 7, min_samples: int = 20
) -> DataFrame:
    """Compute normals per city and calendar day from observations within ``radius_days`` of it, across all years.

    If ``staging`` is already partitioned by city, as ``clean_series`` output is, the aggregation needs no shuffle.
    """
    target_day = pmod(col("own_day") + col("shift") - 1, lit(DAYS_IN_LEAP_YEAR)) + 1
    return (
        staging.filter(is_observed())
        .withColumn("own_day", calendar_day("weather_date"))
        .withColumn("shift", explode(sequence(lit(-radius_days), lit(radius_days))))
        .groupBy("city", target_day.alias("calendar_day"))
        .agg(
            count("*").alias("sample_days"),
            hundredths(avg("temperature_mean")).alias("normal_temp"),
            hundredths(stddev_samp("temperature_mean")).alias("temp_stddev"),
            hundredths(avg("precipitation_mm")).alias("normal_rain_mm"),
        )
        .filter(col("sample_days") >= min_samples)
    )


def compare_with_normals(metrics: DataFrame, normals: DataFrame) -> DataFrame:
    """Compute each day's departure from the city's normal, or null if there is no normal."""
    departure = col("temperature_mean") - col("normal_temp")
    # Pack each city's normals (at most 366) into one row, so inputs partitioned by city join without a shuffle.
    entry = struct(
        "calendar_day", struct("normal_temp", "temp_stddev", "normal_rain_mm")
    )
    normals_by_day = map_from_entries(
        collect_list(when(isnotnull("calendar_day"), entry))
    )
    city_normals = normals.groupBy("city").agg(normals_by_day.alias("normals"))
    return (
        metrics.join(city_normals.hint("merge"), "city", "left")
        .withColumn("normal", try_element_at("normals", calendar_day("weather_date")))
        .select(*metrics.columns, "normal.*")
        .select(
            *DAY_KEY,
            "is_forecast",
            "temperature_mean",
            "temp_anomaly",
            "normal_temp",
            hundredths(departure).alias("temp_departure"),
            hundredths(try_divide(departure, "temp_stddev")).alias("departure_zscore"),
            hundredths(col("precipitation_mm") - col("normal_rain_mm")).alias(
                "rain_departure_mm"
            ),
        )
    )


def find_records(staging: DataFrame, min_samples: int = 30) -> DataFrame:
    """Find observed days that break a city's calendar-month record, given at least ``min_samples`` prior values."""
    observed = staging.filter(is_observed()).withColumn("month", month("weather_date"))
    prior_rows = (
        Window.partitionBy("city", "month")
        .orderBy("weather_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    prior_stats, records = {}, []
    for kind, (measure, sign) in RECORD_KINDS.items():
        value = col(measure)
        previous_record = col(f"{kind}_holder")
        candidate = struct(
            -sign * value, col("weather_date").alias("date"), value.alias("value")
        )
        prior_stats[f"{kind}_holder"] = F.min(when(value.isNotNull(), candidate)).over(
            prior_rows
        )
        prior_stats[f"{kind}_rivals"] = count(value).over(prior_rows)
        record = struct(
            lit(kind).alias("kind"),
            value.alias("value"),
            previous_record["value"].alias("previous_record"),
            previous_record["date"].alias("previous_date"),
        )
        is_record = (col(f"{kind}_rivals") >= min_samples) & (
            sign * value > sign * previous_record["value"]
        )
        records.append(when(is_record, record))
    return (
        observed.withColumns(prior_stats)
        .select(*DAY_KEY, explode(array(*records)).alias("record"))
        .filter(isnotnull("record"))
        .select(*DAY_KEY, "record.*")
    )


def interpolate_gaps(staging: DataFrame, max_gap: int = 7) -> DataFrame:
    """Return one row per city and date, linearly interpolating gaps up to ``max_gap`` days. Longer gaps stay null."""
    mean = col("temperature_mean")
    step = col("step")
    span = col("span")
    days_to_next = datediff(
        lead("weather_date").over(city_date_window()), "weather_date"
    )
    date_spine = staging.withColumns(
        {
            "span": coalesce(days_to_next, lit(1)),
            "next_mean": lead(mean).over(city_date_window()),
        }
    ).withColumn("step", explode(sequence(lit(0), span - 1)))

    is_original = step == 0
    is_short_gap = span - 1 <= max_gap
    filled_mean = when(is_original, mean).when(
        is_short_gap, mean + (col("next_mean") - mean) * step / span
    )
    return date_spine.select(
        "city",
        date_add("weather_date", step).alias("weather_date"),
        hundredths(filled_mean).alias("temperature_mean"),
        when(is_original, "given")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
        .alias("origin"),
    )


@query
def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's long-term temperature and rainfall normals for every day of the year."""
    return build_normals(read_series(spark, data_dir))


@query
def departure_from_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's departure from the city's long-term normal alongside its 30-day anomaly."""
    # Spark would infer this filter on only one side of the join, so the two sides could not reuse the cleaning stage.
    staging = read_series(spark, data_dir).filter(isnotnull("city"))
    return compare_with_normals(build_metrics(staging), build_normals(staging))


@query
def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days that broke a city's monthly heat, cold, rain or wind record."""
    return find_records(read_series(spark, data_dir))


@query
def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily temperature series per city with no missing dates."""
    return interpolate_gaps(read_series(spark, data_dir))
