"""Data quality audits of the raw table: the effects of cleaning, and issues that the declared checks miss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    floor,
    get,
    isnull,
    lead,
    map_from_entries,
    max_by,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from skyledger.catalog import query
from skyledger.functions.dates import seconds_between
from skyledger.functions.rounding import hundredths
from skyledger.operators.runs import with_run_id
from skyledger.operators.spread_join import sharded_range_join
from skyledger.plans.locations import nearest_cities
from skyledger.plans.metrics import city_date_window
from skyledger.plans.staging import (
    clean,
    is_dry,
    is_observed,
    is_usable,
    latest_usable_row,
    read_series,
)
from skyledger.schemas import DAY_KEY
from skyledger.sources.inputs import read_input
from skyledger.sources.scratch import materialize
from skyledger.sources.service import Horizon


def find_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Find duplicate (city, date) keys. A key is ``ambiguous`` if distinct rows share its latest ingestion time."""
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    per_load = distinct_rows.groupBy(*DAY_KEY, "ingested_at").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("variants")
    )
    latest_distinct_count = coalesce(
        max_by("variants", "ingested_at"), F.sum("variants")
    )
    return (
        per_load.groupBy(*DAY_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("variants").alias("distinct_rows"),
            F.max("ingested_at").alias("latest_ingested_at"),
            (latest_distinct_count > 1).alias("ambiguous"),
        )
        .filter("row_count > 1")
    )


def audit_cleaning(raw: DataFrame) -> DataFrame:
    """Count, per city, the raw rows that cleaning drops, supersedes and keeps, and the values it imputes."""
    per_day = raw.groupBy(*DAY_KEY).agg(
        F.count("*").alias("rows"),
        count_if(is_usable()).alias("usable"),
        latest_usable_row().alias("kept"),
    )
    return per_day.groupBy("city").agg(
        F.sum("rows").alias("raw_rows"),
        (F.sum("rows") - F.sum("usable")).alias("unusable_rows"),
        (F.sum("usable") - F.count("kept")).alias("superseded_rows"),
        F.count("kept").alias("clean_rows"),
        count_if(isnull("kept")).alias("lost_dates"),
        (F.count("kept") - F.count("kept.temperature_mean")).alias("imputed_means"),
        (F.count("kept") - F.count("kept.precipitation_sum")).alias("zero_filled_rain"),
    )


def audit_freshness(
    raw: DataFrame, locations: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """Report each loaded or configured city's lag behind the latest load and its number of overdue forecasts."""
    per_day = raw.groupBy(*DAY_KEY).agg(
        F.max("ingested_at").alias("ingested_at"),
        latest_usable_row()["is_forecast"].alias("is_forecast"),
    )
    is_overdue = col("is_forecast") & (col("weather_date") < col("now").cast("date"))
    cities = (
        per_day.unionByName(locations.select("city").dropna(), allowMissingColumns=True)
        .withColumn("now", _latest_load_time(raw))
        .groupBy("city")
        .agg(
            F.max("ingested_at").alias("last_ingested_at"),
            floor(seconds_between(F.max("ingested_at"), F.max("now")) / 3600)
            .cast("long")
            .alias("age_hours"),
            count_if(is_overdue).alias("overdue_forecasts"),
        )
    )
    status = (
        when(isnull("age_hours"), "never")
        .when(col("age_hours") > max_age_hours, "stale")
        .otherwise("fresh")
    )
    return cities.select(
        "city",
        "last_ingested_at",
        "age_hours",
        status.alias("status"),
        "overdue_forecasts",
    )


def plan_refetch(
    raw: DataFrame, locations: DataFrame, lookback_days: int = Horizon.past_days
) -> DataFrame:
    """Compute the ``past_days`` each configured city needs to backfill missing observations in the lookback window."""
    today = _latest_load_time(raw).cast("date")
    in_lookback = col("weather_date").between(
        date_sub(today, lookback_days), date_sub(today, 1)
    )
    observed = clean(raw.filter(in_lookback)).filter(is_observed())
    observed_dates = observed.groupBy("city").agg(
        collect_list("weather_date").alias("settled")
    )

    expected_dates = sequence(date_sub("today", lookback_days), date_sub("today", 1))
    return (
        locations.select("city")
        .dropna()
        .distinct()
        .join(observed_dates, "city", "left")
        .withColumn("today", today)
        .withColumn(
            "unsettled",
            coalesce(array_except(expected_dates, "settled"), expected_dates),
        )
        .filter(array_size("unsettled") > 0)
        .select(
            "city",
            array_size("unsettled").cast("long").alias("unsettled_days"),
            array_min("unsettled").alias("first_unsettled_date"),
            datediff("today", array_min("unsettled")).alias("past_days"),
        )
    )


def _latest_load_time(raw: DataFrame) -> Column:
    return raw.agg(F.max("ingested_at")).scalar()


def find_date_gaps(staging: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between consecutive rows of each city."""
    gaps = staging.select(
        "city",
        date_add("weather_date", 1).alias("gap_start"),
        date_sub(lead("weather_date").over(city_date_window()), 1).alias("gap_end"),
        (is_dry() & lead(is_dry()).over(city_date_window())).alias("inside_dry_spell"),
    )
    missing_days = (datediff("gap_end", "gap_start") + 1).alias("missing_days")
    return gaps.filter("gap_start <= gap_end").select(
        "city", "gap_start", "gap_end", missing_days, "inside_dry_spell"
    )


def find_stuck_readings(staging: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of consecutive observed days on which a city's max, min and mean temperatures do not change."""
    run_keys = ["city", "temperature_max", "temperature_min", "temperature_mean"]
    return (
        with_run_id(staging.filter(is_observed()), run_keys, "weather_date")
        .groupBy(*run_keys, "run")
        .agg(
            F.min("weather_date").alias("start_date"),
            F.max("weather_date").alias("end_date"),
            F.count("*").alias("run_days"),
        )
        .filter(col("run_days") >= min_days)
        .select("city", "start_date", "end_date", "run_days", "temperature_mean")
    )


def find_outliers(
    staging: DataFrame, neighbours: DataFrame, min_difference: float = 10.0
) -> DataFrame:
    """Find observed mean temperatures at least ``min_difference`` from the same-day median of two or more neighbours.

    Readings are packed into one map per city and month before the join, which keeps the join and its shuffle small.
    """
    month = trunc("weather_date", "month").alias("month")
    readings = map_from_entries(
        collect_list(struct("weather_date", "temperature_mean"))
    ).alias("readings")
    observed = staging.filter(is_observed()).withColumnRenamed("city", "source")
    monthly_readings = (
        observed.repartition("source").groupBy("source", month).agg(readings)
    )

    # Include each city as its own source alongside its neighbours, so the daily rows are scanned only once.
    sources = neighbours.select(
        "city", explode(array("city", "neighbour")).alias("source")
    ).distinct()
    is_same_city = col("source") == col("city")
    grouped_readings = (
        sharded_range_join(
            materialize(sources, "neighbours"), monthly_readings, "source"
        )
        .groupBy("city", "month")
        .agg(
            first(when(is_same_city, col("readings")), ignorenulls=True).alias("own"),
            collect_list(when(~is_same_city, col("readings"))).alias("nearby"),
        )
    )
    daily = grouped_readings.select(
        "city", "nearby", explode("own").alias("weather_date", "temperature_mean")
    )
    neighbour_means = sort_array(
        array_compact(transform("nearby", lambda temps: temps[col("weather_date")]))
    )
    count, means = col("neighbours"), col("means")
    median = (
        get(means, shiftright(count - 1, 1)) + get(means, shiftright(count, 1))
    ) / 2
    return (
        # Exploding a one-element array blocks pushdown of the filter below, which would repeat the map lookups.
        daily.withColumn("means", explode(array(neighbour_means)))
        .withColumn("neighbours", array_size(means))
        .select(
            *DAY_KEY,
            "temperature_mean",
            count,
            hundredths(median).alias("neighbour_median"),
            hundredths(col("temperature_mean") - median).alias("difference"),
        )
        .filter((count >= 2) & (F.abs("difference") >= min_difference))
    )


@query
def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that violate the raw table's uniqueness constraint, separating exact duplicates from conflicts."""
    return find_duplicate_keys(read_input(spark, data_dir, "weather_daily"))


@query
def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and cleaned row counts per city."""
    return audit_cleaning(read_input(spark, data_dir, "weather_daily"))


@query
def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness per city to identify cities that have stopped loading."""
    return audit_freshness(
        read_input(spark, data_dir, "weather_daily"),
        read_input(spark, data_dir, "locations"),
    )


@query
def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest lookback that backfills each configured city's missing or unconfirmed days."""
    return plan_refetch(
        read_input(spark, data_dir, "weather_daily"),
        read_input(spark, data_dir, "locations"),
    )


@query
def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing dates, which silently extend row-based windows and dry spells."""
    return find_date_gaps(read_series(spark, data_dir))


@query
def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feeds that repeat the same readings, which flattens the anomaly baseline."""
    return find_stuck_readings(read_series(spark, data_dir))


@query
def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings that are inconsistent with nearby cities, indicating data errors rather than real weather."""
    return find_outliers(read_series(spark, data_dir), nearest_cities(spark, data_dir))
