"""Queries over the log of staged loads: each load's contents and its effect on the raw table.

A load is the set of rows with the same ``arrived_at``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    grouping,
    isnotnull,
    isnull,
    lag,
    lead,
    size,
    sort_array,
    when,
    zeroifnull,
)

from skyledger.catalog import query
from skyledger.functions.geo import haversine_distance_m, is_valid_coordinate
from skyledger.operators.top_rows import max_row_per_key
from skyledger.plans.staging import DEDUP_ORDER
from skyledger.schemas import DAY_KEY, RAW, column_names
from skyledger.sources.inputs import read_input


def deduplicate_loads(loads: DataFrame) -> DataFrame:
    """Prepare each load for merging: drop rows with a null city and keep its latest row per city and date."""
    return max_row_per_key(
        loads.filter(isnotnull("city")), [*DAY_KEY, "arrived_at"], DEDUP_ORDER
    )


def net_effect(loads: DataFrame) -> DataFrame:
    """Compact loads into one batch equivalent to merging them in order, keeping each key's row from its latest load."""
    return max_row_per_key(
        loads.filter(isnotnull("city")), DAY_KEY, ["arrived_at", *DEDUP_ORDER]
    )


def count_load_rows(loads: DataFrame, load_key: str = "arrived_at") -> DataFrame:
    """Count the rows and dates in each load, per city and in total. The ``load_key`` column identifies the load."""
    return (
        loads.groupingSets([[load_key, "city"], [load_key]], load_key, "city")
        .agg(
            when(grouping("city") == 1, "load").otherwise("city").alias("grain"),
            count("*").alias("day_rows"),
            count_if("is_forecast").alias("forecast_rows"),
            count_distinct("weather_date").alias("distinct_dates"),
            F.min("weather_date").alias("first_date"),
            F.max("weather_date").alias("last_date"),
        )
        .select(
            load_key,
            "grain",
            "city",
            "day_rows",
            "forecast_rows",
            "distinct_dates",
            "first_date",
            "last_date",
        )
    )


def find_coverage_problems(loads: DataFrame, locations: DataFrame) -> DataFrame:
    """Find, per load, configured cities that are ``missing`` and loaded cities that are ``unlisted``.

    Avoids a cross join of cities and loads. The loads missed between two occurrences of a city are sliced from a
    sorted array of arrival times, which grows with the number of loads rather than the number of rows.
    """
    load_cities = (
        loads.groupBy("arrived_at", "city")
        .agg(count("*").alias("day_rows"))
        .dropna(subset="city")
    )
    arrival_times = loads.agg(sort_array(collect_set("arrived_at"))).scalar()
    # Each configured city gets a sentinel row with a null arrived_at, which sorts before the first load.
    configured_cities = locations.select("city").dropna().distinct()

    window = Window.partitionBy("city").orderBy(asc_nulls_first("arrived_at"))
    occurrences = load_cities.unionByName(
        configured_cities, allowMissingColumns=True
    ).withColumns(
        {
            "listed": first("arrived_at").over(window).isNull(),
            "previous": lag("arrived_at").over(window),
            "next": lead("arrived_at").over(window),
        }
    )
    gap_start_pos = zeroifnull(array_position("timetable", col("arrived_at"))) + 1
    next_pos = coalesce(array_position("timetable", col("next")), size("timetable") + 1)
    missed_loads = F.slice(
        "timetable", gap_start_pos.cast("int"), (next_pos - gap_start_pos).cast("int")
    )

    def when_listed(listed_value, unlisted_value):
        return when(col("listed"), listed_value).otherwise(unlisted_value)

    problems = occurrences.withColumn("timetable", arrival_times).select(
        explode(when_listed(missed_loads, array("arrived_at"))).alias("load"),
        "city",
        when_listed("missing", "unlisted").alias("problem"),
        when_listed(0, col("day_rows")).alias("day_rows"),
        when_listed(col("arrived_at"), col("previous")).alias("last_seen_at"),
    )
    return problems.withColumnRenamed("load", "arrived_at")


def count_nulls(loads: DataFrame) -> DataFrame:
    """Count the nulls in each raw column per load. The check fails for key columns that contain nulls."""
    null_counts = [count_if(isnull(name)).alias(name) for name in column_names(RAW)]
    is_required = col("column_name").isin(DAY_KEY)
    return (
        loads.groupBy("arrived_at")
        .agg(count("*").alias("row_count"), *null_counts)
        .unpivot(["arrived_at", "row_count"], None, "column_name", "null_rows")
        .select(
            "arrived_at",
            "column_name",
            "row_count",
            "null_rows",
            (col("null_rows") / col("row_count")).alias("null_share"),
            is_required.alias("required"),
            (~is_required | (col("null_rows") == 0)).alias("passed"),
        )
    )


def find_location_changes(loads: DataFrame, min_distance_m: int = 1000) -> DataFrame:
    """Find loads in which a city's coordinates are at least ``min_distance_m`` from those in its previous load."""
    valid_rows = loads.filter(
        isnotnull("city") & is_valid_coordinate(col("latitude"), col("longitude"))
    )
    sites = max_row_per_key(
        valid_rows, ["city", "arrived_at"], ["ingested_at", "latitude", "longitude"]
    )
    window = Window.partitionBy("city").orderBy("arrived_at")
    coord_cols = ["from_latitude", "from_longitude", "latitude", "longitude"]
    return (
        sites.withColumns(
            {
                f"from_{axis}": lag(axis).over(window)
                for axis in ("latitude", "longitude")
            }
        )
        .select(
            "city",
            "arrived_at",
            *coord_cols,
            haversine_distance_m(*map(col, coord_cols)).alias("distance_m"),
        )
        .filter(col("distance_m") >= min_distance_m)
    )


def read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "weather_loads")


@query
def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, forecasts and dates per load and city, with a total per load."""
    return count_load_rows(read_loads(spark, data_dir))


@query
def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report configured cities missing from a load, and loaded cities that are not configured."""
    return find_coverage_problems(
        read_loads(spark, data_dir), read_input(spark, data_dir, "locations")
    )


@query
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts per load and column."""
    return count_nulls(read_loads(spark, data_dir))


@query
def location_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cities whose coordinates changed between loads.

    History does not track coordinates, but a change mixes data from two sites in the same baseline.
    """
    return find_location_changes(read_loads(spark, data_dir))
