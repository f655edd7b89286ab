"""Weather episodes: dry spells, heat waves, cold snaps and regional heat events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lead,
    max_by,
    monotonically_increasing_id,
    rank,
    struct,
    when,
)

from skyledger.catalog import query
from skyledger.operators.components import connected_components
from skyledger.operators.runs import with_run_id
from skyledger.operators.salted_join import salted_join
from skyledger.plans.locations import nearest_cities
from skyledger.plans.metrics import (
    MUCH_COOLER,
    MUCH_WARMER,
    city_date_window,
    read_metrics,
)
from skyledger.plans.staging import is_dry, is_observed, read_series
from skyledger.schemas import DAY_KEY
from skyledger.sources.scratch import materialize


def find_dry_spells(staging: DataFrame) -> DataFrame:
    """Find maximal runs of dry days and rank them by length within each city. Missing dates do not end a run."""
    wet_day_count = count_if(~is_dry()).over(
        city_date_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        staging.withColumns(
            {
                "spell": wet_day_count,
                "next_rain": lead("precipitation_mm").over(city_date_window()),
            }
        )
        .filter(is_dry())
        .groupBy("city", "spell")
        .agg(
            F.min("weather_date").alias("start_date"),
            F.max("weather_date").alias("end_date"),
            count("*").alias("dry_days"),
            count_if("is_forecast").alias("forecast_days"),
            max_by("next_rain", "weather_date").alias("ended_by_mm"),
        )
        .withColumn(
            "length_rank",
            rank().over(Window.partitionBy("city").orderBy(desc("dry_days"))),
        )
        .drop("spell")
    )


def find_anomaly_episodes(metrics: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive observed dates that were all much warmer, or all much cooler, than normal."""
    label = col("temp_anomaly_label")
    kind = when(label == MUCH_WARMER, "warm").when(label == MUCH_COOLER, "cold")
    extreme_days = (
        metrics.filter(is_observed()).withColumn("kind", kind).dropna(subset="kind")
    )
    peak = F.min(struct(-F.abs("temp_anomaly"), "weather_date", "temp_anomaly"))
    return (
        with_run_id(extreme_days, ["city", "kind"], "weather_date")
        .groupBy("city", "kind", "run")
        .agg(
            F.min("weather_date").alias("start_date"),
            F.max("weather_date").alias("end_date"),
            count("*").alias("episode_days"),
            peak["temp_anomaly"].alias("peak_anomaly"),
            peak["weather_date"].alias("peak_date"),
        )
        .filter(col("episode_days") >= min_days)
        .select(
            "city",
            "start_date",
            "end_date",
            "kind",
            "episode_days",
            "peak_anomaly",
            "peak_date",
        )
    )


def track_warm_events(metrics: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Group observed days that were much warmer than normal into events using connected components.

    Days are connected if they are consecutive in one city or share a date in neighbouring cities. A window function
    groups the consecutive days first, so the graph has only one node per warm run of a city.
    """
    warm = metrics.filter(
        is_observed() & (col("temp_anomaly_label") == MUCH_WARMER)
    ).select(*DAY_KEY, "temp_anomaly")
    with_ids = with_run_id(warm, ["city"], "weather_date").withColumn(
        "node", monotonically_increasing_id()
    )
    days = materialize(
        with_ids.withColumn(
            "node", F.min("node").over(Window.partitionBy("city", "run"))
        ),
        "warm-days",
    )

    targets = days.select(
        col("city").alias("neighbour"), "weather_date", col("node").alias("b")
    )
    neighbours = materialize(neighbours.select("city", "neighbour"), "neighbours")
    sources = days.withColumnRenamed("node", "a").join(neighbours, "city")
    by_target = neighbours.groupBy("neighbour")
    edges = salted_join(
        sources, targets, by_target.count(), "city", also_on=["weather_date"]
    )

    origin = F.min(struct("weather_date", "city"))
    isolated_node = when(isnull("component"), col("node")).alias("unlinked")
    return (
        days.join(connected_components(edges), "node", "left")
        .groupBy("component", isolated_node)
        .agg(
            origin["weather_date"].alias("start_date"),
            origin["city"].alias("first_city"),
            F.max("weather_date").alias("end_date"),
            count_distinct("city").alias("cities"),
            count("*").alias("city_days"),
            F.max("temp_anomaly").alias("peak_anomaly"),
        )
        .drop("component", "unlinked")
    )


@query
def dry_spell_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dry spell with its start, end and length, and the rainfall that ended it."""
    return find_dry_spells(read_series(spark, data_dir))


@query
def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List heat waves and cold snaps lasting at least three days."""
    return find_anomaly_episodes(read_metrics(spark, data_dir))


@query
def warm_event_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """List regional heat events with their date range, city count and peak anomaly."""
    return track_warm_events(
        read_metrics(spark, data_dir), nearest_cities(spark, data_dir)
    )
