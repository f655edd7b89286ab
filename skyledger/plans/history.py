"""SCD Type 2 history per city and date, and the queries built on it.

Each load overwrites existing rows with the same key. The history preserves how a forecast was revised and when it was
replaced by an observation.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from skyledger.catalog import query
from skyledger.functions.dates import utc_literal
from skyledger.functions.rounding import hundredths
from skyledger.operators.versions import (
    build_history,
    extend_history,
    build_initial_versions,
    get_open_versions,
    is_valid_at,
)
from skyledger.plans.loads import deduplicate_loads, read_loads
from skyledger.plans.selections import prefilter_selected_cities, select_days
from skyledger.plans.staging import is_usable, standardise, weather_id
from skyledger.schemas import DAY_KEY, STAGING, column_names
from skyledger.sources.inputs import read_input

# A change in any of these columns opens a new version. Load time is excluded because it changes with every load.
TRACKED_COLUMNS = [
    "temperature_max",
    "temperature_min",
    "temperature_mean",
    "precipitation_mm",
    "wind_speed_max_kmh",
    "is_forecast",
]


def day_version_window() -> WindowSpec:
    return Window.partitionBy(*DAY_KEY).orderBy("valid_from")


def replay_loads(loads: DataFrame) -> DataFrame:
    """Build the history from all loads at once, as if a snapshot had been taken after each load."""
    return build_history(_loads_to_snapshots(loads), DAY_KEY, TRACKED_COLUMNS)


def apply_loads_to_history(history: DataFrame, loads: DataFrame) -> DataFrame:
    """Merge new loads into ``history``, versioning each load's changes separately."""
    return extend_history(history, _loads_to_snapshots(loads), DAY_KEY, TRACKED_COLUMNS)


def apply_snapshot(
    history: DataFrame | None, staging: DataFrame, snapshot_time: datetime
) -> DataFrame:
    """Merge a snapshot of ``staging`` at ``snapshot_time`` into ``history``, initialising the history if it is None."""
    snapshot = staging.withColumn("valid_from", utc_literal(snapshot_time))
    if history is None:
        return build_initial_versions(snapshot, DAY_KEY)
    # Drop weather_id and recompute it afterwards to keep it out of the shuffle.
    versions = extend_history(
        history.drop("weather_id"),
        snapshot.drop("weather_id"),
        DAY_KEY,
        TRACKED_COLUMNS,
    )
    return versions.select(weather_id(), "*")


def _loads_to_snapshots(loads: DataFrame) -> DataFrame:
    return standardise(
        deduplicate_loads(loads).filter(is_usable()),
        col("arrived_at").alias("valid_from"),
    )


def with_previous_version(history: DataFrame) -> DataFrame:
    """Add a ``previous`` struct with the prior version's tracked values and load time, or null for a first version."""
    return history.withColumn(
        "previous",
        lag(struct(*TRACKED_COLUMNS, "ingested_at")).over(day_version_window()),
    )


def delta_from_previous(column: str) -> Column:
    """Return the rounded difference between ``column`` and its value in the ``previous`` struct."""
    return hundredths(col(column) - col(f"previous.{column}"))


def _has_changed(*columns: str) -> Column:
    previous_values = struct(*[f"previous.{column}" for column in columns])
    return isnotnull("previous") & (struct(*columns) != previous_values)


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current version for each city and date, with the total version count in ``versions``."""
    numbered = history.withColumn(
        "versions", row_number().over(day_version_window()).cast("long")
    )
    return get_open_versions(numbered).select(
        *column_names(STAGING), "valid_from", "versions"
    )


def get_versions_as_viewed(history: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the versions valid at each dashboard selection's ``viewed_at``, or the current ones if it is null."""
    output_columns = ["weather_id", *DAY_KEY, *TRACKED_COLUMNS, "valid_from"]
    selected = select_days(history.select(*output_columns, "valid_to"), filters)
    return selected.filter(is_valid_at(col("viewed_at"))).select(
        "filter_id", *output_columns
    )


def build_revision_log(history: DataFrame) -> DataFrame:
    """Return each version with its changes from the previous version."""
    changed_columns = concat_ws(
        ",", *[when(_has_changed(column), column) for column in TRACKED_COLUMNS]
    )
    return with_previous_version(history).select(
        "weather_id",
        row_number().over(day_version_window()).alias("version_no"),
        "valid_from",
        "is_forecast",
        "temperature_mean",
        "precipitation_mm",
        delta_from_previous("temperature_mean").alias("mean_change"),
        delta_from_previous("precipitation_mm").alias("rain_change"),
        when(isnotnull("previous"), changed_columns).alias("changed_columns"),
        coalesce(col("previous.is_forecast") & ~col("is_forecast"), lit(False)).alias(
            "became_observed"
        ),
    )


def summarise_forecast_revisions(history: DataFrame) -> DataFrame:
    """Summarise the forecast count, forecast spread and latest observation for each city and date ever forecast."""
    is_forecast = col("is_forecast")
    forecast_at = when(is_forecast, col("valid_from"))
    observed_at = when(~is_forecast, col("valid_from"))
    forecast_mean = when(is_forecast, col("temperature_mean"))
    return (
        history.groupBy(*DAY_KEY)
        .agg(
            weather_id(),
            count_if(is_forecast).alias("forecast_versions"),
            min_by("temperature_mean", forecast_at).alias("first_forecast_mean"),
            max_by("temperature_mean", forecast_at).alias("last_forecast_mean"),
            hundredths(F.max(forecast_mean) - F.min(forecast_mean)).alias(
                "forecast_spread"
            ),
            F.min(observed_at).alias("observed_from"),
            max_by("temperature_mean", observed_at).alias("observed_mean"),
        )
        .filter("forecast_versions > 0")
        .drop(*DAY_KEY)
    )


def _build_load_records(loads: DataFrame, *order_by: str) -> DataFrame:
    """Deduplicate and standardise each load, adding a ``usable`` flag and each key's ``previous`` usable values."""
    records = standardise(
        deduplicate_loads(loads), "arrived_at", is_usable().alias("usable")
    )
    prior_rows = (
        Window.partitionBy(*DAY_KEY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_usable = last(when(col("usable"), struct(*TRACKED_COLUMNS)), ignorenulls=True)
    return records.withColumn("previous", last_usable.over(prior_rows))


def count_load_changes(loads: DataFrame) -> DataFrame:
    """Count the unusable, new, changed and unchanged keys in each load, with a breakdown by type of change."""
    records = _build_load_records(loads, "arrived_at")
    usable = col("usable")
    conditions = {
        "new_keys": isnull("previous"),
        "changed_keys": _has_changed(*TRACKED_COLUMNS),
        "unchanged_keys": isnotnull("previous") & ~_has_changed(*TRACKED_COLUMNS),
        "temperature_changes": _has_changed(
            "temperature_max", "temperature_min", "temperature_mean"
        ),
        "rain_changes": _has_changed("precipitation_mm"),
        "wind_changes": _has_changed("wind_speed_max_kmh"),
        "flag_changes": _has_changed("is_forecast"),
    }
    return records.groupBy("arrived_at").agg(
        count_if(~usable).alias("unusable_keys"),
        *[
            count_if(usable & condition).alias(name)
            for name, condition in conditions.items()
        ],
    )


def count_observation_revisions(loads: DataFrame) -> DataFrame:
    """Count how often a refetched observation differs from the previous one, grouped by its age in days at refetch.

    Observations are ordered by fetch time, so a late-arriving load does not by itself count as a revision.
    """
    fetches = _build_load_records(loads, "ingested_at", "arrived_at")
    refetches = fetches.filter(
        "usable AND NOT is_forecast AND NOT previous.is_forecast"
    )
    revised_count = count_if(_has_changed(*TRACKED_COLUMNS))
    return refetches.groupBy(
        datediff(col("ingested_at").cast("date"), "weather_date").alias("age_days")
    ).agg(
        count("*").alias("refetched"),
        revised_count.alias("revised"),
        (revised_count / count("*")).alias("revised_share"),
        F.max(F.abs(delta_from_previous("temperature_mean"))).alias(
            "largest_mean_change"
        ),
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_loads(read_loads(spark, data_dir))


@query
def history_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version for each city and date."""
    return get_current_versions(read_history(spark, data_dir))


@query
def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dashboard selection's data as of the time it was viewed."""
    filters = read_input(spark, data_dir, "dashboard_filters")
    return get_versions_as_viewed(
        replay_loads(prefilter_selected_cities(read_loads(spark, data_dir), filters)),
        filters,
    )


@query
def revision_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes between consecutive versions for each city and date."""
    return build_revision_log(read_history(spark, data_dir))


@query
def forecast_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise forecast revisions in one row per city and date."""
    return summarise_forecast_revisions(read_history(spark, data_dir))


@query
def load_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many keys in each load were new or changed."""
    return count_load_changes(read_loads(spark, data_dir))


@query
def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long the provider keeps revising observations, which indicates the lookback window a load needs."""
    return count_observation_revisions(read_loads(spark, data_dir))
