"""The daily fact table: moving averages, temperature anomaly, rolling rainfall and dry spells."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    isnull,
    lit,
    try_divide,
    when,
)

from skyledger.catalog import query
from skyledger.functions.rounding import FLOAT_TOLERANCE, hundredths
from skyledger.operators.prefilter import broadcast_if_small, prefilter
from skyledger.operators.rolling import RollingWindow, RollingMetrics
from skyledger.operators.sizing import estimate_task_count
from skyledger.operators.top_rows import top_n_per_key
from skyledger.plans.staging import (
    WET_DAY_MM,
    clean_series,
    is_dry,
    read_series,
    weather_id,
)
from skyledger.schemas import DAY_KEY, METRICS, column_names
from skyledger.sources.scratch import materialize

ROLLING_METRICS = RollingMetrics(
    "city",
    "weather_date",
    averages={
        f"temp_ma_{days}d": RollingWindow("temperature_mean", days)
        for days in (3, 7, 30)
    },
    totals={
        f"rainfall_{days}d_mm": RollingWindow("precipitation_mm", days)
        for days in (7, 30)
    },
)

# Baseline window for the temperature anomaly, and the minimum number of days it must contain.
BASELINE_WINDOW = RollingWindow("temperature_mean", 30)
MIN_BASELINE_DAYS = 14

# Anomaly thresholds in °C for the warmer/cooler and much warmer/much cooler labels.
MILD_ANOMALY = 1.0
STRONG_ANOMALY = 3.0

# Dashboard display labels.
MUCH_WARMER = "Much warmer than normal"
WARMER = "Warmer than normal"
NEAR_NORMAL = "Near normal"
COOLER = "Cooler than normal"
MUCH_COOLER = "Much cooler than normal"
OBSERVED = "Observed"
FORECAST = "Forecast"

# Number of preceding rows that can affect a row's metrics. Only a running dry spell can reach further back.
LOOKBACK_ROWS = max(
    frame.size
    for frame in (
        BASELINE_WINDOW,
        *ROLLING_METRICS.averages.values(),
        *ROLLING_METRICS.totals.values(),
    )
)

# Calendar days needed to cover LOOKBACK_ROWS, allowing for a few missing dates.
_LOOKBACK_DAYS = LOOKBACK_ROWS + 3


def city_date_window() -> WindowSpec:
    return Window.partitionBy("city").orderBy("weather_date")


def build_metrics(
    staging: DataFrame,
    lookback: DataFrame | None = None,
    wet_day_mm: float = WET_DAY_MM,
    min_baseline_days: int = MIN_BASELINE_DAYS,
) -> DataFrame:
    """Compute metrics for every staging row. Windows are row-based, so missing dates widen their date range.

    ``lookback`` holds previously computed metrics rows immediately preceding each city's staging rows. They seed the
    initial windows and the running dry spell, and are excluded from the output.
    """
    daily = staging.withColumn("known_spell", lit(None).cast("long"))
    if lookback is not None:
        known_spell = col("dry_spell_length_days").alias("known_spell")
        seed_rows = lookback.select(
            *DAY_KEY, "temperature_mean", "precipitation_mm", known_spell
        )
        daily = daily.unionByName(seed_rows, allowMissingColumns=True)

    is_dry_day = is_dry(wet_day_mm=wet_day_mm)
    anomaly = when(
        col("baseline_size") >= min_baseline_days,
        col("temperature_mean") - col("baseline_mean"),
    )
    derived_columns = {
        # Rebuilding the id here keeps it out of the shuffle.
        "weather_id": weather_id(),
        "data_type": when(col("is_forecast"), FORECAST).otherwise(OBSERVED),
        "diurnal_range": col("temperature_max") - col("temperature_min"),
        **{
            name: hundredths(name)
            for name in (*ROLLING_METRICS.averages, *ROLLING_METRICS.totals)
        },
        "temp_anomaly": hundredths("anomaly"),
        "temp_anomaly_zscore": hundredths(try_divide("anomaly", "baseline_stddev")),
        "temp_anomaly_label": anomaly_label(col("anomaly")),
        "is_dry_day": is_dry_day.cast("int"),
        "dry_spell_length_days": col("streak"),
    }
    return (
        ROLLING_METRICS.over_rows(
            daily, BASELINE_WINDOW, streak_of=is_dry_day, carried=col("known_spell")
        )
        .filter(isnull("known_spell"))
        .withColumn("anomaly", anomaly)
        .withColumns(derived_columns)
        .select(*column_names(METRICS))
    )


class MetricsUpdate(NamedTuple):
    """The result of an incremental update: unchanged rows, outdated rows and their recomputed replacements."""

    kept: DataFrame
    outdated: DataFrame
    revised: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.kept.unionByName(self.revised)


def update_metrics(
    historical: DataFrame, recent: DataFrame, recent_raw: DataFrame, changes: DataFrame
) -> MetricsUpdate:
    """Incrementally update the ``recent`` metrics after ``changes`` have been merged into the raw table.

    ``recent`` (stored metrics) and ``recent_raw`` (updated raw rows) must each have a cutoff on or before the earliest
    changed date. ``historical`` must include each city's last stored rows before ``recent``. Each city is recomputed
    only from its earliest changed date, and unchanged cities also skip cleaning.
    """
    start_dates = materialize(
        changes.groupBy("city").agg(F.min("weather_date").alias("changed_from")),
        "starts",
    )
    is_affected = col("weather_date") >= col("changed_from")
    num_partitions = max(
        2,
        estimate_task_count(
            recent.sparkSession,
            recent_raw.count() + start_dates.count() * _LOOKBACK_DAYS,
        ),
    )
    staging = prefilter(clean_series(recent_raw, num_partitions), start_dates, "city")
    start_dates = broadcast_if_small(start_dates)
    stored = recent.join(start_dates, "city", "left")
    unchanged = stored.filter(isnull("changed_from") | ~is_affected).select(
        *recent.columns
    )
    affected = (
        staging.join(start_dates, "city").filter(is_affected).drop("changed_from")
    )

    unaffected = (
        historical.union(recent.select(*historical.columns))
        .join(start_dates, "city")
        .filter(~is_affected)
    )
    # Co-partition both sides so the windows over their union need no further shuffle.
    lookback = _get_lookback_rows(unaffected).repartition(num_partitions, "city")
    return MetricsUpdate(
        unchanged,
        stored.filter(is_affected).select(*recent.columns),
        build_metrics(affected, lookback),
    )


def _get_lookback_rows(unaffected: DataFrame) -> DataFrame:
    """Return at least each city's last ``LOOKBACK_ROWS`` rows. Rank only cities with gaps before ``changed_from``."""
    is_recent = datediff("changed_from", "weather_date") <= _LOOKBACK_DAYS
    recent_counts = unaffected.groupBy("city").agg(
        count_if(is_recent).alias("near_rows")
    )
    older_rows = prefilter(
        unaffected.filter(~is_recent),
        recent_counts.filter(col("near_rows") < LOOKBACK_ROWS),
        "city",
    )
    fallback_rows = top_n_per_key(
        older_rows, ["city"], [desc("weather_date")], LOOKBACK_ROWS
    ).drop("place")
    return unaffected.filter(is_recent).union(fallback_rows)


def anomaly_label(
    anomaly: Column, mild: float = MILD_ANOMALY, strong: float = STRONG_ANOMALY
) -> Column:
    """Map an unrounded anomaly to its label, or to null if the anomaly is null."""
    return (
        when(anomaly >= strong - FLOAT_TOLERANCE, MUCH_WARMER)
        .when(anomaly >= mild - FLOAT_TOLERANCE, WARMER)
        .when(anomaly > FLOAT_TOLERANCE - mild, NEAR_NORMAL)
        .when(anomaly > FLOAT_TOLERANCE - strong, COOLER)
        .when(anomaly.isNotNull(), MUCH_COOLER)
    )


def build_baseline(staging: DataFrame) -> DataFrame:
    """Compute the sample size, mean and standard deviation of each day's anomaly baseline."""
    return ROLLING_METRICS.over_rows(
        staging, BASELINE_WINDOW, streak_of=is_dry()
    ).select(
        *DAY_KEY,
        "temperature_mean",
        col("baseline_size").alias("baseline_days"),
        hundredths("baseline_mean").alias("temp_baseline_30d"),
        hundredths("baseline_stddev").alias("temp_stddev_30d"),
    )


def build_calendar_metrics(staging: DataFrame) -> DataFrame:
    """Compute rolling metrics over calendar days instead of rows. A missing date ends a dry spell."""
    return ROLLING_METRICS.over_days(staging, streak_of=is_dry()).select(
        *DAY_KEY,
        *[
            hundredths(name).alias(name)
            for name in (*ROLLING_METRICS.averages, *ROLLING_METRICS.totals)
        ],
        *[
            col(f"present_{days}").alias(f"days_present_{days}d")
            for _, days in ROLLING_METRICS.totals.values()
        ],
        col("streak").alias("dry_spell_length_days"),
    )


def read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_metrics(read_series(spark, data_dir))


@query
def anomaly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's trailing baseline, used to draw the normal range on a temperature chart."""
    return build_baseline(read_series(spark, data_dir))


@query
def calendar_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling metrics over calendar-day windows, which missing dates do not widen."""
    return build_calendar_metrics(read_series(spark, data_dir))
