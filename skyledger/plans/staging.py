"""Staging: one clean row per city and day.

The raw table may hold any number of rows for a city, or even for a single day. Rows for skewed cities are reduced
map-side and shuffled by city *and* date. They are partitioned by city alone only after deduplication, when each city
has at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from skyledger import descriptions
from skyledger.catalog import query
from skyledger.operators.series import partition_series
from skyledger.operators.sizing import read_with_small_splits
from skyledger.operators.tenths import FixedPointCodec
from skyledger.operators.top_rows import max_row_per_key
from skyledger.schemas import DAY_KEY, RAW, STAGING, column_names
from skyledger.sources.inputs import read_input

STAGING_VIEW = "staging"

# A day with less rain than this is dry.
WET_DAY_MM = 1.0

# Keep the latest row per city and day. The remaining columns break ties, so the result is deterministic.
DEDUP_ORDER = [
    "ingested_at",
    *(name for name in column_names(RAW) if name not in (*DAY_KEY, "ingested_at")),
]

READINGS_CODEC = FixedPointCodec(
    dict.fromkeys(("temperature_max", "temperature_min", "temperature_mean"), -50)
    | dict.fromkeys(("precipitation_sum", "precipitation_hours", "wind_speed_max"), 0),
    before="weather_date",
)


def is_usable() -> Column:
    """Return true for raw rows whose mean temperature is present or can be imputed."""
    return isnotnull("temperature_mean") | (
        isnotnull("temperature_max") & isnotnull("temperature_min")
    )


def is_observed() -> Column:
    """Return true where ``is_forecast`` is false. A row with a null flag is neither observed nor forecast."""
    return ~col("is_forecast")


def is_dry(
    rain_column: str = "precipitation_mm", wet_day_mm: float = WET_DAY_MM
) -> Column:
    return col(rain_column) < wet_day_mm


def weather_id() -> Column:
    return concat("city", lit("|"), col("weather_date").cast("string")).alias(
        "weather_id"
    )


def standardise(usable_rows: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Map usable raw rows to the staging schema, imputing a null mean as the min/max midpoint and null rain as zero."""
    midpoint = (col("temperature_max") + col("temperature_min")) / 2
    return usable_rows.withColumns(
        {
            "weather_id": weather_id(),
            "temperature_mean": coalesce("temperature_mean", midpoint),
            "precipitation_mm": zeroifnull("precipitation_sum"),
            "precipitation_hours": zeroifnull("precipitation_hours"),
            "wind_speed_max_kmh": col("wind_speed_max"),
        }
    ).select(*column_names(STAGING), *extra_columns)


def clean(raw: DataFrame) -> DataFrame:
    """Deduplicate and standardise raw rows. Unusable rows are dropped first so they never supersede a usable one."""
    return standardise(_get_latest_records(raw.filter(is_usable())))


def clean_series(raw: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Like ``clean``, but partitioned by city with bounded partition sizes, so per-city operations need no shuffle."""
    return standardise(
        partition_series(
            raw,
            *DAY_KEY,
            _get_latest_records,
            READINGS_CODEC,
            is_usable(),
            num_partitions
        )
    )


def _get_latest_records(raw: DataFrame) -> DataFrame:
    return max_row_per_key(raw, DAY_KEY, DEDUP_ORDER)


def compact_raw(raw: DataFrame) -> DataFrame:
    """Keep one unmodified raw row per city and day: the latest usable row, or the latest row if none is usable."""
    return max_row_per_key(raw, DAY_KEY, [is_usable(), *DEDUP_ORDER])


def latest_usable_row() -> Column:
    """Aggregate one day's raw rows to the latest usable row as a struct, or null if there is none."""
    return F.max(when(is_usable(), struct(*DEDUP_ORDER)))


def publish_staging(raw: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Register the cleaned raw table, with its descriptions, as the view ``staging`` and return it.

    Pass ``cleaned`` to reuse the cleaned rows of ``raw`` if they are already available.
    """
    staging = clean_series(raw) if cleaned is None else cleaned
    staging.to(
        descriptions.STAGING.attached_to(staging.schema)
    ).createOrReplaceTempView(STAGING_VIEW)
    return raw.sparkSession.table(STAGING_VIEW)


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_input(spark, data_dir, "weather_daily"))


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_series(_read_daily(spark, data_dir))


def _read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_small_splits(
        spark, lambda session: read_input(session, data_dir, "weather_daily")
    )


@query
def clean_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one clean row per city and day, and register the result as the view ``staging``."""
    return publish_staging(_read_daily(spark, data_dir))
