"""Table and column descriptions for the five datasets, stored as schema metadata when they are published."""

from dataclasses import dataclass

from pyspark.sql.types import StructField, StructType

# Column metadata keys. DESCRIBE shows the column comment; a Parquet directory has nowhere else to store a table comment.
COLUMN_COMMENT = "comment"
TABLE_COMMENT = "table_comment"

_COLUMN_DESCRIPTIONS = {
    "weather_id": "The city, a bar and the date; the key of a day.",
    "city": "The exact name from the location list. Case, outer spaces and Unicode form matter.",
    "latitude": "Degrees north, as listed when the day was fetched.",
    "longitude": "Degrees east, as listed when the day was fetched.",
    "weather_date": "The day described, in the city's own calendar.",
    "temperature_max": "The day's highest temperature in °C.",
    "temperature_min": "The day's lowest temperature in °C.",
    "temperature_mean": "The day's mean temperature in °C. After cleaning, the midpoint of the extremes if none came.",
    "precipitation_sum": "The day's rain in mm, as delivered.",
    "precipitation_mm": "The day's rain in mm; 0 if none was delivered.",
    "precipitation_hours": "Hours with rain. After cleaning, 0 if none were delivered.",
    "wind_speed_max": "The day's highest wind speed in km/h, as delivered.",
    "wind_speed_max_kmh": "The day's highest wind speed in km/h.",
    "is_forecast": "Whether the day had not begun in the city when it was fetched.",
    "ingested_at": "The start of the run that fetched the row, in UTC.",
    "data_type": "Forecast or Observed, for the legend of a chart.",
    "diurnal_range": "The highest minus the lowest temperature, in °C.",
    **{
        f"temp_ma_{n}d": f"The average daily mean of this and {n - 1} earlier rows, in °C."
        for n in (3, 7, 30)
    },
    "temp_anomaly": "The mean temperature minus its average over up to 30 earlier rows, in °C. Null below 14 of them.",
    "temp_anomaly_zscore": "The anomaly in standard deviations of those earlier rows. Null if they are all equal.",
    "temp_anomaly_label": "Warmer or cooler than normal from an anomaly of 1 °C, and much so from 3 °C.",
    **{
        f"rainfall_{n}d_mm": f"The total rain of this and {n - 1} earlier rows, in mm."
        for n in (7, 30)
    },
    "is_dry_day": "1 if less than 1 mm of rain fell, else 0.",
    "dry_spell_length_days": "The number of rows in a row, up to this one, with less than 1 mm of rain.",
    "latest_observed_date": "The city's last day that is no forecast.",
    "latest_temp_mean": "The mean temperature of the latest observed day, in °C.",
    "latest_temp_ma_7d": "The average over 7 rows on the latest observed day, in °C.",
    "latest_temp_anomaly": "The anomaly of the latest observed day, in °C.",
    "latest_temp_anomaly_label": "The anomaly label of the latest observed day.",
    "current_dry_spell_days": "The length of the dry spell on the latest observed day.",
    "avg_temp_30d": "The average mean temperature of the observed days among the last 30, in °C.",
    "max_temp_30d": "The highest temperature of the observed days among the last 30, in °C.",
    "min_temp_30d": "The lowest temperature of the observed days among the last 30, in °C.",
    "total_rain_30d_mm": "The rain of the observed days among the last 30, in mm.",
    "dry_days_30d": "How many observed days among the last 30 had less than 1 mm of rain.",
    "longest_dry_spell_30d": "The longest dry spell that reached into the last 30 days, counted from its start.",
    "forecast_avg_temp": "The average mean temperature of all forecast days, in °C.",
    "forecast_max_temp": "The highest temperature of all forecast days, in °C.",
    "forecast_total_rain_mm": "The rain of all forecast days, in mm.",
    "scd_id": "The key of a version: its day and its opening time.",
    "updated_at": "When the version was recorded, in UTC.",
    "valid_from": "When the version came into force, in UTC.",
    "valid_to": "When the next version replaced it, in UTC. Null while it is in force.",
}


@dataclass(frozen=True)
class TableDescription:
    text: str

    def attached_to(self, schema: StructType) -> StructType:
        def add_comments(field: StructField) -> StructField:
            comments = {
                COLUMN_COMMENT: _COLUMN_DESCRIPTIONS[field.name],
                TABLE_COMMENT: self.text,
            }
            return StructField(field.name, field.dataType, metadata=comments)

        return StructType(list(map(add_comments, schema)))


RAW = TableDescription(
    "Daily weather per city as the service delivered it. A load overwrites the days that it brings."
)
STAGING = TableDescription(
    "One clean row per city and day: the newest with a usable temperature, with gaps filled in."
)
METRICS = TableDescription(
    "Per city and day: moving averages, the temperature anomaly, rolling rainfall and the dry spell."
)
SUMMARY = TableDescription(
    "Per city with an observed day: the latest one, the 30 days that end there, and the outlook."
)
HISTORY = TableDescription(
    "Every version of a clean day. One opens when a temperature, the rain, wind or flag changes."
)
