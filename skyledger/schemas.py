"""Declared schemas of the input tables and the warehouse tables, in Spark DDL.

Temperatures are in °C, rain in mm and wind in km/h. Timestamps are timezone-naive UTC, and ``weather_date`` is
the city's local date, so no result depends on the session time zone.
"""

DAY_KEY = ["city", "weather_date"]

LOCATIONS = "city STRING, latitude DOUBLE, longitude DOUBLE, region_name STRING"

LOCATION_LISTS = "list_id BIGINT, submitted_at TIMESTAMP_NTZ, body STRING"

DASHBOARD_FILTERS = "filter_id BIGINT, cities ARRAY<STRING>, start_date DATE, end_date DATE, viewed_at TIMESTAMP_NTZ"

RESPONSES = """
    response_id BIGINT, city STRING, latitude DOUBLE, longitude DOUBLE,
    ingested_at TIMESTAMP_NTZ, http_status INT, body STRING"""

QUARANTINE = "response_id BIGINT, city STRING, ingested_at TIMESTAMP_NTZ, http_status INT, status STRING, body STRING"

RAW = """
    city STRING, latitude DOUBLE, longitude DOUBLE, weather_date DATE,
    temperature_max DOUBLE, temperature_min DOUBLE, temperature_mean DOUBLE,
    precipitation_sum DOUBLE, precipitation_hours DOUBLE, wind_speed_max DOUBLE,
    is_forecast BOOLEAN, ingested_at TIMESTAMP_NTZ"""

LOADS = f"{RAW}, arrived_at TIMESTAMP_NTZ"

RUN_COUNTS = """
    ingested_at TIMESTAMP_NTZ, grain STRING, city STRING,
    day_rows BIGINT, forecast_rows BIGINT, first_date DATE, last_date DATE"""

FETCH_ATTEMPTS = """
    run_date DATE, attempt INT, started_at TIMESTAMP_NTZ, status STRING,
    failed_requests BIGINT, merged_keys BIGINT, forecast_keys BIGINT, raw_rows BIGINT"""

STAGING = """
    weather_id STRING, city STRING, latitude DOUBLE, longitude DOUBLE, weather_date DATE,
    temperature_max DOUBLE, temperature_min DOUBLE, temperature_mean DOUBLE,
    precipitation_mm DOUBLE, precipitation_hours DOUBLE, wind_speed_max_kmh DOUBLE,
    is_forecast BOOLEAN, ingested_at TIMESTAMP_NTZ"""

METRICS = """
    weather_id STRING, city STRING, latitude DOUBLE, longitude DOUBLE, weather_date DATE,
    is_forecast BOOLEAN, data_type STRING,
    temperature_max DOUBLE, temperature_min DOUBLE, temperature_mean DOUBLE, diurnal_range DOUBLE,
    precipitation_mm DOUBLE, precipitation_hours DOUBLE, wind_speed_max_kmh DOUBLE,
    temp_ma_3d DOUBLE, temp_ma_7d DOUBLE, temp_ma_30d DOUBLE,
    temp_anomaly DOUBLE, temp_anomaly_zscore DOUBLE, temp_anomaly_label STRING,
    rainfall_7d_mm DOUBLE, rainfall_30d_mm DOUBLE, is_dry_day INT, dry_spell_length_days BIGINT"""

SETTLED_DAYS = """
    city STRING, weather_date DATE, is_forecast BOOLEAN,
    temperature_max DOUBLE, temperature_min DOUBLE, temperature_mean DOUBLE, precipitation_mm DOUBLE,
    temp_ma_7d DOUBLE, temp_anomaly DOUBLE, temp_anomaly_label STRING, is_dry_day INT, dry_spell_length_days BIGINT"""

SUMMARY = """
    city STRING, latest_observed_date DATE, latest_temp_mean DOUBLE, latest_temp_ma_7d DOUBLE,
    latest_temp_anomaly DOUBLE, latest_temp_anomaly_label STRING, current_dry_spell_days BIGINT,
    avg_temp_30d DOUBLE, max_temp_30d DOUBLE, min_temp_30d DOUBLE, total_rain_30d_mm DOUBLE,
    dry_days_30d BIGINT, longest_dry_spell_30d BIGINT,
    forecast_avg_temp DOUBLE, forecast_max_temp DOUBLE, forecast_total_rain_mm DOUBLE"""

HISTORY = f"{STAGING}, scd_id STRING, updated_at TIMESTAMP_NTZ, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"

FAULT_VALUES = "temperature_min DOUBLE, temperature_max DOUBLE, precipitation_mm DOUBLE, rainfall_7d_mm DOUBLE"

VIOLATIONS = f"""
    dataset STRING, check_name STRING, subject STRING, part INT, row_count BIGINT, {FAULT_VALUES}, weather_date DATE"""

FAULTS = f"""
    dataset STRING, check_name STRING, subject STRING,
    opened_at TIMESTAMP_NTZ, cleared_at TIMESTAMP_NTZ, blocked_loads BIGINT, {FAULT_VALUES}"""

CHECK_REPORT = "dataset STRING, check_name STRING, failures BIGINT, passed BOOLEAN, checked_at TIMESTAMP_NTZ"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, in order."""
    return [column.split()[0] for column in schema.split(",")]
