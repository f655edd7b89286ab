SELECT * EXCLUDE (arrived_at)
FROM {keyed_loads}
QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY city, weather_date)
