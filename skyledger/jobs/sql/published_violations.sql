-- Cleaning guarantees the other 13 checks.
WITH metrics AS MATERIALIZED {published_metrics}
SELECT moment, 'staging' AS dataset, 'min_not_above_max' AS check_name, weather_id, temperature_min, temperature_max
FROM metrics WHERE temperature_min > temperature_max
UNION ALL BY NAME
SELECT moment, 'metrics' AS dataset, 'valid_range' AS check_name, weather_id, precipitation_mm, rainfall_7d_mm
FROM metrics WHERE precipitation_mm < 0 OR rainfall_7d_mm < precipitation_mm - 0.01
