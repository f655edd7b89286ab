WITH staging AS {clean_daily}, metrics AS {daily_metrics}, summary AS {city_summary},
counts AS (
  SELECT 'staging' AS dataset,
         (SELECT count(*) FROM (SELECT 1 FROM staging GROUP BY weather_id HAVING count(weather_id) > 1))
           AS unique_weather_id,
         (SELECT count(*) FROM {check_min_above_max}) AS min_not_above_max,
         count(*) - count(COLUMNS('^(weather_id|city|weather_date|temperature_mean|precipitation_mm)$'))
           AS "not_null_\1"
  FROM staging
  UNION ALL BY NAME
  SELECT 'metrics' AS dataset,
         (SELECT count(*) FROM (SELECT 1 FROM metrics GROUP BY weather_id HAVING count(weather_id) > 1))
           AS unique_weather_id,
         (SELECT count(*) FROM {check_metric_ranges}) AS valid_range,
         count(DISTINCT data_type) FILTER (data_type NOT IN ('Observed', 'Forecast')) AS accepted_data_type,
         count(*) - count(COLUMNS('^(weather_id|city|dry_spell_length_days)$')) AS "not_null_\1"
  FROM metrics
  UNION ALL BY NAME
  SELECT 'summary' AS dataset,
         (SELECT count(*) FROM (SELECT 1 FROM summary GROUP BY city HAVING count(city) > 1)) AS unique_city,
         count(*) - count(city) AS not_null_city
  FROM summary
)
SELECT *, failures = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (dataset)) INTO NAME check_name VALUE failures)
