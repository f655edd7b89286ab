WITH refetches AS (
  SELECT (ingested_at::DATE - weather_date)::INT AS age_days,
         (temperature_max, temperature_min, temperature_mean, precipitation_mm, wind_speed_max_kmh) AS measures,
         measures IS DISTINCT FROM lag(measures) OVER deliveries AS is_revised,
         abs(temperature_mean - lag(temperature_mean) OVER deliveries) AS step
  FROM {clean_loads}
  WHERE temperature_mean IS NOT NULL
  WINDOW deliveries AS (PARTITION BY weather_id ORDER BY ingested_at, seen_at)
  QUALIFY NOT is_forecast AND NOT lag(is_forecast) OVER deliveries
)
SELECT age_days, count(*) AS refetched, count(*) FILTER (is_revised) AS revised, revised / refetched AS revised_share,
       round(max(step)::DECIMAL(38, 9), 2)::DOUBLE AS largest_mean_change
FROM refetches
GROUP BY age_days
