WITH stretches AS (
  SELECT *, turn - row_number() OVER (PARTITION BY dataset, check_name, weather_id ORDER BY turn) AS stretch
  FROM {published_violations} JOIN {publications} USING (moment)
)
SELECT dataset, check_name, weather_id AS subject, first(published_at ORDER BY turn) AS opened_at,
       last(replaced_at ORDER BY turn) AS cleared_at, count(published_at) AS blocked_loads,
       first(temperature_min ORDER BY turn) AS temperature_min, first(temperature_max ORDER BY turn) AS temperature_max,
       first(precipitation_mm ORDER BY turn) AS precipitation_mm, first(rainfall_7d_mm ORDER BY turn) AS rainfall_7d_mm
FROM stretches
GROUP BY dataset, check_name, weather_id, stretch
