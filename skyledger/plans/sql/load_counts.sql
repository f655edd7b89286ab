WITH grains AS (
  SELECT arrived_at, 'city' AS grain, city, weather_date, is_forecast FROM weather_loads
  UNION ALL SELECT arrived_at, 'load', NULL, weather_date, is_forecast FROM weather_loads
)
SELECT arrived_at, grain, city, count(*) AS day_rows, count(*) FILTER (is_forecast) AS forecast_rows,
       count(DISTINCT weather_date) AS distinct_dates, min(weather_date) AS first_date, max(weather_date) AS last_date
FROM grains
GROUP BY ALL
