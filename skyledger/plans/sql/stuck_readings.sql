WITH readings AS (
  SELECT city, weather_date, temperature_mean, (temperature_max, temperature_min, temperature_mean) AS reading,
         (reading, weather_date) IS DISTINCT FROM lag((reading, weather_date + 1)) OVER series AS starts_run
  FROM {clean_daily} WHERE is_forecast = false
  WINDOW series AS (PARTITION BY city ORDER BY weather_date)
)
SELECT city, min(weather_date) AS start_date, max(weather_date) AS end_date, count(*) AS run_days, temperature_mean
FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY city ORDER BY weather_date) AS run FROM readings)
GROUP BY city, run, temperature_mean
HAVING count(*) >= 5
