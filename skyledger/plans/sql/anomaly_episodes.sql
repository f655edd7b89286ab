WITH extreme AS (
  SELECT *, if(temp_anomaly > 0, 'warm', 'cold') AS kind,
         (kind, weather_date) IS DISTINCT FROM lag((kind, weather_date + 1)) OVER series AS starts_run
  FROM {daily_metrics} WHERE is_forecast = false AND temp_anomaly_label LIKE 'Much %'
  WINDOW series AS (PARTITION BY city ORDER BY weather_date)
)
SELECT city, min(weather_date) AS start_date, max(weather_date) AS end_date, kind, count(*) AS episode_days,
       first(temp_anomaly ORDER BY abs(temp_anomaly) DESC) AS peak_anomaly,
       first(weather_date ORDER BY abs(temp_anomaly) DESC, weather_date) AS peak_date
FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY city ORDER BY weather_date) AS run FROM extreme)
GROUP BY city, run, kind
HAVING count(*) >= 3
