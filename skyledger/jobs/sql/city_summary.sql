-- A city's last month-end summary, the metrics row of that date, and its outlook.
WITH last_month AS (SELECT DISTINCT ON (city) * FROM {summary_backfill} ORDER BY city, as_of_date DESC),
last_day AS (
  SELECT city, weather_date AS as_of_date, temperature_mean AS latest_temp_mean, temp_ma_7d AS latest_temp_ma_7d
  FROM {daily_metrics}
)
SELECT city, as_of_date AS latest_observed_date, latest_temp_mean, latest_temp_ma_7d,
       temp_anomaly AS latest_temp_anomaly, temp_anomaly_label AS latest_temp_anomaly_label,
       dry_spell_length_days AS current_dry_spell_days, COLUMNS('_30d'),
       forecast_avg_temp, forecast_max_temp, forecast_total_rain_mm
FROM last_month JOIN last_day USING (city, as_of_date) LEFT JOIN {forecast_outlook} USING (city)
