WITH observed AS (FROM {daily_metrics} WHERE is_forecast = false),
month_ends AS (
  FROM observed QUALIFY weather_date = max(weather_date) OVER (PARTITION BY city, date_trunc('month', weather_date))
)
SELECT e.city, e.weather_date AS as_of_date, e.temp_anomaly, e.temp_anomaly_label, e.dry_spell_length_days,
       round(avg(d.temperature_mean)::DECIMAL(38, 9), 2)::DOUBLE AS avg_temp_30d,
       max(d.temperature_max) AS max_temp_30d, min(d.temperature_min) AS min_temp_30d,
       round(sum(d.precipitation_mm)::DECIMAL(38, 9), 2)::DOUBLE AS total_rain_30d_mm,
       sum(d.is_dry_day)::BIGINT AS dry_days_30d, max(d.dry_spell_length_days) AS longest_dry_spell_30d
FROM month_ends AS e JOIN observed AS d ON d.city = e.city AND e.weather_date - d.weather_date BETWEEN 0 AND 29
GROUP BY ALL
