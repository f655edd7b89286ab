SELECT city, count(*) AS forecast_days, min(weather_date) AS first_date, max(weather_date) AS last_date,
       round(avg(temperature_mean)::DECIMAL(38, 9), 2)::DOUBLE AS forecast_avg_temp,
       round(sum(precipitation_mm)::DECIMAL(38, 9), 2)::DOUBLE AS forecast_total_rain_mm,
       max(temperature_max) AS forecast_max_temp,
       first(weather_date ORDER BY temperature_max DESC, weather_date)
         FILTER (temperature_max IS NOT NULL) AS hottest_date,
       min(weather_date) FILTER (precipitation_mm >= 1) AS first_wet_date,
       max(dry_spell_length_days) AS longest_dry_spell
FROM {daily_metrics}
WHERE is_forecast
GROUP BY city
