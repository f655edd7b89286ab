WITH weather_daily AS {net_effect_of_loads}
SELECT city, date_trunc('week', weather_date)::DATE AS week_start, count(*) AS day_count,
       count(*) FILTER (is_forecast) AS forecast_days, count(*) FILTER (precipitation_mm < 1) AS dry_days,
       round(avg(temperature_mean)::DECIMAL(38, 9), 2)::DOUBLE AS avg_temp,
       round(sum(precipitation_mm)::DECIMAL(38, 9), 2)::DOUBLE AS total_rain_mm
FROM {clean_daily}
GROUP BY ALL
