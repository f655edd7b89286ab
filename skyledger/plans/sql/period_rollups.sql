SELECT city, grain, date_trunc(grain, weather_date)::DATE AS period_start, count(*) AS observed_days,
       round(avg(temperature_mean)::DECIMAL(38, 9), 2)::DOUBLE AS avg_temp,
       max(temperature_max) AS max_temp, min(temperature_min) AS min_temp,
       round(sum(precipitation_mm)::DECIMAL(38, 9), 2)::DOUBLE AS total_rain_mm,
       count(*) FILTER (precipitation_mm < 1) AS dry_days
FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM {clean_daily} WHERE is_forecast = false)
GROUP BY ALL
