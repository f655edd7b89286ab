SELECT city, weather_date, temperature_mean, count(*) OVER earlier AS baseline_days,
       round((avg(temperature_mean) OVER earlier)::DECIMAL(38, 9), 2)::DOUBLE AS temp_baseline_30d,
       round((stddev_samp(temperature_mean) OVER earlier)::DECIMAL(38, 9), 2)::DOUBLE AS temp_stddev_30d
FROM {clean_daily}
WINDOW earlier AS (PARTITION BY city ORDER BY weather_date ROWS 30 PRECEDING EXCLUDE CURRENT ROW)
