-- Each day carries the list of its last 31 values, newest first, and every window is a slice of that list.
WITH listed AS (
  SELECT *, list_reverse(list(temperature_mean) OVER recent) AS means,
         list_reverse(list(precipitation_mm) OVER recent) AS rains,
         row_number() OVER recent AS position
  FROM {clean_daily}
  WINDOW recent AS (PARTITION BY city ORDER BY weather_date ROWS 30 PRECEDING)
), scored AS (
  SELECT listed.*, if(listed.position > 14, means[1] - list_avg(means[2:]), NULL) AS anomaly,
         listed.position - ifnull(wet.position, 0) AS spell
  FROM listed ASOF LEFT JOIN (SELECT city, position FROM listed WHERE precipitation_mm >= 1) AS wet
    ON listed.city = wet.city AND listed.position >= wet.position
)
SELECT weather_id, city, latitude, longitude, weather_date, is_forecast,
       if(is_forecast, 'Forecast', 'Observed') AS data_type, temperature_max, temperature_min, temperature_mean,
       temperature_max - temperature_min AS diurnal_range, precipitation_mm, precipitation_hours, wind_speed_max_kmh,
       round(list_avg(means[:3])::DECIMAL(38, 9), 2)::DOUBLE AS temp_ma_3d,
       round(list_avg(means[:7])::DECIMAL(38, 9), 2)::DOUBLE AS temp_ma_7d,
       round(list_avg(means[:30])::DECIMAL(38, 9), 2)::DOUBLE AS temp_ma_30d,
       round(anomaly::DECIMAL(38, 9), 2)::DOUBLE AS temp_anomaly,
       CASE WHEN list_unique(means[2:]) > 1
            THEN round((anomaly / list_stddev_samp(means[2:]))::DECIMAL(38, 9), 2)::DOUBLE END AS temp_anomaly_zscore,
       CASE WHEN abs(anomaly::DECIMAL(38, 9)) < 1 THEN 'Near normal'
            WHEN abs(anomaly::DECIMAL(38, 9)) < 3 THEN if(anomaly > 0, 'Warmer than normal', 'Cooler than normal')
            WHEN anomaly IS NOT NULL THEN if(anomaly > 0, 'Much warmer than normal', 'Much cooler than normal')
       END AS temp_anomaly_label,
       round(list_sum(rains[:7])::DECIMAL(38, 9), 2)::DOUBLE AS rainfall_7d_mm,
       round(list_sum(rains[:30])::DECIMAL(38, 9), 2)::DOUBLE AS rainfall_30d_mm,
       (spell > 0)::INT AS is_dry_day, spell AS dry_spell_length_days
FROM scored
