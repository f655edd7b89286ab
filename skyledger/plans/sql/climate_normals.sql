WITH observed AS (
  SELECT *, dayofyear(make_date(2024, month(weather_date), day(weather_date))) AS own_day
  FROM {clean_daily} WHERE is_forecast = false
)
SELECT city, target::INT AS calendar_day, count(*) AS sample_days,
       round(avg(temperature_mean)::DECIMAL(38, 9), 2)::DOUBLE AS normal_temp,
       round(stddev_samp(temperature_mean)::DECIMAL(38, 9), 2)::DOUBLE AS temp_stddev,
       round(avg(precipitation_mm)::DECIMAL(38, 9), 2)::DOUBLE AS normal_rain_mm
FROM observed JOIN range(1, 367) AS year_days(target) ON abs(own_day - target) NOT BETWEEN 8 AND 358
GROUP BY ALL
HAVING count(*) >= 20
