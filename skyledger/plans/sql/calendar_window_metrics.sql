WITH days AS (
  SELECT *, precipitation_mm < 1 AS dry,
         weather_date - row_number() OVER (PARTITION BY city, precipitation_mm < 1 ORDER BY weather_date)::INT AS run
  FROM {clean_daily}
)
SELECT city, weather_date,
       round((avg(temperature_mean) OVER last_3)::DECIMAL(38, 9), 2)::DOUBLE AS temp_ma_3d,
       round((avg(temperature_mean) OVER last_7)::DECIMAL(38, 9), 2)::DOUBLE AS temp_ma_7d,
       round((avg(temperature_mean) OVER last_30)::DECIMAL(38, 9), 2)::DOUBLE AS temp_ma_30d,
       round((sum(precipitation_mm) OVER last_7)::DECIMAL(38, 9), 2)::DOUBLE AS rainfall_7d_mm,
       round((sum(precipitation_mm) OVER last_30)::DECIMAL(38, 9), 2)::DOUBLE AS rainfall_30d_mm,
       count(*) OVER last_7 AS days_present_7d, count(*) OVER last_30 AS days_present_30d,
       if(dry, row_number() OVER (PARTITION BY city, dry, run ORDER BY weather_date), 0) AS dry_spell_length_days
FROM days
WINDOW last_3 AS (PARTITION BY city ORDER BY weather_date RANGE INTERVAL 2 DAYS PRECEDING),
       last_7 AS (PARTITION BY city ORDER BY weather_date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY city ORDER BY weather_date RANGE INTERVAL 29 DAYS PRECEDING)
