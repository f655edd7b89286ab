WITH stored AS (
  SELECT city, count(*) AS raw_rows, count(coalesce(temperature_mean, temperature_max + temperature_min)) AS usable_rows
  FROM weather_daily GROUP BY city
), days AS (
  SELECT *, coalesce(temperature_mean, temperature_max + temperature_min) IS NOT NULL AS kept
  FROM {raw_table_compaction}
)
SELECT city, raw_rows, raw_rows - usable_rows AS unusable_rows, usable_rows - count(*) FILTER (kept) AS superseded_rows,
       count(*) FILTER (kept) AS clean_rows, count(*) FILTER (NOT kept) AS lost_dates,
       count(*) FILTER (kept AND temperature_mean IS NULL) AS imputed_means,
       count(*) FILTER (kept AND precipitation_sum IS NULL) AS zero_filled_rain
FROM stored JOIN days USING (city)
GROUP BY city, raw_rows, usable_rows
