-- The dry days of one spell are those that the same wet day follows.
WITH days AS {clean_daily}
SELECT dry.city, min(dry.weather_date) AS start_date, max(dry.weather_date) AS end_date, count(*) AS dry_days,
       count(*) FILTER (dry.is_forecast) AS forecast_days, wet.precipitation_mm AS ended_by_mm,
       rank() OVER (PARTITION BY dry.city ORDER BY count(*) DESC)::INT AS length_rank
FROM (FROM days WHERE precipitation_mm < 1) AS dry
ASOF LEFT JOIN (FROM days WHERE precipitation_mm >= 1) AS wet
  ON dry.city = wet.city AND dry.weather_date < wet.weather_date
GROUP BY dry.city, wet.weather_date, wet.precipitation_mm
