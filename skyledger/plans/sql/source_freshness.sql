WITH cities AS (
  SELECT city, max(ingested_at) AS last_ingested_at, (SELECT max(ingested_at) FROM weather_daily) AS newest
  FROM (SELECT city, ingested_at FROM weather_daily UNION ALL SELECT city, NULL FROM locations)
  WHERE city IS NOT NULL GROUP BY city
)
SELECT city, last_ingested_at, (epoch_us(newest) - epoch_us(last_ingested_at)) // 3600000000 AS age_hours,
       CASE WHEN age_hours <= 24 THEN 'fresh' WHEN age_hours > 24 THEN 'stale' ELSE 'never' END AS status,
       count(*) FILTER (is_forecast AND weather_date < newest::DATE) AS overdue_forecasts
FROM cities LEFT JOIN {clean_daily} USING (city)
GROUP BY city, last_ingested_at, newest
