WITH seen AS (SELECT arrived_at, city, count(*) AS day_rows FROM weather_loads WHERE city IS NOT NULL GROUP BY ALL),
expected AS (FROM (SELECT DISTINCT arrived_at FROM weather_loads), (SELECT DISTINCT city FROM locations)),
problems AS (
  SELECT arrived_at, city, 'missing' AS problem, 0 AS day_rows
  FROM expected ANTI JOIN seen USING (arrived_at, city) WHERE city IS NOT NULL
  UNION ALL
  SELECT arrived_at, city, 'unlisted', day_rows FROM seen ANTI JOIN locations USING (city)
)
SELECT *, (SELECT max(arrived_at) FROM seen WHERE city = p.city AND arrived_at < p.arrived_at) AS last_seen_at
FROM problems AS p
