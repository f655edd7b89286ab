WITH verdicts AS (
  SELECT arrived_at, count(*) AS batch_rows,
         CASE WHEN count(city) < count(*) THEN 'null_key'
              WHEN count(DISTINCT (city, weather_date)) < count(*) THEN 'repeated_key'
              ELSE 'committed' END AS status
  FROM weather_loads GROUP BY arrived_at
), new_keys AS (
  SELECT min(arrived_at) AS arrived_at
  FROM weather_loads JOIN verdicts USING (arrived_at) ANTI JOIN weather_daily USING (city, weather_date)
  WHERE status = 'committed' GROUP BY city, weather_date
), effects AS (
  SELECT *, (SELECT count(*) FROM new_keys WHERE new_keys.arrived_at = verdicts.arrived_at) AS inserted_keys
  FROM verdicts
)
SELECT arrived_at, status, batch_rows, if(status = 'committed', batch_rows - inserted_keys, 0) AS updated_keys,
       inserted_keys,
       ((SELECT count(*) FROM weather_daily) + sum(inserted_keys) OVER (ORDER BY arrived_at))::BIGINT AS raw_rows
FROM effects
