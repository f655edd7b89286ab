WITH runs AS (
  SELECT ingested_at, sum(day_count) AS days,
         ifnull(string_agg(DISTINCT status, ',' ORDER BY status) FILTER (status <> 'ok'), 'committed') AS outcome
  FROM {payload_validation} GROUP BY ingested_at
), merged AS (
  SELECT DISTINCT ingested_at, city, weather_date
  FROM {payload_flatten} JOIN runs USING (ingested_at) WHERE outcome = 'committed'
), new_keys AS (
  SELECT min(ingested_at) AS ingested_at
  FROM merged ANTI JOIN weather_daily USING (city, weather_date) GROUP BY city, weather_date
), effects AS (
  SELECT *, (SELECT count(*) FROM merged WHERE merged.ingested_at = runs.ingested_at) AS merged_keys,
         (SELECT count(*) FROM new_keys WHERE new_keys.ingested_at = runs.ingested_at) AS inserted_keys
  FROM runs
)
SELECT ingested_at, outcome AS status, ifnull(days, 0)::BIGINT AS batch_rows,
       merged_keys - inserted_keys AS updated_keys, inserted_keys,
       ((SELECT count(*) FROM weather_daily) + sum(inserted_keys) OVER (ORDER BY ingested_at))::BIGINT AS raw_rows
FROM effects
